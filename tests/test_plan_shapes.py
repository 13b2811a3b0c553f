from meteoflux.plans import archive, dashboard


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_never_shuffles_readings_and_has_no_python(spark, data_dir):
    plan = plan_text(archive.archive_enrich(spark, f"{data_dir}/sf0.001"))
    # The only exchange is the broadcast of the small per-day sun table.
    assert "Exchange hashpartitioning" not in plan and "Exchange RoundRobin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_range_reaches_the_scan(spark, data_dir):
    df = archive.readings_between(spark, f"{data_dir}/sf0.001", start="2024-10-01 00:00:00", end="2024-11-01 00:00:00")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_panels_read_only_the_columns_they_use(spark, data_dir):
    plan = plan_text(dashboard.yearly_season_max(spark, f"{data_dir}/sf0.001"))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "temperature_c" in schema and "device_id" not in schema and "ingested_at" not in schema
