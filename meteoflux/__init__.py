"""meteoflux: Spark jobs for a fleet of temperature and humidity sensors.

The package turns raw sensor feeds (history CSV exports, cloud API responses and
the message topic that carries both) into validated, enriched readings, and
answers the dashboard and fleet questions asked of those readings.  Every job is
a DataFrame plan; batch and streaming share the same column transforms.

Layout:
    functions/  column expressions (measure validation, time parsing, calendar,
                season, temperature bin, solar day/night, gauge bands)
    sources/    readers and writers for the landed tables and sinks
    operators/  reusable DataFrame operators (enrichment, top terms, gap fill,
                latest reading, exact and approximate statistics, run detection)
    plans/      the jobs: dashboard panels, archive analytics, ingest, topic
                quality reports
    streaming/  Structured Streaming jobs over the message topic
"""

__all__ = ["session"]
