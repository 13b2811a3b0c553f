"""Every corpus operator keeps extra columns or says clearly which ones it cannot take."""

import os

import pytest
from pyspark.sql import functions as F

from meteoflux.llm.bpe import encode_texts
from meteoflux.llm.fingerprints import compare_versions
from meteoflux.llm.html_text import extract_main_text
from meteoflux.llm.packing import pack_texts
from meteoflux.llm.quality_rules import judge_quality
from meteoflux.llm.repeated_passages import remove_repeats
from meteoflux.llm.sharding import number_rows
from meteoflux.llm.url_filters import SITE_RULES, judge_urls

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("column, operator", [
    ("_group", lambda df: number_rows(df, "shard", "id")),
    ("slot", lambda df: number_rows(df, "shard", "id")),
    ("_id", lambda df: remove_repeats(df, "text")),
    ("Kept", lambda df: remove_repeats(df, "text")),
    ("host", lambda df: judge_urls(df, "text", SITE_RULES)),
    ("ids", lambda df: encode_texts(df, "text", VOCABULARY, ["ids"])),
    ("n_words", lambda df: judge_quality(df.withColumns({"lang": F.lit("en"), "source": F.lit("s")}), ["n_words"])),
])
def test_clashing_columns_are_named(spark, column, operator):
    df = spark.createDataFrame([(1, 0, "http://a.org/", 5)], f"id long, shard int, text string, `{column}` int")
    with pytest.raises(ValueError, match=column.lower()):
        operator(df)


@pytest.mark.parametrize("operator", [
    lambda df: compare_versions(df, "key", "text"),
    lambda df: extract_main_text(df, "key", "text", "text"),
    lambda df: pack_texts(df, "key", "text", RANKS),
])
def test_text_keys_are_refused(spark, operator):
    with pytest.raises(ValueError, match="key must hold whole numbers"):
        operator(spark.createDataFrame([("a", "b")], "key string, text string"))


def test_other_columns_pass_through(spark):
    df = spark.createDataFrame([(1, 0, "http://a.org/", 5)], "id long, shard int, text string, extra int")
    for out in (number_rows(df, "shard", "id"), remove_repeats(df, "text"), judge_urls(df, "text", SITE_RULES)):
        assert out.first().extra == 5
