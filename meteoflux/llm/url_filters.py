"""URL filtering by pattern rules that are found through their rarest literal token."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.tables import ascii_lower, read_corpus_table, refuse_clashes

#: Rules are sent to every executor up to this many index rows; beyond it the lookup is a shuffled join.
BROADCAST_RULES = 100_000
_TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``site`` rules name a host (with its subdomains) and the start of a path; ``word`` rules a token anywhere."""

    name: str
    action: str
    kind: str = "site"

    def regex(self) -> str:
        """A Java pattern over host and path, joined as they stand in the url."""
        if self.kind == "word":
            return rf"(?i)(?<![a-z0-9]){re.escape(self.name)}(?![a-z0-9])"
        host, slash, path = self.name.partition("/")
        return rf"^(?:[^/]*\.)?{re.escape(host)}(?:/|$)" if slash + path in ("", "/") else (
            rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}")

    def tokens(self) -> list[str]:
        """Tokens that every matching url holds whole.  The last of a path may go on in the url, so it counts only if closed."""
        text = self.name.lower()
        found = re.findall(_TOKEN, text)
        closed = self.kind == "word" or "/" not in text or not text[-1:].isalnum()
        return found if closed else found[:-1]


#: Sites by host and path, then words that mark a host or path as unwanted.
SITE_RULES = (
    UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow"),
)
WORD_RULES = tuple(UrlRule(w, "block", "word") for w in (
    "adult", "bet", "betting", "bingo", "casino", "cialis", "escort", "gambling", "jackpot", "lottery", "nude", "payday",
    "pills", "poker", "porn", "roulette", "sex", "slots", "torrent", "viagra", "warez", "xxx"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or a url without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = ascii_lower(F.regexp_extract(text, r"://([^/?#]*)", 1))
    return host, F.regexp_extract(text, r"://[^/?#]*([^?#]*)", 1)


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(ascii_lower(text), F.lit(f"({_TOKEN})"), 1))


def index_rules(tokens: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """One row per rule under its rarest token in the urls at hand: token, rule, action, site, regex."""
    spark = tokens.sparkSession
    for rule in rules:
        if not rule.tokens():
            raise ValueError(f"rule {rule.name!r} holds no whole literal token to find it by")
    rows = [(i, r.name, r.action, r.kind == "site", r.regex(), t) for i, r in enumerate(rules) for t in set(r.tokens())]
    table = spark.createDataFrame(rows, "id int, rule string, action string, site boolean, regex string, token string")
    wanted = table.select("token").distinct()
    used = tokens.join(F.broadcast(wanted) if len(rows) <= BROADCAST_RULES else wanted, "token").groupBy("token").agg(F.count("*").alias("uses"))
    rarity = F.struct(F.coalesce("uses", F.lit(0)), F.col("token"))
    return table.join(used, "token", "left").groupBy("id", "rule", "action", "site", "regex").agg(F.min_by("token", rarity).alias("token")).drop("id")


def judge_urls(df: DataFrame, url: str, rules: tuple[UrlRule, ...]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting site rule decides and is named in ``rule``.  Else
    ``rule`` is null, and the verdict is that of the longest fitting word rule,
    or ``allow``.  Each different host and path is judged once.  Other columns
    pass through; those with names of the new ones are refused.
    """
    refuse_clashes(df, ["host", "path", "rule", "verdict", "_host", "_path", "_best"])
    host, path = host_and_path(F.col(url))
    rows = df.withColumn("host", host).withColumn("path", path)
    places = rows.select("host", "path").distinct()
    tokens = places.select("host", "path", F.explode(_tokens(F.concat("host", "path"))).alias("token"))
    index = index_rules(tokens, rules)
    found = tokens.join(F.broadcast(index) if len(rules) <= BROADCAST_RULES else index, "token")
    fits = found.filter(F.regexp_like(F.concat("host", "path"), F.col("regex")))
    rank = F.struct("site", F.length("rule").alias("n"), "rule", "action")
    best = fits.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max(rank).alias("_best"))
    joined = rows.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return (joined.withColumn("rule", F.when(F.col("_best.site"), F.col("_best.rule")))
            .withColumn("verdict", F.coalesce("_best.action", F.lit("allow"))).drop("_host", "_path", "_best"))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url, naming the site rule that decided."""
    pages = read_corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, "url", SITE_RULES + WORD_RULES).select("page_id", "host", "path", "rule", "verdict")
