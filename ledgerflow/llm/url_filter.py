"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and a path prefix. It fits a URL whose host is the rule's or a subdomain of
it and whose path starts with the rule's. Testing every rule against every URL would be a cross
join, so each URL is expanded into the expressions that could name it: its last n host labels
followed by the first m characters of its path. Only the (n, m) shapes that some rule has are
made, so the expansion follows the variety of the rules and not their number. Expressions and
rules meet in an equi-join on the first 32 bits of their SHA-256, which keeps the key small when
the list has millions of entries; the full digest then confirms the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path, verdict): language sections of the crawl that are kept or left out.
SECTION_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("\n"), path), 256))


def _short(digest: Column) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("bigint")


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a table of URLs, one row per row.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting rule wins (host and path
    together), of equally long ones the one with the longer host, and ``block`` over ``allow``
    when one rule is listed with both. A URL that no rule fits has a null rule and the
    ``default`` verdict; a null URL, or one without ``://``, has an empty host and path and so
    fits no rule. Columns that already have one of the added names are replaced.
    """
    rules = (
        rules.where("host is not null and path is not null")
        .groupBy(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.max("verdict").alias("rule_verdict"))
        .withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
        .withColumn("short", _short(F.col("digest")))
    )
    # At most 127 host labels and a few hundred path lengths: a small table whatever the list's size.
    shapes = [tuple(r) for r in rules.select(F.size(F.split("rule_host", r"\.")), F.length("rule_path")).distinct().collect()]
    added = {"host", "path", "rule", "verdict"}
    rows = urls.select(
        *[urls[f"`{c}`"] for c in urls.columns if c.lower() not in added],
        host_of(urls[url]).alias("host"),
        path_of(urls[url]).alias("path"),
    )
    # Copies of a URL are judged once.
    labels = F.size(F.split("host", r"\."))
    expressions = [
        F.when(
            (labels >= n) & (F.length("path") >= m),
            F.struct(F.substring_index("host", ".", -n).alias("h"), F.substring("path", 1, m).alias("p")),
        )
        for n, m in shapes
    ] or [F.lit(None).cast("struct<h:string,p:string>")]
    expanded = (
        rows.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_compact(F.array(*expressions))).alias("e"))
        .select("host", "path", _digest(F.col("e.h"), F.col("e.p")).alias("full"))
        .withColumn("short", _short(F.col("full")))
    )
    rule = F.concat("rule_host", "rule_path")
    best = (
        expanded.join(rules, "short").where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), "rule_verdict")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict"))
    )
    out = rows.join(best, ["host", "path"], "left")
    order = [c for c in rows.columns if c not in ("host", "path")]
    return out.select(*order, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages the section rules keep, with the rule that decided."""
    rules = spark.createDataFrame(SECTION_RULES, "host string, path string, verdict string")
    pages = read(spark, root, "pages").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
