"""Verdicts on page urls from a list of canonical urls.

A listed url is a host with a path; it stands for that host and its subdomains and
for all longer paths. A page's url can therefore only be listed under one of its own
parent domains and parent folders. These keys are tested against a blocked Bloom
filter of the list; the few that may be listed go to an exact join, which removes
what the filter let through by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.bloom import BlockedBloom
from martforge.llm.tables import read_table

#: The standing list: host, path and verdict.
LISTED_URLS = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def canonical_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def _key(host: Column, folder: Column) -> Column:
    return F.xxhash64(host, folder)


def judge_urls(pages: DataFrame, listed: DataFrame, unlisted: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``listed`` has ``host``, ``path`` and ``verdict``, of any size; the longest listed
    url that fits decides, and ``rule`` is its host and path. Other pages get the
    verdict ``unlisted`` and a null rule, as do null urls and urls without ``://``.
    Columns of ``pages`` named like the results are replaced; repeated rows stay.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = canonical_parts(F.col("url").cast("string"))
    located = pages.withColumns({"host": host, "path": path})
    rules = listed.where("host is not null").select(
        F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")
    ).withColumn("folder", _folder(F.col("rule_path")))
    widest = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("folder", "/")) - 1)
    ).first()
    labels, depth = widest[0] or 0, widest[1] or 0
    bloom = BlockedBloom.build(rules.select(_key(F.col("rule_host"), F.col("folder")).alias("key")), "key")
    sent = pages.sparkSession.sparkContext.broadcast(bloom)

    def may_be_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.may_hold(batch["key"].to_numpy())))

    # Each distinct place is looked up once: its parent domains and folders, no deeper than any listed url.
    domains = F.expr(f"transform(sequence(1, least({labels}, size(split(host, '[.]')))), i -> substring_index(host, '.', -i))")
    folders = F.expr(
        f"transform(sequence(0, least({depth}, size(split(path, '/')) - 1)), i -> if(i = 0, '', concat(substring_index(path, '/', i), '/')))"
    )
    places = located.select("host", "path").where("host != ''").distinct()
    keys = places.withColumn("rule_host", F.explode(domains)).withColumn("folder", F.explode(folders))
    keys = keys.withColumn("key", _key(F.col("rule_host"), F.col("folder")))
    possible = keys.mapInArrow(may_be_listed, keys.schema)
    hits = possible.join(rules, ["rule_host", "folder"]).where(F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "rule_verdict")).alias("best"))
    return located.join(best, ["host", "path"], "left").select(
        *pages.columns, "host", "path", "best.rule", F.coalesce("best.rule_verdict", F.lit(unlisted)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the standing url list on all ``pages``."""
    listed = spark.createDataFrame(LISTED_URLS, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), listed).drop("url")
