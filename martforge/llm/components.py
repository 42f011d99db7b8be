"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import Workspace


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first())


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Give each linked node the smallest node it can reach: ``(node, component)``.

    ``links`` holds node pairs ``(a, b)`` in any order, repeats allowed; nodes that
    are only linked with themselves, or not at all, are left out. Each round turns
    every neighbourhood into a star around its smallest node, first over larger,
    then over smaller neighbours, so long chains shrink by a constant factor. A node
    with very many neighbours is reduced by partial minimums before the shuffle.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges = work.stage(edges, "edges")
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = work.stage(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "edges")
        before, seen = seen, _fingerprint(edges)
        if seen == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
