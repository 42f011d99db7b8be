"""Integrity checks that return counts of offending rows.

Parquet tables cannot enforce keys, so each declared constraint becomes a
query: primary keys (null or repeated), required columns (null) and foreign
keys (non-null child values without a parent). Each is an aggregate or an anti
join; a set of checks is one union, evaluated by a single job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pk_violations(df: DataFrame, key: str) -> DataFrame:
    """One-row count of rows whose key is null or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.where(F.col(key).isNull() | (F.col("n") > 1))
    return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).cast("long").alias("violations"))


def fk_violations(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One-row count of non-null child values with no parent row."""
    keys = parent.select(F.col(parent_col).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    orphans = child.select(F.col(col).alias("__k")).where(F.col("__k").isNotNull()).join(keys, "__k", "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations"))


def check_table(rows: Iterable[tuple[str, str, DataFrame]], name_col: str = "check_name") -> DataFrame:
    """Union ``(table_name, check name, one-row count)`` triples into one result."""
    out = None
    for table, name, counted in rows:
        one = counted.select(F.lit(table).alias("table_name"), F.lit(name).alias(name_col), "violations")
        out = one if out is None else out.unionByName(one)
    return out


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Rows of several tables, counted by one job from their files' footers."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in tables.items()]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    return {r["name"]: r["n"] for r in counted.collect()}
