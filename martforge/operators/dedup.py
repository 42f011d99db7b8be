"""Order-aware deduplication.

"First copy" is defined by an explicit order column (the document ``_id``,
whose leading digits are the insert time), never by the arbitrary row Spark's
``dropDuplicates`` keeps. A ``row_number() == 1`` filter is planned with a
partial ``WindowGroupLimit`` before the shuffle, so a key with very many copies
is reduced map-side to one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def first_copy(df: DataFrame, key: str = "id", order_col: str = "_id") -> DataFrame:
    """First document (smallest ``order_col``) per non-null key; null keys dropped."""
    return first_by(df.where(F.col(key).isNotNull()), [key], [F.col(order_col).asc()])


def latest_copy(df: DataFrame, key: str = "id", order_col: str = "_id") -> DataFrame:
    """Latest document (largest ``order_col``) per non-null key; null keys dropped."""
    return first_by(df.where(F.col(key).isNotNull()), [key], [F.col(order_col).desc()])


def dedup_by_content(
    df: DataFrame, content: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row among rows equal in all ``content`` columns (nulls equal)."""
    return first_by(df, list(content), order)


#: Repeated keys that may be sent to every task by ``first_copy_in_place``.
MOST_REPEATED_KEYS = 2_000_000


def first_copy_in_place(df: DataFrame, documents: DataFrame, scratch: str) -> DataFrame:
    """``first_copy`` by ``id`` and ``_id`` for wide documents of which few have several copies.

    Only the two columns are shuffled, read from ``documents``, which holds the same rows as ``df``;
    the repeated ids are written to ``scratch`` and sent to the documents. Where very many ids
    repeat, or copies cannot be told apart by ``_id``, the documents are shuffled after all.
    """
    per_id = documents.where("id is not null").groupBy("id").agg(
        F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.count_distinct("_id").alias("n_apart"))
    per_id.where("n > 1").write.parquet(scratch)
    repeated = df.sparkSession.read.parquet(scratch)
    found = repeated.agg(F.count(F.lit(1)).alias("ids"), F.count_if(F.col("n") != F.col("n_apart")).alias("alike")).first()
    if found["alike"] or found["ids"] > MOST_REPEATED_KEYS:
        return first_copy(df)
    known = df.where("id is not null").join(F.broadcast(repeated.select("id", "first_id")), "id", "left")
    return known.where("first_id is null or _id = first_id").select(df.columns)
