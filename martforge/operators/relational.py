"""Joins, surrogate keys, shares and distributed running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import shared_root


def keep_known(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` exists in ``parent`` (semi join; the parent side is not widened).

    Spark broadcasts the parent only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise it is a sort-merge semi
    join. AQE splits a hot key's partition only if the next step shuffles anew, so
    group by ``key`` before this call, not after it.
    """
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull())
    return df.join(keys, key, "left_semi").select(*df.columns)


def drop_known(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows whose non-null ``key`` has no parent (anti join)."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull())
    return df.where(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*df.columns)


#: Whole-number keys (some 40 bytes each) that may be sent to every task.
MOST_SENT_KEYS = 4_000_000


class KeySet:
    """A set of ids, computed once, that picks rows of large tables.

    Up to ``MOST_SENT_KEYS`` ids are sent to the rows, which then need no shuffle. Larger sets are joined by a shuffle.
    """

    def __init__(self, keys: DataFrame):
        (self.name,) = keys.columns
        self.keys = compute_once(keys.where(F.col(self.name).isNotNull()).distinct())
        self.size = self.keys.count()

    def _sent(self) -> DataFrame:
        return F.broadcast(self.keys) if self.size <= MOST_SENT_KEYS else self.keys

    def among(self, df: DataFrame) -> DataFrame:
        """Rows whose id is in the set."""
        return df.join(self._sent(), self.name, "left_semi").select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """All other rows."""
        return df.join(self._sent(), self.name, "left_anti").select(*df.columns)


def unknown_ids(references: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> KeySet:
    """The ids in ``references``, a column named ``key``, that have no parent.

    Wide rows of which few have no parent need no shuffle if these ids are taken out of them.
    """
    return KeySet(drop_known(references.distinct(), parent, key, parent_key))


def null_safe_join(df: DataFrame, dim: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on every column of ``cols`` with null equal to null; keeps ``df``'s columns."""
    d = dim.select(*[F.col(c).alias(f"__d_{c}") for c in cols], *[c for c in dim.columns if c not in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"__d_{c}"))
        cond = e if cond is None else cond & e
    return df.join(d, cond, how).drop(*[f"__d_{c}" for c in cols])


def surrogate_first_seen(df: DataFrame, cols: Sequence[str], order_col: str, id_col: str) -> DataFrame:
    """Number distinct tuples of ``cols`` from 0 in order of first appearance.

    The distinct tuples are aggregated first (partial aggregation before the
    shuffle), then numbered by a distributed dense numbering over their first
    position, so no single task sees the whole dimension.
    """
    firsts = df.groupBy(*cols).agg(F.min(order_col).alias("__first"))
    return dense_number(firsts, "__first", id_col, start=0).drop("__first")


def dense_number(df: DataFrame, order_col: str, id_col: str, start: int = 0) -> DataFrame:
    """Number rows ``start, start+1, ...`` by a unique, orderable column.

    Implemented as a distributed prefix count: range-partition, count per
    partition, add each partition's offset. The ranged data is checkpointed so
    the partition boundaries are computed once.
    """
    ranged = _ranged(df, F.col(order_col).asc())
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__part", "__off")
    # offsets has one row per partition: a proven small broadcast.
    local = Window.partitionBy("__part").orderBy(F.col(order_col).asc())
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(id_col, (F.row_number().over(local) - 1 + F.col("__off") + F.lit(start)).cast("long"))
        .drop("__part", "__off")
    )


def compute_once(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, for plans that read it several times."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _ranged(df: DataFrame, order: Column) -> DataFrame:
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return compute_once(df.repartitionByRange(n, order).withColumn("__part", F.spark_partition_id()))


def running_sum_by_value(
    df: DataFrame, value: str, out: str, descending: bool = True, strict: bool = False
) -> DataFrame:
    """For each row: the sum of ``value`` over all rows whose value ranks at or before it.

    With ``descending`` the sum covers rows with value >= this row's (ties share
    one result, like a RANGE frame); with ``strict`` it covers only rows strictly
    before (value > this one's). Rows are first grouped by distinct value, then a
    distributed prefix sum runs over the distinct values: range partitions, a
    per-partition total, and an offset per partition. No single-partition window
    touches the data, whatever its size.
    """
    grouped = df.groupBy(value).agg(F.sum(value).alias("__s"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranged = _ranged(grouped.where(F.col(value).isNotNull()), order)
    totals = ranged.groupBy("__part").agg(F.sum("__s").alias("__t"))
    offsets = totals.withColumn(
        "__off",
        F.sum("__t").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__part", "__off")
    frame_end = -1 if strict else Window.currentRow
    local = Window.partitionBy("__part").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    prefix = (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn("__loc", F.sum("__s").over(local))
        .select(
            value,
            (F.coalesce(F.col("__off"), F.lit(0)) + F.coalesce(F.col("__loc"), F.lit(0))).alias(out),
        )
    )
    return df.join(prefix, value, "left")


def count_ranked_before(df: DataFrame, value: str, out: str, descending: bool = False) -> DataFrame:
    """For each row: how many rows have a strictly smaller (or, descending, larger) value."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__c"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranged = _ranged(counts.where(F.col(value).isNotNull()), order)
    totals = ranged.groupBy("__part").agg(F.sum("__c").alias("__t"))
    offsets = totals.withColumn(
        "__off",
        F.coalesce(F.sum("__t").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__part", "__off")
    local = Window.partitionBy("__part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn("__loc", F.coalesce(F.sum("__c").over(local), F.lit(0)))
        .select(value, (F.col("__off") + F.col("__loc")).cast("long").alias(out))
    )
    return df.join(prefix, value, "left")


def with_total(df: DataFrame, measure: str, out: str) -> DataFrame:
    """Attach the overall sum of ``measure`` to every row.

    The total is a scalar subquery: computed once by a partial-then-final
    aggregate and inlined as a value, with no join at all.
    """
    return df.withColumn(out, df.agg(F.sum(measure)).scalar())


def value_shares(df: DataFrame, col: str, count_col: str = "n", pct_col: str = "pct") -> DataFrame:
    """Each non-null value's count and percentage of the non-null rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    total = df.where(F.col(col).isNotNull()).agg(F.count(F.lit(1))).scalar()
    return counts.withColumn(pct_col, F.col(count_col) * F.lit(100.0) / total)
