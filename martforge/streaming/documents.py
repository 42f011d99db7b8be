"""Incremental processing of document streams.

Documents arrive as Parquet files in any order. Stateful work (first copy per
id, latest profile per user id, counts per arrival hour) is a streaming
aggregation whose state lives in Spark's state store under the query's
checkpoint, so a restarted query resumes exactly where it stopped.

Sinks are ``foreachBatch`` writers of a change log: every micro-batch writes
the rows it changed to a folder named after its batch id, in overwrite mode.
A batch replayed after a failure rewrites the same folder, so nothing is lost
or doubled. The current table is the latest logged row per key, so a late
document takes the place of what counted before, however late it arrives.
For large state, use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martforge.functions import insert_time, parse_transaction_ts
from martforge.plans.star import Star, build_star, sales_rows, user_rows, with_sale_time
from martforge.schemas import raw_schema
from martforge.session import run_folder
from martforge.sources.collections import RawCollections



def document_stream(spark: SparkSession, paths: Sequence[str], schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """One stream over several delivery folders or files (declared schema, no inference)."""
    limit = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    streams = [
        spark.readStream.schema(schema).options(**limit).parquet(p) for p in paths
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


class StreamStopped(RuntimeError):
    """Raised by a stream that was told to stop before one of its micro-batches."""


def _start(query_df: DataFrame, mode: str, sink, checkpoint: str, stop_before: int | None = None) -> StreamingQuery:
    """Start a query over all documents that are there now; ``stop_before`` rehearses a restart."""

    def guarded(batch: DataFrame, batch_id: int) -> None:
        if stop_before is not None and batch_id >= stop_before:
            raise StreamStopped(f"stopped before micro-batch {batch_id}")
        sink(batch, batch_id)

    writer = query_df.writeStream.outputMode(mode).foreachBatch(guarded).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        try:
            q.awaitTermination()
        except StreamingQueryException as error:
            if StreamStopped.__name__ in str(error):
                raise StreamStopped(str(error).splitlines()[0]) from None
            raise


def _run(query_df: DataFrame, mode: str, sink, checkpoint: str, stop_before: int | None = None) -> None:
    _finish(_start(query_df, mode, sink, checkpoint, stop_before))


def _batch_writer(log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    return write


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """All batches of a change log; ``batch_id`` comes from the folder names."""
    return spark.read.parquet(log)


def latest_logged(spark: SparkSession, log: str, key: str) -> DataFrame:
    """The last logged row per key across all batches of a change log."""
    rows = read_log(spark, log)
    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "batch_id")


# ---------------------------------------------------------------- carts


def _first_copies(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """State per non-null id: ``columns`` of the document with the smallest ``_id`` so far."""
    body = F.struct("_id", "id", *columns)
    return docs.where(F.col("id").isNotNull()).groupBy("id").agg(F.min_by(body, F.col("_id")).alias("doc"))


def _logged_copies(spark: SparkSession, log: str) -> DataFrame:
    return latest_logged(spark, log, "id").select("doc.*")


def run_cart_facts(
    spark: SparkSession, paths: Sequence[str], root: str, max_files: int | None = None, stop_before: int | None = None
) -> None:
    """Maintain the header of the first copy (smallest ``_id``) per cart id as a change log."""
    docs = document_stream(spark, paths, raw_schema("raw_carts"), max_files)
    header = ("userId", "total", "discountedTotal", "totalProducts", "totalQuantity", parse_transaction_ts("transaction_date").alias("ts"))
    _run(_first_copies(docs, *header), "update", _batch_writer(f"{root}/first_copies"), f"{root}/_checkpoint", stop_before)


def cart_facts(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact as maintained by the stream: valid first copies."""
    return sales_rows(_logged_copies(spark, f"{root}/first_copies"))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue per day of the sales fact that ``run_cart_facts`` maintains.

    A day counts what its carts are worth now: an earlier copy that arrives late corrects
    the days written before, and a day left without sales is gone.
    """
    days = cart_facts(spark, root).groupBy(F.to_date("transaction_date").alias("full_date"))
    return days.agg(F.count("*").alias("sales"), F.sum("discountedtotal").cast("decimal(25,2)").alias("revenue")).orderBy("full_date")


def run_invalid_dates_monitor(spark: SparkSession, paths: Sequence[str], root: str) -> None:
    """Count documents and unparseable sale times per hour of arrival."""
    docs = document_stream(spark, paths, raw_schema("raw_carts"))
    hourly = docs.groupBy(F.date_trunc("HOUR", insert_time("_id")).alias("ingest_hour")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(parse_transaction_ts("transaction_date").isNull()).alias("invalid_dates"),
    )
    _run(hourly, "update", _batch_writer(f"{root}/hours"), f"{root}/_checkpoint")


def invalid_dates_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return (
        latest_logged(spark, f"{root}/hours", "ingest_hour")
        .select(F.col("ingest_hour").cast("timestamp_ntz"), "documents", "invalid_dates")
        .orderBy("ingest_hour")
    )


def run_late_carts(spark: SparkSession, paths: Sequence[str], root: str, min_delay_s: int = 86400) -> None:
    """Append every document inserted more than ``min_delay_s`` after its sale time."""
    docs = document_stream(spark, paths, raw_schema("raw_carts"))
    ts = parse_transaction_ts("transaction_date")
    late = (
        docs.select("_id", "id", ts.alias("transaction_ts"), insert_time("_id").alias("ingest_ts"))
        .withColumn(
            "lateness_s",
            F.unix_micros(F.col("ingest_ts").cast("timestamp")) - F.unix_micros(F.col("transaction_ts").cast("timestamp")),
        )
        .where(F.col("transaction_ts").isNotNull() & (F.col("lateness_s") > min_delay_s * 1_000_000))
        .select("_id", "id", "transaction_ts", "ingest_ts", (F.col("lateness_s") / 3.6e9).alias("lateness_hours"))
    )
    q = (
        late.writeStream.format("parquet")
        .option("path", f"{root}/late_carts")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def late_carts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/late_carts").orderBy("_id")


# ---------------------------------------------------------------- users


def run_user_latest(spark: SparkSession, paths: Sequence[str], root: str) -> None:
    """Keep the latest document (largest ``_id``) per user id."""
    docs = document_stream(spark, paths, raw_schema("raw_users"))
    body = F.struct(*[F.col(c) for c in docs.columns])
    latest = docs.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(body, F.col("_id")).alias("doc"))
    _run(latest, "update", _batch_writer(f"{root}/latest_users"), f"{root}/_checkpoint")


def user_latest(spark: SparkSession, root: str) -> DataFrame:
    docs = latest_logged(spark, f"{root}/latest_users", "id").select("doc.*")
    return user_rows(docs)


# ---------------------------------------------------------------- warehouse

#: Collections of the warehouse streams, with the schema of their documents.
STREAMED = {"users": "raw_users", "products": "raw_products", "carts": "raw_carts"}


def run_warehouse(
    spark: SparkSession, paths: dict[str, Sequence[str]], root: str, max_files: int | None = None, stop_before: int | None = None
) -> None:
    """Take in user, product and cart documents, each collection as a stream of its own.

    ``paths`` gives the deliveries of ``users``, ``products`` and ``carts``. Each stream keeps
    the first copy per id in its state and logs every change. Facts are logged whether or
    not their user and products are known, and so wait for them.
    """
    queries = []
    for name, schema in STREAMED.items():
        docs = document_stream(spark, paths[name], raw_schema(schema), max_files)
        copies = _first_copies(docs, *[c for c in docs.columns if c not in ("_id", "id")])
        queries.append(_start(copies, "update", _batch_writer(f"{root}/{name}"), f"{root}/_checkpoints/{name}", stop_before))
    _finish(*queries)


def current_warehouse(spark: SparkSession, root: str) -> Star:
    """The five star tables as of all documents taken in so far.

    A sale shows once its user has arrived, an item once its product has too. A late
    earlier copy replaces what is shown, or removes it if that copy is invalid. The current carts
    are written once, and the three tables made from them read them there.
    """
    current = RawCollections(*(_logged_copies(spark, f"{root}/{name}") for name in STREAMED))
    carts = run_folder(spark, "current-carts")
    with_sale_time(current.carts).write.parquet(carts)
    return build_star(current, spark.read.parquet(carts))
