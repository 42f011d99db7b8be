"""Loading by content: a row whose content is stored already is not stored again.

The content of a row is every column but its key and the ids it refers to. Sales of equal
amounts at one moment, or equal lines of different carts, therefore count once, which
understates revenue; ``warehouse.load_star`` loads by key alone. A digest of the content is
stored with each row, so later loads compare digests and never read the old rows' columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.checks import row_counts
from martforge.operators.dedup import first_by, first_copy, first_copy_in_place
from martforge.operators.relational import unknown_ids
from martforge.plans.star import calendar, conform, sales_rows, star_dim_products, stored_item_rows, user_rows, with_sale_time
from martforge.schemas import DIM_USERS, STAR_TABLES, TableSpec
from martforge.sources.collections import RawCollections
from martforge.sources.store import TableStore

CONTENT_TABLES = tuple(replace(spec, ddl=f"{spec.ddl}, content_key STRING") for spec in STAR_TABLES)


def content_key(spec: TableSpec) -> F.Column:
    """A digest of a row's content; nulls are equal, text counts exactly."""
    content = [c for c in spec.columns if c != spec.primary_key and not c.endswith("_id") and c != "content_key"]
    return F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in content])))


def _offered(store: TableStore, name: str, raw: RawCollections, first: DataFrame, scratch: str) -> DataFrame:
    """The rows of one table that a delivery offers, with the document that brought each as ``source``.

    Facts are offered once everything they refer to is stored.
    """
    if name == "dim_date":
        return calendar(sales_rows(first)).withColumn("source", F.lit(""))
    if name == "dim_users":
        users = first_copy_in_place(raw.users, raw.users, f"{scratch}/repeated_users")
        return user_rows(users, replace(DIM_USERS, ddl=f"{DIM_USERS.ddl}, _id STRING")).withColumnRenamed("_id", "source")
    if name == "dim_products":
        sources = first_copy(raw.products).select(F.col("id").alias("product_id"), F.col("_id").alias("source"))
        return star_dim_products(raw.products).join(sources, "product_id")
    strangers = unknown_ids(first.select(F.col("userId").alias("user_id")), store.read("dim_users"), "user_id")
    if name == "fact_sales":
        sales = sales_rows(first).join(first.select(F.col("id").alias("sale_id"), F.col("_id").alias("source")), "sale_id")
        return strangers.others(sales)
    missing = unknown_ids(first.select(F.col("id").alias("sale_id")), store.read("fact_sales"), "sale_id")
    unlisted = unknown_ids(first.select(F.explode("products.id").alias("product_id")), store.read("dim_products"), "product_id")
    return unlisted.others(missing.others(strangers.others(stored_item_rows(first)))).withColumn("source", F.lit(""))


def load_by_content(spark: SparkSession, store: TableStore, raw: RawCollections, scratch: str) -> DataFrame:
    """Load one delivery table by table, and say what became of the offered rows.

    Of offered rows with equal content the first stays, by document and for items by sale and
    product. Rows whose content is stored, and then rows whose key is, are left out too.
    Stored rows never change. Returns ``table_name``, ``rows_offered``, ``batch_repeats``,
    ``content_stored``, ``key_stored``, ``rows_inserted`` and ``rows_stored``.
    """
    store.create(CONTENT_TABLES)
    with_sale_time(first_copy_in_place(raw.carts, raw.carts, f"{scratch}/repeated_carts")).write.parquet(f"{scratch}/first_carts")
    first = spark.read.parquet(f"{scratch}/first_carts")
    report = []
    for spec in CONTENT_TABLES:
        name, key = spec.name, spec.primary_key
        offered = _offered(store, name, raw, first, scratch).withColumn("content_key", content_key(spec))
        offered.write.parquet(f"{scratch}/{name}_offered")
        offered = spark.read.parquet(f"{scratch}/{name}_offered")
        order = ["source", *(c for c in ("sale_id", "product_id", key) if c in offered.columns)]
        stored = store.read(name)
        known_content = stored.select("content_key").distinct().withColumn("content_known", F.lit(True))
        known_key = stored.select(key).withColumn("key_known", F.lit(True))
        judged = first_by(offered, ["content_key"], order).join(known_content, "content_key", "left").join(known_key, key, "left")
        outcome = F.when(F.col("content_known"), "content").when(F.col("key_known"), "key").otherwise("new")
        judged.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{scratch}/{name}_judged")
        judged = spark.read.schema(offered.schema.add("outcome", "string")).parquet(f"{scratch}/{name}_judged")
        n = {r["outcome"]: r["count"] for r in judged.groupBy("outcome").count().collect()}
        content, by_key, new = (n.get(o, 0) for o in ("content", "key", "new"))
        if new:
            store.append(name, conform(judged.where("outcome = 'new'"), spec), spec)
        counts = row_counts({"offered": offered, "stored": store.read(name)})
        report.append((name, counts["offered"], counts["offered"] - content - by_key - new, content, by_key, new, counts["stored"]))
    columns = ("rows_offered", "batch_repeats", "content_stored", "key_stored", "rows_inserted", "rows_stored")
    return spark.createDataFrame(report, "table_name string, " + ", ".join(f"{c} bigint" for c in columns))
