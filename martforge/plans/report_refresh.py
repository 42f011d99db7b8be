"""Stored revenue reports that follow the warehouse by signed changes.

Each report group keeps its number of rows, of priced rows, and its revenue. After an upsert
only the sales and items it touched are read, in the old and the new tables: what they were
worth is taken off their groups, and what they are worth now is added. The reports remember
which tables they describe, so refreshing again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import month_label
from martforge.plans.star import Star
from martforge.sources.store import TableStore

REPORTS = ("revenue_daily", "revenue_monthly", "revenue_by_state", "revenue_by_category")
_SOURCES = ("dim_users", "dim_products", "fact_sales", "fact_sales_items")
_SUMS = ("rows", "priced", "revenue")


def _groups(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, priced rows and revenue of every group of the four reports.

    Facts are added up by buyer or product before they meet the dimensions.
    """

    def added(df: DataFrame, *keys) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias("rows"), F.count("discountedtotal").alias("priced"),
                                     F.coalesce(F.sum("discountedtotal"), F.lit(0)).alias("revenue"))

    sales, items = tables["fact_sales"], tables["fact_sales_items"]
    parts = {
        "revenue_daily": added(sales, F.date_format("transaction_date", "yyyy-MM-dd").alias("group_key")),
        "revenue_monthly": added(sales, month_label("transaction_date").alias("group_key")),
        "revenue_by_state": added(sales, "user_id").join(tables["dim_users"].select("user_id", F.col("address_state").alias("group_key")), "user_id"),
        "revenue_by_category": added(items, "product_id").join(
            tables["dim_products"].select("product_id", F.col("category").alias("group_key")), "product_id"),
    }
    return _total([part.select(F.lit(name).alias("report"), "group_key", *_SUMS) for name, part in parts.items()])


def _total(parts: list[DataFrame]) -> DataFrame:
    """Groups of several tables added up; groups without rows are gone."""
    whole = reduce(DataFrame.unionByName, parts)
    summed = whole.groupBy("report", "group_key").agg(*[F.sum(c).cast("decimal(25,2)" if c == "revenue" else "long").alias(c) for c in _SUMS])
    return summed.where("rows != 0")


def _stored_in(store: TableStore) -> DataFrame:
    return store.spark.createDataFrame([(name, store.table_behind(name)) for name in _SOURCES], "table_name string, stored_in string")


def save_reports(store: TableStore) -> None:
    """Compute the reports from the whole warehouse."""
    store.replace({"revenue_reports": _groups({n: store.read(n) for n in _SOURCES}), "revenue_report_sources": _stored_in(store)})


def _touched(tables: dict[str, DataFrame], incoming: Star) -> dict[str, DataFrame]:
    """The facts that an upsert of ``incoming`` rows can have changed, or moved to another state."""
    users = incoming.dim_users.select("user_id", F.lit(True).alias("moved"))
    sent = incoming.fact_sales.select("sale_id", F.lit(True).alias("sent"))
    sales = tables["fact_sales"].join(users, "user_id", "left").join(sent, "sale_id", "left").where("moved or sent")
    items = tables["fact_sales_items"].join(incoming.fact_sales_items.select("item_id"), "item_id", "left_semi")
    return {**tables, "fact_sales": sales, "fact_sales_items": items}


def refresh_reports(store: TableStore, incoming: Star) -> DataFrame:
    """Bring the stored reports up to the warehouse after ``incoming`` was upserted into it.

    Returns every group whose revenue changed: ``report``, ``group_key``, ``revenue_before``
    and ``revenue_after`` (null where the group is absent or has no priced row).
    """
    described = {r["table_name"]: store.table(r["stored_in"]) for r in store.read("revenue_report_sources").collect()}
    before = store.read("revenue_reports")
    old = _groups(_touched(described, incoming)).select("report", "group_key", *[(-F.col(c)).alias(c) for c in _SUMS])
    new = _groups(_touched({n: store.read(n) for n in _SOURCES}, incoming))
    store.replace({"revenue_reports": _total([before, old, new]), "revenue_report_sources": _stored_in(store)})

    def shown(df: DataFrame, name: str) -> DataFrame:
        return df.select("report", "group_key", F.when(F.col("priced") > 0, F.col("revenue")).alias(name))

    a, b = shown(before, "revenue_before").alias("a"), shown(store.read("revenue_reports"), "revenue_after").alias("b")
    both = a.join(b, (F.col("a.report") == F.col("b.report")) & F.col("a.group_key").eqNullSafe(F.col("b.group_key")), "full")
    return both.where(~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))).select(
        F.coalesce("a.report", "b.report").alias("report"), F.coalesce("a.group_key", "b.group_key").alias("group_key"), "revenue_before", "revenue_after")
