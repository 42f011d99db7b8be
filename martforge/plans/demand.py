"""Forecasts of the units that each product will sell."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.relational import compute_once
from martforge.sources.store import TableStore

#: A year in whole weeks, so that windows a year apart hold the same weekdays.
YEAR = 364


def units_sold(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Units per product and day (``product_id``, ``day``, ``units``)."""
    days = sales.select("sale_id", F.to_date("transaction_date").alias("day"))
    return items.select("sale_id", "product_id", "quantity").join(days, "sale_id").groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))


def forecast_units(products: DataFrame, sold: DataFrame, start: date | None, days: int = 28) -> DataFrame:
    """Units that each product is expected to sell in the ``days`` from ``start``, learned from the days before.

    The total is that of the same days a year earlier, times the growth from one year to the
    next; with less than two years of sales, it is that of the last ``days``. Products share it as they shared the
    sales of two years. Each counts as if it had sold one unit more, so new products get
    a small forecast. Without any sales all forecasts are 0.
    """
    age = F.datediff(F.lit(start).cast("date"), "day")
    added = lambda youngest, oldest: F.coalesce(F.sum(F.when(age.between(youngest, oldest), F.col("units"))), F.lit(0))
    recent, year_ago, last_year, year_before = sold.agg(
        added(1, days), added(YEAR - days + 1, YEAR), added(1, YEAR), added(YEAR + 1, 2 * YEAR)).first()
    total = year_ago * last_year / year_before if min(year_ago, last_year, year_before) > 0 else max(recent, 0)
    known = sold.groupBy("product_id").agg(F.greatest(added(1, 2 * YEAR), F.lit(0)).alias("weight"))
    weighed = products.select("product_id").join(known, "product_id", "left").withColumn("weight", F.coalesce("weight", F.lit(0)) + 1)
    share = F.col("weight") / weighed.agg(F.sum("weight")).scalar()
    return weighed.select("product_id", (F.lit(float(total)) * share).cast("double").alias("forecast"))


def forecast_demand(store: TableStore, days: int = 28) -> DataFrame:
    """Store the forecast for the ``days`` after the latest sale, and judge the method on the last ``days``.

    The stored table ``demand_forecast`` has ``product_id``, ``first_day`` and ``forecast``. Returned are the
    ``units`` that each product sold in the last ``days``, beside the ``forecast`` made from
    earlier sales alone.
    """
    sales, products = store.read("fact_sales"), store.read("dim_products")
    last = sales.agg(F.max(F.to_date("transaction_date"))).first()[0]
    start, following = (last - timedelta(days - 1), last + timedelta(1)) if last else (None, None)
    sold = compute_once(units_sold(sales, store.read("fact_sales_items")))
    ahead = forecast_units(products, sold, following, days)
    store.replace({"demand_forecast": ahead.select("product_id", F.lit(following).cast("date").alias("first_day"), "forecast")})
    actual = sold.where(F.col("day") >= F.lit(start).cast("date")).groupBy("product_id").agg(F.sum("units").alias("units"))
    judged = forecast_units(products, sold, start, days).join(actual, "product_id", "left")
    return judged.select("product_id", F.coalesce("units", F.lit(0)).cast("long").alias("units"), "forecast")
