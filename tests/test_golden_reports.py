"""Reports and snowflake tables on the hand-built delivery, with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.plans import quality, reports
from martforge.plans.star import Star, build_star


@pytest.fixture(scope="module")
def golden_star(golden_raw):
    return build_star(golden_raw)


def plain(df) -> list[tuple]:
    return [tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect()]


def test_top_products_per_state(golden_star):
    assert plain(reports.top_products_per_state(golden_star)) == [
        ("Bahia", "Desk", 1, 40.0), ("Bahia", "Pen", 2, 20.0),
        ("Pernambuco", "Lamp", 1, 80.0), ("Pernambuco", "Desk", 2, 40.0), ("Pernambuco", "Mug", 3, 20.0),
    ]
    assert [r.title for r in reports.top_products_per_state(golden_star, k=1).collect()] == ["Desk", "Lamp"]


def test_monthly_cohort_retention(golden_star):
    again = golden_star.fact_sales.where("sale_id = 100").withColumn("transaction_date", F.lit("2026-02-03").cast("timestamp_ntz"))
    longer = Star(**{**golden_star.tables(), "fact_sales": golden_star.fact_sales.unionByName(again)})
    assert plain(reports.monthly_cohort_retention(longer)) == [("2025-12", 0, 2, 2), ("2025-12", 2, 1, 2), ("2026-01", 0, 1, 1)]


def test_distinct_products_monthly(golden_star):
    assert sorted(plain(reports.approx_distinct_products_monthly(golden_star))) == [("2025-12", 3), ("2026-01", 2)]


def test_cart_total_reconciliation(golden_raw):
    units = F.aggregate("products", F.lit(0), lambda n, line: n + line["quantity"])
    carts = golden_raw.carts.withColumn("totalProducts", F.size("products")).withColumn("totalQuantity", units)
    assert quality.cart_total_reconciliation(carts).count() == 0
    wrong = carts.withColumn("total", F.when(F.col("id") == 101, 71.0).otherwise(F.col("total")))
    assert plain(quality.cart_total_reconciliation(wrong)) == [(101, 71.0, 70.0, 60.0, 60.0, 5, 5, 2, 2)]


def test_duplicate_cart_versions(golden_raw):
    twice = golden_raw.carts.unionByName(golden_raw.carts)
    assert [(r[0], r["documents"]) for r in quality.duplicate_cart_versions(twice).collect()] == [(100, 4)]


def test_user_measure_coercion(golden_raw):
    rows = {r[0]: tuple(r[1:]) for r in quality.user_measure_coercion(golden_raw.users).collect()}
    assert len(rows) == 6
    assert sorted(rows["height"]) == [1, 1, 3] and sorted(rows["weight"]) == [0, 0, 5]
