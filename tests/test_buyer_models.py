"""Models of buyers on a shop's raw documents, and the monthly revenue gap."""

import pytest
from pyspark.sql import functions as F

from martforge.plans import quality, reports
from martforge.plans.star import build_star
from martforge.sources.collections import read_raw


@pytest.fixture(scope="module")
def star(spark, sf001):
    return build_star(read_raw(spark, sf001))


def test_revenue_gap_adds_up(spark, sf001, star):
    rows = quality.revenue_gap_monthly(read_raw(spark, sf001)).collect()
    headers = {r.year_month: r.revenue for r in reports.revenue_monthly(star).collect()}
    assert {r.year_month: r.header_revenue for r in rows} == {m: v or 0 for m, v in headers.items()}
    items = star.fact_sales_items.join(star.fact_sales.select("sale_id"), "sale_id").agg(F.sum("discountedtotal")).first()[0]
    assert sum(r.item_revenue for r in rows) == items
    assert all(r.header_revenue == r.item_revenue + r.no_product + r.unknown_product + r.header_gap for r in rows)
    assert all(any(r[c] for r in rows) for c in ("no_product", "unknown_product", "header_gap"))
