"""Star and snowflake models on a small hand-built delivery with known answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.plans import quality, reports, star
from martforge.plans.star import build_star, items_content_dedup


@pytest.fixture(scope="module")
def golden_star(golden_raw):
    return build_star(golden_raw)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dim_users(golden_star):
    users = {r.user_id: r for r in golden_star.dim_users.collect()}
    assert sorted(users) == [1, 2, 3]
    assert users[1].firstname == "U1" and users[1].height == Decimal("170.50")
    assert users[2].height is None
    assert golden_star.dim_users.columns[:3] == ["user_id", "firstname", "lastname"]


def test_dim_products(golden_star):
    p = {r.product_id: r for r in golden_star.dim_products.collect()}
    assert len(p) == 5
    assert p[11].brand == "Nao Informado" and p[12].brand == "Nao Informado"
    assert p[13].brand == " Lux " and p[10].tags == '["a","b"]'
    assert p[10].price == Decimal("10.00")


def test_dim_date(golden_star):
    d = golden_star.dim_date.orderBy("date_id").collect()
    assert len(d) == 12
    assert d[0].full_date == dt.date(2025, 12, 23) and d[-1].full_date == dt.date(2026, 1, 3)
    assert sum(r.is_weekend for r in d) == 3
    assert d[0].month_name == "December" and d[0].day_of_week == "Tuesday" and d[0].quarter == 4


def test_fact_sales(golden_star):
    s = {r.sale_id: r for r in golden_star.fact_sales.collect()}
    assert sorted(s) == [100, 101, 102, 105]
    assert s[102].date_id == 20260101
    assert s[100].total == Decimal("96.00") and s[100].user_id == 1


def test_fact_items(golden_star, golden_raw):
    items = {r.item_id: r for r in golden_star.fact_sales_items.collect()}
    assert sorted(items) == ["100_10", "100_11", "101_11", "101_12", "102_13", "102_14"]
    i = items["100_10"]
    assert (i.quantity, i.price, i.total, i.discountpercentage, i.discountedtotal) == (
        4, Decimal("11.00"), Decimal("46.00"), Decimal("5.00"), Decimal("45.00"))
    assert star.star_fact_items(golden_raw.carts).count() == 8


def test_content_dedup(golden_star, golden_raw):
    kept = items_content_dedup(golden_star.fact_sales_items)
    assert kept.count() == 5
    assert kept.agg(F.sum("discountedtotal")).first()[0] == Decimal("160.00")
    assert "101_11" not in {r.item_id for r in kept.collect()}
    assert items_content_dedup(star.star_fact_items(golden_raw.carts)).count() == 7


def test_reports(golden_star):
    assert rows(reports.revenue_daily(golden_star), "full_date", "revenue") == [
        (dt.date(2025, 12, 23), Decimal("85.00")),
        (dt.date(2025, 12, 24), Decimal("0.00")),
        (dt.date(2025, 12, 27), Decimal("60.00")),
        (dt.date(2026, 1, 1), Decimal("55.00")),
    ]
    assert rows(reports.revenue_by_state(golden_star), "address_state", "revenue") == [
        ("Pernambuco", Decimal("140.00")), ("Bahia", Decimal("60.00"))]
    assert rows(reports.revenue_monthly(golden_star), "year_month", "revenue") == [
        ("2025-12", Decimal("145.00")), ("2026-01", Decimal("55.00"))]
    assert rows(reports.pareto_products(golden_star), "title", "revenue", "cumulative_pct") == [
        ("Desk", Decimal("80.00"), 80.0), ("Lamp", Decimal("80.00"), 80.0),
        ("Mug", Decimal("20.00"), 100.0), ("Pen", Decimal("20.00"), 100.0)]
    assert rows(reports.revenue_by_category(golden_star), "category", "revenue") == [
        ("home", Decimal("145.00")), ("office", Decimal("55.00"))]
    cut = {r.title: (r.cumulative_pct, r.within_cutoff) for r in reports.pareto_cutoff(golden_star).collect()}
    assert cut == {"Desk": (80.0, True), "Lamp": (80.0, True), "Mug": (100.0, False), "Pen": (100.0, False)}


def test_profiles(golden_star):
    u = reports.profile_users(golden_star).collect()
    assert {r.gender: r.pct for r in u} == {"female": pytest.approx(200 / 3), "male": pytest.approx(100 / 3)}
    assert u[0].overall_avg_age == 30.0
    p = reports.profile_products(golden_star).first()
    assert (p.categories, p.avg_price) == (2, 22.0)
    s = reports.profile_sales(golden_star).first()
    assert (s.gross_revenue, s.avg_ticket) == (Decimal("231.00"), 57.75)
    assert reports.profile_items(golden_star).first().units == 13


def test_quality(golden_raw):
    q = quality.cart_validation(golden_raw.carts, golden_raw.users)
    reasons = {r.id: r.reason for r in q.where("reason is not null").collect()}
    assert reasons == {100: "duplicate", 103: "unknown_user", 104: "bad_date"}
    orphans = {(r.fact_table, r.reason): r.rows for r in quality.orphan_facts_report(golden_raw).collect()}
    assert orphans[("fact_sales", "unknown_user")] == 1
    assert orphans[("fact_sales_items", "unknown_sale")] == 2
    assert orphans[("fact_sales_items", "unknown_product")] == 0
