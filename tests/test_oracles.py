"""Spark queries compared with independent DuckDB SQL over the same Parquet tables."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from martforge import jobs
from martforge.plans import quality, reports, star
from tests.conftest import data_root

TABLES = ("raw_users", "raw_products", "raw_carts", "cart_updates", "user_updates")

ORACLES = {
    "parse_transaction_dates": (jobs.parse_transaction_dates, star.PARSE_TRANSACTION_DATES_SQL),
    "star_fact_sales": (jobs.star_fact_sales, star.STAR_FACT_SALES_SQL),
    "invalid_date_count": (jobs.invalid_date_count, star.with_star_sql(quality.INVALID_DATE_COUNT_SELECT)),
    "revenue_daily": (jobs.revenue_daily, star.with_star_sql(reports.REVENUE_DAILY_SQL)),
    "revenue_monthly": (jobs.revenue_monthly, star.with_star_sql(reports.REVENUE_MONTHLY_SQL)),
    "revenue_by_state": (jobs.revenue_by_state, star.with_star_sql(reports.REVENUE_BY_STATE_SQL)),
    "top_products": (jobs.top_products, star.with_star_sql(reports.TOP_PRODUCTS_SQL)),
    "pareto_products": (jobs.pareto_products, star.with_star_sql(reports.PARETO_PRODUCTS_SQL)),
    "pareto_cutoff": (jobs.pareto_cutoff, star.with_star_sql(reports.PARETO_CUTOFF_SQL)),
    "revenue_by_category": (jobs.revenue_by_category, star.with_star_sql(reports.REVENUE_BY_CATEGORY_SQL)),
    "category_shares": (jobs.category_shares, star.with_star_sql(reports.CATEGORY_SHARES_SQL)),
    "profile_products": (jobs.profile_products, star.with_star_sql(reports.PROFILE_PRODUCTS_SQL)),
    "profile_sales": (jobs.profile_sales, star.with_star_sql(reports.PROFILE_SALES_SQL)),
    "profile_items": (jobs.profile_items, star.with_star_sql(reports.PROFILE_ITEMS_SQL)),
    "profile_users": (jobs.profile_users, star.with_star_sql(reports.PROFILE_USERS_SQL)),
    "customer_spend_summary": (jobs.customer_spend_summary, star.with_star_sql(reports.CUSTOMER_SPEND_SUMMARY_SQL)),
    "basket_size_distribution": (jobs.basket_size_distribution, star.with_star_sql(reports.BASKET_SIZE_DISTRIBUTION_SQL)),
    "weekend_vs_weekday_revenue": (
        jobs.weekend_vs_weekday_revenue, star.with_star_sql(reports.WEEKEND_VS_WEEKDAY_REVENUE_SQL)),
    "revenue_by_state_month": (jobs.revenue_by_state_month, star.with_star_sql(reports.REVENUE_BY_STATE_MONTH_SQL)),
    "company_department_revenue": (
        jobs.company_department_revenue, star.with_star_sql(reports.COMPANY_DEPARTMENT_REVENUE_SQL)),
    "revenue_by_age_band_gender": (
        jobs.revenue_by_age_band_gender, star.with_star_sql(reports.REVENUE_BY_AGE_BAND_GENDER_SQL)),
    "discount_depth_by_category": (
        jobs.discount_depth_by_category, star.with_star_sql(reports.DISCOUNT_DEPTH_BY_CATEGORY_SQL)),
    "cumulative_daily_revenue": (jobs.cumulative_daily_revenue, star.with_star_sql(reports.CUMULATIVE_DAILY_REVENUE_SQL)),
    "month_over_month_growth": (jobs.month_over_month_growth, star.with_star_sql(reports.MONTH_OVER_MONTH_GROWTH_SQL)),
    "top_products_per_category": (
        jobs.top_products_per_category, star.with_star_sql(reports.TOP_PRODUCTS_PER_CATEGORY_SQL)),
    "brand_category_share": (jobs.brand_category_share, star.with_star_sql(reports.BRAND_CATEGORY_SHARE_SQL)),
    "revenue_by_quarter": (jobs.revenue_by_quarter, star.with_star_sql(reports.REVENUE_BY_QUARTER_SQL)),
    "star_revenue_by_brand": (jobs.star_revenue_by_brand, star.with_star_sql(reports.STAR_REVENUE_BY_BRAND_SQL)),
    "raw_key_violations": (jobs.raw_key_violations, quality.RAW_KEY_VIOLATIONS_SQL),
    "raw_reference_violations": (jobs.raw_reference_violations, quality.RAW_REFERENCE_VIOLATIONS_SQL),
    "raw_required_field_violations": (jobs.raw_required_field_violations, quality.RAW_REQUIRED_FIELD_VIOLATIONS_SQL),
    "raw_collection_counts": (jobs.raw_collection_counts, quality.RAW_COLLECTION_COUNTS_SQL),
    "brand_variants": (jobs.brand_variants, quality.BRAND_VARIANTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (datetime, date)):
        return v
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, name, folder):
    path = f"{data_root()}/{folder}"
    job, sql = ORACLES[name]
    got = job(spark, path).collect()
    want = _duck(path).execute(sql).fetchall()
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}"
    g, w = _bag(got), _bag(want)
    if g != w:
        only_g = list((g - w).elements())[:5]
        only_w = list((w - g).elements())[:5]
        pytest.fail(f"{name}: spark-only {only_g} duckdb-only {only_w}")
