"""Plan shape: fact-sized work stays in the JVM and never funnels through one partition."""

import re

import pytest

from martforge import jobs
from martforge.plans.star import build_star
from martforge.sources.collections import read_raw

FACT_SIZED = [
    "revenue_daily", "revenue_monthly", "revenue_by_state", "top_products", "revenue_by_category",
    "customer_spend_summary", "monthly_cohort_retention", "basket_size_distribution", "brand_category_share",
    "top_products_per_category", "top_products_per_state", "discount_depth_by_category", "star_fact_items",
    "star_fact_sales", "star_dim_users", "star_dim_products", "revenue_by_state_month", "weekend_vs_weekday_revenue",
    "parse_transaction_dates", "cart_total_reconciliation", "duplicate_cart_versions", "snow_fact_items",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(plan: str) -> list[str]:
    """Window operators without partition keys: their node prints two bracket groups, not three."""
    found = []
    for line in plan.splitlines():
        at = line.find("+- Window [")
        if at < 0 and not line.lstrip().startswith("Window ["):
            continue
        text = line[line.find("Window [") + len("Window "):]
        groups, depth = 0, 0
        for ch in text:
            if ch == "[":
                depth += 1
                groups += depth == 1
            elif ch == "]":
                depth -= 1
        if groups == 2:
            found.append(line.strip())
    return found


@pytest.mark.parametrize("name", FACT_SIZED)
def test_no_python_and_no_global_window(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert not _global_windows(plan)


def test_global_window_is_detected(spark, sf0001):
    # The running total over calendar days is a deliberate global window (bounded by days).
    assert _global_windows(_plan(jobs.cumulative_daily_revenue(spark, sf0001)))


def test_scans_are_pruned(spark, sf0001):
    plan = getattr(jobs, "revenue_by_state")(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "address:struct<state:string>" in plan
    assert "firstName" not in plan and "products" not in plan


@pytest.fixture
def no_broadcast(spark):
    """Plan joins as for tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name, key",
    [
        ("revenue_by_state", "user_id"), ("revenue_by_state_month", "user_id"), ("customer_spend_summary", "user_id"),
        ("company_department_revenue", "user_id"), ("monthly_cohort_retention", "user_id"),
        ("top_products", "product_id"), ("revenue_by_category", "product_id"),
    ],
)
def test_hot_keys_are_reduced_before_their_shuffle(spark, sf0001, no_broadcast, name, key):
    lines = _plan(getattr(jobs, name)(spark, sf0001)).splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines) if f"Exchange hashpartitioning({key}#" in line]
    facts = [line for line in below if not re.search(rf"Project \[id#\d+L AS {key}#\d+L\]$", line)]  # a dimension's ids
    assert facts and all("HashAggregate" in line for line in facts)


def test_cart_lines_are_merged_before_users_are_checked(spark, sf0001, no_broadcast):
    items = build_star(read_raw(spark, sf0001)).fact_sales_items
    lines = _plan(items).splitlines()
    merges = [i for i, line in enumerate(lines) if "HashAggregate(keys=[sale_id#" in line]
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line]
    assert merges and len(joins) == 2 and max(joins) < min(merges)


def test_content_rule_shuffles_items_not_carts(spark, sf0001):
    plan = _plan(jobs.star_fact_items_content_dedup(spark, sf0001))
    assert "Exchange hashpartitioning(quantity#" in plan and "Exchange hashpartitioning(id#" not in plan
