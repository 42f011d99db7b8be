"""Demand forecasts per product."""

from datetime import date, timedelta

import pytest

from martforge.plans.demand import forecast_units

START = date(2025, 12, 1)


def sold(spark, rows):
    """Units by product and days before the forecast's first day; 0 and less lie in the forecast itself."""
    return spark.createDataFrame([(p, START - timedelta(age), units) for p, age, units in rows], "product_id long, day date, units long")


def test_last_year_grown_and_shared_by_past_sales(spark):
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    history = [(1, 340, 60), (2, 364, 40), (1, 100, 100), (1, 400, 79), (2, 700, 21), (9, 5, 0)]
    got = {r.product_id: r.forecast for r in forecast_units(products, sold(spark, history), START).collect()}
    # 100 units a year ago, 200 last year and 100 the year before: 200 expected.
    assert got == pytest.approx({1: 200 * 240 / 303, 2: 200 * 62 / 303, 3: 200 / 303})
    later = sold(spark, [*history, (1, 0, 10_000), (2, -3, 500)])
    assert {r.product_id: r.forecast for r in forecast_units(products, later, START).collect()} == pytest.approx(got)


def test_short_and_empty_histories(spark):
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    short = forecast_units(products, sold(spark, [(1, 3, 8), (1, 40, 5)]), START)
    assert {r.product_id: r.forecast for r in short.collect()} == pytest.approx({1: 8 * 14 / 15, 2: 8 / 15})
    for start in (START, None):
        assert [r.forecast for r in forecast_units(products, sold(spark, []), start).collect()] == [0.0, 0.0]
