"""Streams give the batch result whatever the arrival order of the documents."""

import pytest
from pyspark.sql import functions as F

from martforge.plans.star import build_star, star_fact_sales
from martforge.session import run_folder
from martforge.streaming import documents as streams


def _deliver(spark, carts, folder):
    """Write the carts as several files, later documents (larger _id) first."""
    rows = carts.orderBy(F.col("_id").desc()).collect()
    for i, part in enumerate([rows[:3], rows[3:]]):
        spark.createDataFrame(part, carts.schema).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_streams_match_batch_definitions(spark, golden_raw):
    root = run_folder(spark, "t-stream")
    folders = [f"{root}/in/late_first"]
    _deliver(spark, golden_raw.carts, folders[0])
    paths = [f"{folders[0]}/part0", f"{folders[0]}/part1"]

    streams.run_cart_facts(spark, paths, f"{root}/facts")
    got = sorted(map(tuple, streams.cart_facts(spark, f"{root}/facts").collect()))
    want = sorted(map(tuple, star_fact_sales(golden_raw.carts).collect()))
    assert got == want
    assert {r[0] for r in got} == {100, 101, 102, 103, 105}

    daily = {r.full_date: (r.sales, r.revenue) for r in streams.daily_revenue(spark, f"{root}/facts").collect()}
    expect = {
        r.d: (r.n, r.rev)
        for r in star_fact_sales(golden_raw.carts)
        .groupBy(F.to_date("transaction_date").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("discountedtotal").cast("decimal(25,2)").alias("rev"))
        .collect()
    }
    assert daily == expect


def test_late_carts_and_monitor(spark, golden_raw):
    root = run_folder(spark, "t-stream2")
    _deliver(spark, golden_raw.carts, f"{root}/in")
    paths = [f"{root}/in/part0", f"{root}/in/part1"]
    streams.run_invalid_dates_monitor(spark, paths, f"{root}/mon")
    hours = streams.invalid_dates_by_hour(spark, f"{root}/mon").collect()
    assert sum(r.documents for r in hours) == 7 and sum(r.invalid_dates for r in hours) == 1
    streams.run_late_carts(spark, paths, f"{root}/late")
    # The made-up _ids encode insert times in January 2021: only the second copy
    # of cart 100 (sold 2020-01-01) was inserted more than a day after its sale.
    late = streams.late_carts(spark, f"{root}/late").collect()
    assert [(r.id, r.transaction_ts.date().isoformat()) for r in late] == [(100, "2020-01-01")]
    assert late[0].lateness_hours > 24


def test_stopped_stream_reaches_the_same_days(spark, golden_raw):
    root = run_folder(spark, "t-stream3")
    _deliver(spark, golden_raw.carts, f"{root}/in")
    paths = [f"{root}/in/part*"]
    with pytest.raises(streams.StreamStopped):
        streams.run_cart_facts(spark, paths, f"{root}/stopped", max_files=1, stop_before=1)
    first = streams.daily_revenue(spark, f"{root}/stopped").collect()
    streams.run_cart_facts(spark, paths, f"{root}/stopped")
    streams.run_cart_facts(spark, paths, f"{root}/whole")
    whole = streams.daily_revenue(spark, f"{root}/whole").collect()
    assert first != whole
    assert streams.daily_revenue(spark, f"{root}/stopped").collect() == whole


def test_facts_wait_for_late_parents(spark, golden_raw):
    """Carts come first, users and products later, each in two parts with a stop between them."""
    root = run_folder(spark, "t-stream4")
    late = {"users": golden_raw.users, "products": golden_raw.products}
    for name, docs in late.items():  # an empty first delivery
        docs.limit(0).write.parquet(f"{root}/in/{name}/part0")
    _deliver(spark, golden_raw.carts, f"{root}/in/carts")
    paths = {n: [f"{root}/in/{n}/part*"] for n in streams.STREAMED}
    with pytest.raises(streams.StreamStopped):
        streams.run_warehouse(spark, paths, f"{root}/run", max_files=1, stop_before=1)
    streams.run_warehouse(spark, paths, f"{root}/run")
    waiting = streams.current_warehouse(spark, f"{root}/run")
    assert waiting.fact_sales.count() == waiting.fact_sales_items.count() == 0
    for name, docs in late.items():
        docs.orderBy(F.col("_id").desc()).write.parquet(f"{root}/in/{name}/part1")
    streams.run_warehouse(spark, paths, f"{root}/run")
    now, batch = streams.current_warehouse(spark, f"{root}/run").tables(), build_star(golden_raw).tables()
    for name in batch:
        assert sorted(map(tuple, now[name].collect())) == sorted(map(tuple, batch[name].collect())), name


def test_facts_do_not_sort_current_carts_again(spark, golden_raw):
    root = run_folder(spark, "t-stream5")
    for name in streams.STREAMED:
        docs = getattr(golden_raw, name).where("id is not null")
        docs.select("id", F.struct(*docs.columns).alias("doc")).write.parquet(f"{root}/{name}/batch_id=0")
    current = streams.current_warehouse(spark, root)
    for facts in (current.unchecked_sales, current.unchecked_items):
        assert facts.count() and "Window" not in facts._jdf.queryExecution().executedPlan().toString()
