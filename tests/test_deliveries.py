"""What later deliveries do to stored warehouses: upserts, content loads, reports, histories and exports."""

import glob
import hashlib
import hmac
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martforge.plans import content_rule, deliveries, exports, history
from martforge.plans.star import build_star, first_carts
from martforge.session import run_folder
from martforge.sources.collections import  read_updates
from martforge.sources.store import TableStore
from tests.conftest import GOLDEN_PRODUCTS, _line, write_collections


def new_store(spark, purpose: str) -> tuple[TableStore, str]:
    root = run_folder(spark, purpose)
    return TableStore(spark, f"{root}/wh"), f"{root}/scratch"


# A made-up second delivery: user 2 moves to another state, user 4 is new; cart 101 comes again
# with a bad date and other lines, cart 102 with another total, cart 200 is new and repeats a line.
# The last cart belongs to nobody known and lengthens the calendar by 29 days.
LATER_USERS = [
    {"id": 2, "firstName": "U2", "gender": "male", "age": 40, "address": {"city": "Recife", "state": "Pernambuco"}},
    {"id": 4, "firstName": "U4", "address": {"city": "Natal", "state": None}},
]
LATER_CARTS = [
    {"id": 101, "userId": 2, "total": 7, "discountedTotal": 6, "transaction_date": "pending", "products": [_line(12, 9, 5, 45, 0, 45)]},
    {"id": 102, "userId": 3, "total": 70, "discountedTotal": 58.5, "transaction_date": "2026-01-02", "products": []},
    {"id": 200, "userId": 4, "total": 25, "discountedTotal": 20, "transaction_date": "28/12/2025", "products": [_line(14, 1, 25, 25, 20, 20)]},
    {"id": 201, "userId": 77, "total": 1, "discountedTotal": 1, "transaction_date": "28/12/2025", "products": [_line(14, 1, 1, 1, 0, 1)]},
    {"id": 202, "userId": 78, "total": 1, "discountedTotal": 1, "transaction_date": "2026-02-01", "products": []},
]


@pytest.fixture(scope="module")
def later(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("later"))
    write_collections(folder, {"user_updates": LATER_USERS, "cart_updates": LATER_CARTS, "raw_products": GOLDEN_PRODUCTS})
    delivery = read_updates(spark, folder, fmt="json")
    newer = F.concat(F.lit("7"), F.substring("_id", 2, 23))
    return type(delivery)(delivery.users.withColumn("_id", newer), delivery.products, delivery.carts.withColumn("_id", newer))


@pytest.fixture
def nothing_small(spark):
    """Joins as Spark plans them where both sides are large."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_loaded_facts_are_not_shuffled_to_find_their_parents(spark, golden_raw, nothing_small, tmp_path):
    first_carts(golden_raw.carts).write.parquet(f"{tmp_path}/first")
    loaded = build_star(golden_raw, spark.read.parquet(f"{tmp_path}/first"))
    assert "SortMergeJoin" not in loaded.fact_sales._jdf.queryExecution().toString()
    assert "SortMergeJoin" not in loaded.fact_sales_items._jdf.queryExecution().toString()
    built = build_star(golden_raw)
    for name in ("fact_sales", "fact_sales_items"):
        assert sorted(map(str, loaded.tables()[name].collect())) == sorted(map(str, built.tables()[name].collect()))


def test_items_offered_by_content_are_not_shuffled_to_find_their_parents(spark, golden_raw, nothing_small, tmp_path):
    first_carts(golden_raw.carts).write.parquet(f"{tmp_path}/first")
    first, store = spark.read.parquet(f"{tmp_path}/first"), new_store(spark, "t-offered")[0]
    built = build_star(golden_raw).tables()
    store.replace({name: built[name] for name in ("dim_users", "dim_products", "fact_sales")})
    offered = content_rule._offered(store, "fact_sales_items", golden_raw, first, f"{tmp_path}/scratch")
    assert "SortMergeJoin" not in offered._jdf.queryExecution().toString()
    assert sorted(r.item_id for r in offered.collect()) == sorted(r.item_id for r in built["fact_sales_items"].collect())


def test_content_is_stored_once(spark, golden_raw, later):
    store, scratch = new_store(spark, "t-content")
    first = {r.table_name: r[1:] for r in content_rule.load_by_content(spark, store, golden_raw, f"{scratch}/1").collect()}
    assert first["dim_users"] == (3, 0, 0, 0, 3, 3)
    assert first["fact_sales_items"] == (6, 1, 0, 0, 5, 5)  # 101_11 equals a line of cart 100
    before = {n: set(map(tuple, store.read(n).collect())) for n in store.tables()}
    second = {r.table_name: r[1:] for r in content_rule.load_by_content(spark, store, later, f"{scratch}/2").collect()}
    assert second["dim_users"] == (2, 0, 0, 1, 1, 4)
    assert second["fact_sales"] == (2, 0, 0, 1, 1, 5)
    assert second["fact_sales_items"] == (2, 0, 1, 1, 0, 5)  # 200_14 repeats a stored line, 101_12 has a stored key
    assert all(r[0] == sum(r[1:5]) for r in [*first.values(), *second.values()])
    assert all(before[n] <= set(map(tuple, store.read(n).collect())) for n in before)


def test_user_versions(spark, golden_raw, later):
    store, _ = new_store(spark, "t-history")
    history.load_user_versions(store, golden_raw.users)
    closed = {(r.user_id, r.version): r for r in history.user_history(store).collect()}
    assert {k: r.is_current for k, r in closed.items()} == {(1, 1): False, (1, 2): True, (2, 1): True, (3, 1): True}
    for _ in range(2):  # the second time adds nothing
        history.load_user_versions(store, later.users)
        rows = {(r.user_id, r.version): r for r in history.user_history(store).collect()}
        assert set(rows) == set(closed) | {(2, 2), (4, 1)}
    assert rows[1, 1] == closed[1, 1]
    assert rows[2, 1].valid_to == rows[2, 2].valid_from
    assert rows[2, 2].valid_to is None and rows[2, 2].is_current and not rows[2, 1].is_current
    # Back to older values, then the same again: one more version, made up from the first document.
    again = golden_raw.users.where("id = 2").withColumn("_id", F.explode(F.array(F.lit("8" * 24), F.lit("9" * 24))))
    history.load_user_versions(store, again)
    assert {r.version for r in history.user_history(store).where("user_id = 2").collect()} == {1, 2, 3}
