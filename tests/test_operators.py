"""Operators: flattening, dedup, numbering, running sums, store publishing."""

import pytest

from martforge.operators.dedup import first_copy, first_copy_in_place, latest_copy
from martforge.operators.flatten import flatten, stringify_nested
from martforge.operators.relational import count_ranked_before, dense_number, running_sum_by_value, surrogate_first_seen
from martforge.plans import star
from martforge.session import run_folder
from martforge.sources.store import TableStore


def test_flatten_names_and_collisions(spark):
    df = spark.createDataFrame([(1, (2, (3,)))], "id int, a struct<b:int, c:struct<D:int>>")
    assert flatten(df).columns == ["id", "a_b", "a_c_D"]
    assert flatten(df, lower=True).columns == ["id", "a_b", "a_c_d"]
    clash = spark.createDataFrame([(1, (2,))], "a_b int, a struct<b:int>")
    with pytest.raises(ValueError):
        flatten(clash)


def test_stringify_nested(spark):
    df = spark.createDataFrame([(1, ["x", None], {"k": 1}, (None,)), (2, None, None, None)],
                               "id int, l array<string>, m map<string,int>, s struct<v:int>")
    rows = stringify_nested(df).orderBy("id").collect()
    assert (rows[0].l, rows[0].m, rows[0].s) == ('["x",null]', '{"k":1}', '{"v":null}')
    assert (rows[1].l, rows[1].m, rows[1].s) == (None, None, None)


def test_first_and_latest_copy(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (None, "c"), (2, "d"), (1, "c")], "id long, _id string")
    assert sorted(map(tuple, first_copy(df).collect())) == [(1, "a"), (2, "d")]
    assert sorted(map(tuple, latest_copy(df).collect())) == [(1, "c"), (2, "d")]


@pytest.mark.parametrize("parts", ["1", "3", "11"])
def test_numbering_and_running_sums_ignore_partitioning(spark, parts):
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        vals = [5, 3, 3, 9, None, 1, 9, 9, 2]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
        got = {r.i: r.a for r in running_sum_by_value(df, "v", "a").collect()}
        for i, v in enumerate(vals):
            want = None if v is None else sum(x for x in vals if x is not None and x >= v)
            assert got[i] == want
        ranks = {r.i: r.r for r in count_ranked_before(df, "v", "r").collect()}
        for i, v in enumerate(vals):
            if v is not None:
                assert ranks[i] == sum(1 for x in vals if x is not None and x < v)
        names = spark.createDataFrame([(n,) for n in ["b", "a", "é", "B", "c"]], "n string")
        numbered = {r.n: r.k for r in dense_number(names, "n", "k", start=1).collect()}
        assert numbered == {"B": 1, "a": 2, "b": 3, "c": 4, "é": 5}
        seen = spark.createDataFrame([("x", "3"), ("y", "1"), ("x", "2"), (None, "4")], "t string, _id string")
        ids = {r.t: r.k for r in surrogate_first_seen(seen, ["t"], "_id", "k").collect()}
        assert ids == {"y": 0, "x": 1, None: 2}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_store_publish_reset_and_sql(spark):
    store = TableStore(spark, run_folder(spark, "t-store"))
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    store.replace({"t1": a, "t2": a})
    store.append("t1", spark.createDataFrame([(2, "y")], "k long, v string"))
    assert store.sql("SELECT count(*) AS n FROM t1").first().n == 2
    written = store.write({"t2": store.read("t2").unionByName(spark.createDataFrame([(3, "z")], "k long, v string"))})
    assert store.read("t2").count() == 1
    store.publish(written)
    assert store.read("t2").count() == 2
    unwanted = store.write({"t2": a})
    store.discard(unwanted)
    assert store.read("t2").count() == 2 and not spark.catalog.tableExists(unwanted["t2"])
    store.reset()
    assert store.tables() == []


@pytest.mark.parametrize("tie", [False, True])
def test_first_copy_in_place_shuffles_documents_only_for_ties(spark, tie):
    rows = [("a3", 1, "late"), ("a1", 1, "first"), ("a2", 2, "only"), ("a4", None, "no id"), ("a5", 3, "x"), ("a6", 3, "y")]
    documents = spark.createDataFrame(rows + [("a1", 1, "first")] * tie, "_id string, id long, body string")
    found = first_copy_in_place(documents, documents, run_folder(spark, "first-copies"))
    assert sorted(found.collect()) == sorted(first_copy(documents).collect()) == [("a1", 1, "first"), ("a2", 2, "only"), ("a5", 3, "x")]
    assert ("Exchange hashpartitioning" in found._jdf.queryExecution().executedPlan().toString()) == tie


def test_stored_carts_give_the_same_items(spark):
    line = "array<struct<id:long,quantity:long,price:double,total:double,discountPercentage:double,discountedTotal:double>>"
    lines = [[(7, 1, 2.005, 2.0, 1.5, 1.9), (8, None, None, None, None, None)], [(7, 2, 1.0, 2.0, 0.0, 2.0), (7, 1, 2.01, 2.01, 1.0, 2.0), (None, 1, 1.0, 1.0, 0.0, 1.0)],
             [], None, [(None, 1, 1.0, 1.0, 0.0, 1.0), (9, 3, 1.0, 3.0, 0.0, 3.0)]]
    carts = spark.createDataFrame([(i, 5, x) for i, x in enumerate(lines)], f"id long, userId long, products {line}")
    expected = sorted(star.item_rows(carts).collect())
    assert sorted(star.stored_item_rows(carts).collect()) == expected and len(expected) == 4
