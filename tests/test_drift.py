"""Documents that no longer have their declared shape."""

from pyspark.sql import types as T

from martforge.plans.drift import drift_report, read_drifted

DDL = "id BIGINT, age INT, price DOUBLE, ok BOOLEAN, tags ARRAY<STRING>, home STRUCT<city: STRING, at: STRUCT<lat: STRING>>"
# Made-up documents: a fitting one, drifted ones, nulls, and text that is no object.
DOCUMENTS = [
    '{"id": 1, "age": 30, "price": 2.5, "ok": true, "tags": ["a"], "home": {"city": "Recife", "at": {"lat": "1"}}}',
    '{"id": 2, "age": "34", "price": 2, "ok": null, "tags": null, "home": null}',
    '{"id": 2, "age": "old", "price": "7", "ok": "yes", "tags": [], "home": {"town": null, "at": {"lat": 1.5}}}',
    '{"id": null, "Age": 3, "price": 1e3, "ok": false, "tags": "a", "home": "Recife"}',
    "[1]",
    "{broken",
    None,
]


def test_every_departure_is_counted_once_a_document(spark):
    schema = T.StructType.fromDDL(DDL)
    documents = spark.createDataFrame([(d,) for d in DOCUMENTS], "document string")
    found = {(r.field, r.problem): r.documents for r in drift_report(documents, schema).collect()}
    assert found == {
        ("age", "type"): 2, ("price", "type"): 1, ("ok", "type"): 1, ("home.town", "unexpected"): 1, ("home.city", "missing"): 1,
        ("home.at.lat", "type"): 1, ("age", "missing"): 1, ("Age", "unexpected"): 1, ("tags", "type"): 1, ("home", "type"): 1, ("", "type"): 2,
    }
    assert drift_report(documents.limit(0), schema).count() == 0


def test_what_fits_is_read(spark):
    schema = T.StructType.fromDDL(DDL)
    documents = spark.createDataFrame([(d,) for d in DOCUMENTS[:4]], "document string")
    rows = read_drifted(documents, schema)
    assert [f.dataType for f in rows.schema] == [f.dataType for f in schema]
    assert [r.asDict(recursive=True) for r in rows.collect()] == [
        {"id": 1, "age": 30, "price": 2.5, "ok": True, "tags": ["a"], "home": {"city": "Recife", "at": {"lat": "1"}}},
        {"id": 2, "age": 34, "price": 2.0, "ok": None, "tags": None, "home": None},
        {"id": 2, "age": None, "price": 7.0, "ok": None, "tags": [], "home": {"city": None, "at": {"lat": "1.5"}}},
        {"id": None, "age": None, "price": 1000.0, "ok": False, "tags": None, "home": None},
    ]
