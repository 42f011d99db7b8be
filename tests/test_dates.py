import datetime as dt

import pytest

from martforge.functions import date_key, iso_timestamp_utc, parse_transaction_ts

CASES = [
    ("1700000000", dt.datetime(2023, 11, 14, 22, 13, 20)),
    ("1700000000.5", dt.datetime(2023, 11, 14, 22, 13, 20, 500000)),
    ("4102444799", dt.datetime(2099, 12, 31, 23, 59, 59)),
    ("20251223", dt.datetime(1970, 8, 23, 9, 20, 23)),
    ("2025-12-23T10:30:00Z", dt.datetime(2025, 12, 23, 10, 30)),
    ("2025-12-23 10:30:00", dt.datetime(2025, 12, 23, 10, 30)),
    ("23/12/2025 10:30:00", dt.datetime(2025, 12, 23, 10, 30)),
    ("2025-12-23T23:30:00-03:00", dt.datetime(2025, 12, 24, 2, 30)),
    ("2025-12-23T10:30:00+05:30", dt.datetime(2025, 12, 23, 5, 0)),
    ("2025-03-04", dt.datetime(2025, 3, 4)),
    ("03/04/2025", dt.datetime(2025, 4, 3)),
    ("3/4/2025 08:15", dt.datetime(2025, 4, 3, 8, 15)),
    ("7/5/2024 3:26", dt.datetime(2024, 5, 7, 3, 26)),
    ("23/12/2025", dt.datetime(2025, 12, 23)),
    ("12/23/2025", dt.datetime(2025, 12, 23)),
    ("  1700000000 ", dt.datetime(2023, 11, 14, 22, 13, 20)),
    ("2025-12-23T10:30", dt.datetime(2025, 12, 23, 10, 30)),
    ("2025-12-23T10:30:00.1234567Z", dt.datetime(2025, 12, 23, 10, 30, 0, 123456)),
    ("0", None),
    ("-5", None),
    ("4102444800", None),
    ("1700000000000", None),
    ("now", None),
    ("31/02/2025", None),
    ("31/12/2023 23:59:60", None),
    ("2023-12-31 23:59:60", None),
    ("00/00/0000", None),
    ("2024-02-30", None),
    ("garbage", None),
    ("N/A", None),
    ("pending", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_parse_transaction_ts_cases(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, raw string")
    got = {r.i: r.ts for r in df.select("i", parse_transaction_ts("raw").alias("ts")).collect()}
    for i, (raw, want) in enumerate(CASES):
        assert got[i] == want, f"{raw!r}: {got[i]} != {want}"


def test_date_key(spark):
    df = spark.createDataFrame([("2025-12-31T23:30:00-03:00",), ("bad",)], "raw string")
    keys = [r.k for r in df.select(date_key(parse_transaction_ts("raw")).alias("k")).collect()]
    assert keys == [20260101, None]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("2022-02-03T00:04:35.000Z", dt.datetime(2022, 2, 3, 0, 4, 35)),
        ("2022-02-03", dt.datetime(2022, 2, 3)),
        ("2022-02-03T00:04:35", dt.datetime(2022, 2, 3, 0, 4, 35)),
        ("19/07/2022", None),
        ("not a date", None),
        (None, None),
    ],
)
def test_iso_timestamp_utc(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(iso_timestamp_utc("raw").alias("t")).first().t == want


def test_parse_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([("1700000000",), ("2025-12-23T23:30:00-03:00",)], "raw string")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = [r.t for r in df.select(parse_transaction_ts("raw").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20), dt.datetime(2025, 12, 24, 2, 30)]


def test_plan_has_no_python_udf(spark):
    df = spark.createDataFrame([("1700000000",)], "raw string").select(parse_transaction_ts("raw"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
