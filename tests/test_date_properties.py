"""The sale-time parser agrees with a plain-Python reading of the same rules on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martforge.functions import parse_transaction_ts

EPOCH = dt.datetime(1970, 1, 1)
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?"
)
SLASH = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _make(y, mo, d, h=0, mi=0, s=0, us=0):
    try:
        return dt.datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None


def reference_parse(raw):
    if raw is None:
        return None
    t = raw.strip(" \t\n\r\f\v")
    if NUMBER.fullmatch(t):
        num = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        if 0 < num < 4102444800:
            return EPOCH + dt.timedelta(microseconds=int(num * 1_000_000))
        return None
    if re.match(r"[0-9]{4}-", t):
        m = ISO.fullmatch(t)
        if not m:
            return None
        y, mo, d, h, mi, s, frac, zone = m.groups()
        us = int((frac or "")[:6].ljust(6, "0")) if frac else 0
        local = _make(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), us)
        if local is None or zone in (None, "Z"):
            return local
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        sign = -1 if zone[0] == "-" else 1
        return local - sign * dt.timedelta(hours=oh, minutes=om)
    m = SLASH.fullmatch(t)
    if not m:
        return None
    a, b, y, h, mi, s = m.groups()
    rest = (int(h or 0), int(mi or 0), int(s or 0))
    return _make(int(y), int(b), int(a), *rest) or _make(int(y), int(a), int(b), *rest)


def _pad(n, width):
    return str(n).zfill(width)


iso_text = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, timed: (
        f"{_pad(y, 4)}-{_pad(mo, 2)}-{_pad(d, 2)}"
        + (f"{sep}{h}:{_pad(mi, 2)}" + (f":{_pad(s, 2)}" + (f".{frac}" if frac else "") if s is not None else "")
           if timed else "")
        + zone
    ),
    st.integers(1900, 2200), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " "]),
    st.integers(0, 25), st.integers(0, 61), st.one_of(st.none(), st.integers(0, 60)),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=9)),
    st.sampled_from(["", "Z", "-03:00", "+05:30", "+14:00", "-24:00", "+01:75"]), st.booleans(),
)
slash_text = st.builds(
    lambda a, b, y, time: f"{a}/{b}/{_pad(y, 4)}" + time,
    st.integers(0, 35), st.integers(0, 35), st.integers(1900, 2200),
    st.sampled_from(["", " 8:15", " 23:59:59", " 24:00", " 7:5"]),
)
numbers = st.one_of(
    st.integers(-10, 5_000_000_000).map(str),
    st.decimals(0, 4_200_000_000, places=7, allow_nan=False).map(str),
)
noise = st.sampled_from(["", "  ", "N/A", "pending", "31/02/2024", "00/00/0000", "now", "2025-12", "1e9"])
padded = st.tuples(st.sampled_from(["", " ", "\t"]), st.one_of(iso_text, slash_text, numbers, noise),
                   st.sampled_from(["", " "])).map("".join)


# Years start at 1900: Python datetimes cannot hold year 0, which Spark reads as a real year.
@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(padded, st.none()), min_size=20, max_size=120))
def test_parser_matches_reference(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    got = {r.i: r.ts for r in df.select("i", parse_transaction_ts("raw").alias("ts")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == reference_parse(t), repr(t)
