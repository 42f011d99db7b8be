"""Date and time expressions.

Sale times arrive as text in many shapes (Unix seconds, ISO with or without an
offset, SQL style, day-first and month-first). ``parse_transaction_ts`` reads
them with one ``coalesce`` of native expressions, so parsing stays inside
whole-stage code generation; no Python runs per row. Results are UTC wall-clock
``timestamp_ntz`` values, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix seconds are accepted strictly between these bounds (0 and 2100-01-01).
EPOCH_LOW = 0
EPOCH_HIGH = 4102444800

def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# yyyy-MM-dd, optional [T or space]H:mm[:ss[.fraction]], optional Z or +HH:MM / -HH:MM
_ISO_RE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
# d/M/yyyy with an optional ' H:mm' or ' H:mm:ss'
_SLASH_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
# Product metadata times: yyyy-MM-dd[THH:mm:ss[.fraction]][Z]
_META_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?)?Z?$"

_WS_EDGES = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element array lambda).

    Keeps a regex evaluated once per row however often its groups are used, and
    keeps the generated code small when Catalyst copies the expression into
    both a filter and a projection.
    """
    return F.transform(F.array(value), body)[0]


def _groups(text: Column, pattern: str, n: int) -> Column:
    """The ``n`` capture groups of a (validated) match, as an array of strings ("" when absent)."""
    template = "\u0001".join(f"${i}" for i in range(1, n + 1))
    return F.split(F.regexp_replace(text, pattern, template), "\u0001", -1)


def _int(parts: Column, idx: int, default: int = 0) -> Column:
    g = parts[idx]
    return F.when(g == "", F.lit(default)).otherwise(g.cast("int"))


def _seconds(parts: Column, sec_idx: int, frac_idx: int | None) -> Column:
    """Seconds with up to six fraction digits as decimal(8,6); null from 60 on."""
    sec = F.when(parts[sec_idx] == "", F.lit("0")).otherwise(parts[sec_idx])
    if frac_idx is None:
        value = sec.cast("decimal(8,6)")
        return F.when(value < 60, value)
    frac = F.substring(parts[frac_idx], 1, 6)
    value = F.concat(sec, F.lit("."), F.rpad(frac, 6, "0")).cast("decimal(8,6)")
    return F.when(value < 60, value)


def _epoch_seconds(text: Column) -> Column:
    num = text.try_cast("decimal(38,6)")
    micros = (num * F.lit(1_000_000)).cast("long")
    in_range = (num > F.lit(EPOCH_LOW)) & (num < F.lit(EPOCH_HIGH))
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros, _epoch_ntz()))


def _iso_parts(p: Column) -> Column:
    local = F.try_make_timestamp_ntz(
        _int(p, 0), _int(p, 1), _int(p, 2), _int(p, 3), _int(p, 4), _seconds(p, 5, 6)
    )
    zone = p[7]
    off_h = F.substring(zone, 2, 2).cast("int")
    off_m = F.substring(zone, 5, 2).cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    shifted = F.timestamp_add("MINUTE", -sign * (off_h * 60 + off_m), local)
    return (
        F.when((zone == "") | (zone == "Z"), local)
        .when((off_h <= 23) & (off_m <= 59), shifted)
    )


def _slash_parts(p: Column) -> Column:
    def at(day: Column, month: Column) -> Column:
        return F.try_make_timestamp_ntz(_int(p, 2), month, day, _int(p, 3), _int(p, 4), _seconds(p, 5, None))

    return F.coalesce(at(_int(p, 0), _int(p, 1)), at(_int(p, 1), _int(p, 0)))


def _parse_text(t: Column) -> Column:
    return (
        F.when(t.rlike(_NUMBER_RE), _epoch_seconds(t))
        .when(t.rlike(r"^[0-9]{4}-"), F.when(t.rlike(_ISO_RE), _bind(_groups(t, _ISO_RE, 8), _iso_parts)))
        .when(t.rlike(_SLASH_RE), _bind(_groups(t, _SLASH_RE, 6), _slash_parts))
    )


def parse_transaction_ts(col: Column | str) -> Column:
    """Parse mixed-format sale times to a UTC ``timestamp_ntz``; bad text gives null.

    The text, with surrounding white space removed, is read by the first rule
    that applies:

    1. a plain decimal number is Unix seconds when strictly between 0 and
       4102444800 (fraction kept to microseconds), otherwise null - so
       ``20240305`` is an instant in 1970 and millisecond values are null;
    2. text starting with ``yyyy-`` is ISO / SQL style with an optional offset,
       converted to UTC (no offset means UTC);
    3. ``d/M/yyyy[ H:mm[:ss]]`` read day first;
    4. the same read month first.

    Impossible dates (``31/02/2024``), blanks and other text give null.
    """
    raw = F.col(col) if isinstance(col, str) else col
    return _bind(F.regexp_replace(raw, _WS_EDGES, ""), _parse_text)


def iso_timestamp_utc(col: Column | str) -> Column:
    """Strict ``yyyy-MM-dd[THH:mm:ss[.fraction]][Z]`` read as UTC; anything else is null."""
    text = F.col(col) if isinstance(col, str) else col

    def build(p: Column) -> Column:
        return F.try_make_timestamp_ntz(_int(p, 0), _int(p, 1), _int(p, 2), _int(p, 3), _int(p, 4), _seconds(p, 5, 6))

    return F.when(text.rlike(_META_RE), _bind(_groups(text, _META_RE, 7), build))


def date_key(ts: Column | str) -> Column:
    """Integer day key such as 20251223."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyyMMdd").cast("int")


def month_label(d: Column | str) -> Column:
    """Month label such as ``2025-12``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy-MM")


def month_name(d: Column | str) -> Column:
    """Full English month name (``January``)."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "MMMM")


def day_of_week_name(d: Column | str) -> Column:
    """Full English weekday name (``Monday``)."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "EEEE")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` numbers Monday as 0)."""
    c = F.col(d) if isinstance(d, str) else d
    return F.weekday(c) >= 5


def insert_time(document_id: str | Column) -> Column:
    """When a document was inserted: the first 8 hex digits of its ``_id`` as Unix seconds, UTC (timestamp_ntz)."""
    seconds = F.conv(F.substring(document_id, 1, 8), 16, 10).cast("long")
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
