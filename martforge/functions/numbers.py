"""Numeric coercion with exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_WS_EDGES = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def plain_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Text that is a plain decimal number, rounded half up to ``decimal(p, s)``.

    Surrounding white space is ignored and an optional sign is allowed. Any
    other text (``1,72``, ``NaN``, ``1d``, ``57 kg``, empty) is null. A number
    too large for the type fails the job (ANSI cast), rather than being lost.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(c.cast("string"), _WS_EDGES, "")
    return F.when(text.rlike(_PLAIN_DECIMAL_RE), text.cast(f"decimal({precision},{scale})"))


def is_plain_decimal(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _WS_EDGES, "").rlike(_PLAIN_DECIMAL_RE)


def money(col: Column | str, precision: int = 15, scale: int = 2) -> Column:
    """A double rounded half up (from its shortest decimal text) to ``decimal(p, s)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},{scale})")


def round_to_cents(col: Column | str) -> Column:
    """A double rounded half up to cents, wide enough never to overflow."""
    return money(col, 38, 2)
