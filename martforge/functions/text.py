"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS_EDGES = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only strips spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _WS_EDGES, "")


def fill_blank(col: Column | str, default: str) -> Column:
    """Null or exactly empty text becomes ``default``; anything else is kept as sent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def state_label(name: Column | str, code: Column | str) -> Column:
    """``State (CODE)``; null when either part is null."""
    n = F.col(name) if isinstance(name, str) else name
    c = F.col(code) if isinstance(code, str) else code
    return F.concat(n, F.lit(" ("), c, F.lit(")"))


def compact_json(col: Column | str) -> Column:
    """Compact JSON text of a list, struct or map; null stays null, null fields kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(c, {"ignoreNullFields": "false"})
