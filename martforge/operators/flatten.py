"""Schema-driven flattening of nested documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths to every non-struct leaf, depth first in schema order. Arrays stay whole."""
    out: list[tuple[str, ...]] = []
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, path))
        else:
            out.append(path)
    return out


def _path_col(path: tuple[str, ...]) -> Column:
    c = F.col(f"`{path[0]}`")
    for part in path[1:]:
        c = c.getField(part)
    return c


def flatten(df: DataFrame, lower: bool = False, sep: str = "_") -> DataFrame:
    """One column per nested leaf, named by its path joined with ``sep``.

    A null struct gives nulls in all its leaves. With ``lower`` the names are
    lower-cased (the star model); otherwise source case is kept (the snowflake).
    Raises on a name collision instead of silently dropping a column.
    """
    cols, names = [], []
    for path in leaf_paths(df.schema):
        name = sep.join(path)
        if lower:
            name = name.lower()
        cols.append(_path_col(path).alias(name))
        names.append(name)
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"flattening produces repeated column names: {dup}")
    return df.select(*cols)


def stringify_nested(df: DataFrame) -> DataFrame:
    """Replace every list, struct or map column with its compact JSON text (nulls stay null).

    The columns are chosen from the schema, not by looking at values.
    """
    nested = (T.ArrayType, T.StructType, T.MapType)
    cols = [
        F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"}).alias(f.name)
        if isinstance(f.dataType, nested)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)
