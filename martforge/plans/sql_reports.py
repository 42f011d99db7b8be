"""Files of SQL reports, run over the stored warehouse tables by name.

``standard_reports.sql`` beside this module holds the usual revenue reports.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.relational import compute_once, dense_number
from martforge.sources.store import TableStore

STANDARD_REPORTS = Path(__file__).with_name("standard_reports.sql")

#: Quoted text and bracketed comments (both kept whole), comments to the end of a line, ends of statements.
_PIECES = re.compile(
    r"""(?P<kept>(?<!\w)[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|/\*.*?\*/)|(?P<comment>--[^\r\n]*)|(?P<end>;)""",
    re.DOTALL,
)


def split_statements(text: str) -> list[str]:
    """The statements of a SQL file, without comments to the end of a line.

    Semicolons end statements and ``--`` starts a comment, except inside quotes. Statements
    without content are left out.
    """
    marked = _PIECES.sub(lambda m: m["kept"] or (" " if m["comment"] else "\0"), text)
    return [s.strip() for s in marked.split("\0") if re.sub(r"/\*.*?\*/", "", s, flags=re.DOTALL).strip()]


def run_reports(store: TableStore, text: str) -> list[str]:
    """Run the statements of ``text`` in order and keep each result as the table ``report_<n>``.

    Each table has a column ``position``, the row's place in the result, counted from 1. A
    result column whose name is taken gets its own place appended (``total_2``). All results become visible
    together, after the last statement; if one fails, the earlier results stay. Statements
    without a result, such as settings, count but leave no table. Returns the tables' names.
    """
    results = {}
    for number, statement in enumerate(split_statements(text), 1):
        result = store.sql(statement)
        if not result.columns:
            continue
        taken, names = {"position", "__row"}, []
        for place, name in enumerate(result.columns, 1):
            names.append(name if name.lower() not in taken else f"{name}_{place}")
            taken.add(names[-1].lower())
        # The row numbers are written down with the result, whose order a later shuffle would lose.
        rows = compute_once(result.toDF(*names).withColumn("__row", F.monotonically_increasing_id()))
        results[f"report_{number}"] = dense_number(rows, "__row", "position", start=1).select("position", *names)
    store.replace(results)
    return list(results)


def labelled_revenue(store: TableStore, reports: list[str]) -> DataFrame:
    """Stored reports whose first two columns are a label and a revenue, as one table."""
    parts = None
    for name in reports:
        report = store.read(name)
        label, revenue = report.columns[1:3]
        part = report.select(
            F.lit(int(name.removeprefix("report_"))).alias("statement"), F.col("position").cast("long"),
            F.col(f"`{label}`").cast("string").alias("label"), F.col(f"`{revenue}`").cast("decimal(25,2)").alias("revenue"))
        parts = part if parts is None else parts.unionByName(part)
    return parts
