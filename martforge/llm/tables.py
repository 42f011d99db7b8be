"""Corpus tables and intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder (``documents``, ``pages``, ...), read whole."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Workspace:
    """Intermediate tables of one run in the shared folder.

    A staged table is computed once, survives lost executors and cuts the lineage,
    so later steps neither repeat the work nor depend on one machine's disk.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_folder(spark, purpose)
        self.tables = 0

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write a table and read it back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables:03d}-{label}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


#: Rows of keys (some 16 bytes each) that may be sent to every task.
MOST_SENT_ROWS = 1_000_000


def sent_if_small(table: DataFrame, rows: int | None = None, most_rows: int = MOST_SENT_ROWS) -> DataFrame:
    """Mark a staged table of narrow rows for a broadcast join if it has at most ``most_rows`` rows.

    ``rows`` is its size where rows hold arrays: the number of all elements.
    A small set of wanted keys then picks rows of a large table without shuffling the
    large table's texts. Beyond the bound the join shuffles both sides.
    """
    return F.broadcast(table) if (table.count() if rows is None else rows) <= most_rows else table
