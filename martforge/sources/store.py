"""Warehouse tables in Spark's catalog.

A store is one database. Rows are kept in Parquet tables that Spark's own writers fill;
readers see each table as a view. Loads append to the table behind a view. A rebuild writes
new tables first and then points the views at them, so readers never see a half-built one.
Earlier tables stay until somebody drops them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.schemas import TableSpec


class TableStore:
    """The tables of one warehouse, a database at ``root``.

    Tables clustered by a key are spread over ``slots`` folders.
    """

    def __init__(self, spark: SparkSession, root: str, slots: int = 16):
        self.spark = spark
        self.slots = slots
        self._written: set[str] = set()
        self.database = "_".join(re.findall(r"\w+", root)[-3:]).lower()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{root}'")

    def _path(self, name: str) -> str:
        return f"{self.database}.{name}"

    # ------------------------------------------------------------ reading
    def tables(self) -> list[str]:
        """Names of the current tables."""
        return sorted(r.viewName for r in self.spark.sql(f"SHOW VIEWS IN {self.database}").collect() if not r.isTemporary)

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        return self.spark.table(self._path(name))

    def stored(self, name: str) -> DataFrame:
        """The current rows with the ``slot`` that each is stored in, for a clustered table."""
        return self.table(self.table_behind(name))

    def table_behind(self, name: str) -> str:
        """The table that readers of ``name`` now see; it is never overwritten."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self._path(name)} ('stored_in')").first().value

    def table(self, table: str) -> DataFrame:
        """A table by the name that ``table_behind`` gave, even if another has taken its place since."""
        return self.spark.table(self._path(table))

    def slot_of(self, key: str | Column) -> Column:
        """The slot that holds all rows of a key."""
        return F.pmod(F.xxhash64(key), F.lit(self.slots)).cast("int")

    def sql(self, text: str) -> DataFrame:
        """Run Spark SQL in which the tables go by their names."""
        before = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(text)
        finally:
            self.spark.catalog.setCurrentDatabase(before)

    # ------------------------------------------------------------ writing
    def _arranged(self, df: DataFrame, spec: TableSpec | None) -> DataFrame:
        """Rows in the order in which ``spec`` wants them stored.

        A slot's rows are split over files by the sort columns, so a very active key is
        split too, and Parquet's statistics skip files and row groups for filters on them.
        """
        if spec is None or not spec.cluster_by:
            return df
        slotted = df.withColumn("slot", self.slot_of(spec.cluster_by))
        return slotted.repartitionByRange("slot", *spec.sort_by).sortWithinPartitions("slot", *spec.sort_by)

    def write(self, tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> dict[str, str]:
        """Write new tables that readers do not see yet, and return where each is.

        They may be built from the current ones. ``publish`` or ``discard`` them next;
        ``self.spark.table`` reads them until then.
        """
        written = {}
        for name, df in tables.items():
            spec = (specs or {}).get(name)
            written[name] = self._path(f"{name}_{uuid.uuid4().hex[:8]}")
            writer = self._arranged(df, spec).write.format("parquet")
            (writer.partitionBy("slot") if spec is not None and spec.cluster_by else writer).saveAsTable(written[name])
            self._written.add(written[name])
        return written

    def publish(self, written: dict[str, str]) -> None:
        """Show written tables to readers in place of the current ones."""
        for name, table in written.items():
            columns = ", ".join(f"`{c}`" for c in self.spark.table(table).columns if c != "slot")
            kept_in = table.split(".")[1]
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._path(name)} TBLPROPERTIES ('stored_in' = '{kept_in}') AS SELECT {columns} FROM {table}")

    def discard(self, written: dict[str, str]) -> None:
        """Drop tables that this run wrote and did not publish."""
        for table in written.values():
            self.spark.sql(f"DROP TABLE {table}")

    def drop_versions(self, name: str, used: set[str]) -> list[str]:
        """Drop the tables written for ``name``, with their files, except those in ``used``.

        Tables that another ``TableStore`` wrote stay; their names are returned.
        """
        tables = [r.tableName for r in self.spark.sql(f"SHOW TABLES IN {self.database}").collect()]
        versions = [t for t in tables if re.fullmatch(rf"{name}_[0-9a-f]{{8}}", t) and t not in used]
        for table in versions:
            if self._path(table) in self._written:
                self.spark.sql(f"DROP TABLE {self._path(table)}")
        return [t for t in versions if self._path(t) not in self._written]

    def replace(self, tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> None:
        """Write new tables, then switch to all of them."""
        self.publish(self.write(tables, specs))

    def create(self, specs: list[TableSpec] | tuple[TableSpec, ...]) -> None:
        """Create the tables that are absent, empty."""
        have = self.tables()
        absent = {s.name: s for s in specs if s.name not in have}
        self.replace({n: self.spark.createDataFrame([], s.schema) for n, s in absent.items()}, absent)

    def append(self, name: str, df: DataFrame, spec: TableSpec | None = None) -> None:
        """Add rows to a table; they become visible when all are written."""
        self._arranged(df, spec).write.insertInto(self._path(self.table_behind(name)))

    def reset(self) -> None:
        """Withdraw all tables from readers, before a rebuild from nothing."""
        for name in self.tables():
            self.spark.sql(f"DROP VIEW {self._path(name)}")
