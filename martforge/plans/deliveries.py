"""Deliveries that can be withdrawn from the star warehouse.

The rows that each delivery brought are kept as tables of their own, and a log names them.
The warehouse is what the deliveries make of it in their order, so without one of them it can be put
together again from stored rows; no document is read again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martforge.operators.dedup import first_by
from martforge.operators.relational import KeySet
from martforge.plans.star import Star, calendar, conform, star_dim_date
from martforge.plans.warehouse import delivered_rows, upsert_star
from martforge.schemas import STAR_SPECS, TableSpec
from martforge.sources.collections import RawCollections
from martforge.sources.store import TableStore

LOG = "deliveries"
_LOG_DDL = "delivery int, table_name string, stored_in string, withdrawn boolean"


def _log_table(store: TableStore, log: list[Row | tuple]) -> DataFrame:
    return store.spark.createDataFrame([tuple(r) for r in log], _LOG_DDL)


def log_deliveries(store: TableStore) -> None:
    """Start the log; what the warehouse holds now is delivery 1.

    From here on, every load has to go through ``load_delivery``.
    """
    store.replace({LOG: _log_table(store, [(1, name, store.table_behind(name), False) for name in STAR_SPECS])})


def load_delivery(store: TableStore, documents: RawCollections) -> int:
    """Let a delivery replace and add rows by key, and return its number in the log."""
    log = store.read(LOG).collect()
    number = max(r["delivery"] for r in log) + 1
    incoming = delivered_rows(store, documents)
    rows = {**incoming.tables(), "dim_date": star_dim_date(documents.carts)}
    written = store.write({f"delivered_{name}": conform(df, STAR_SPECS[name]) for name, df in rows.items()})
    brought = {name: store.spark.table(written[f"delivered_{name}"]) for name in STAR_SPECS}
    days = _calendar_over([store.read("dim_date"), brought["dim_date"]])
    new = [(number, name, written[f"delivered_{name}"].split(".")[1], False) for name in STAR_SPECS]
    upsert_star(store.spark, store, Star(**{**brought, "dim_date": days}))
    store.replace({LOG: _log_table(store, [*log, *new])})
    return number


def _calendar_over(days: list[DataFrame]) -> DataFrame:
    every = reduce(DataFrame.unionByName, [d.select(F.col("full_date").alias("transaction_date")) for d in days])
    return calendar(every)


def _brought(store: TableStore, log: list[Row], name: str) -> DataFrame:
    """The rows that the deliveries of ``log`` brought for one table, with the delivery of each."""
    spec = STAR_SPECS[name]
    parts = [store.table(r["stored_in"]).select(*spec.columns, F.lit(r["delivery"]).alias("delivery")) for r in log if r["table_name"] == name]
    return reduce(DataFrame.unionByName, parts, store.spark.createDataFrame([], f"{spec.ddl}, delivery int"))


def _touched(store: TableStore, log: list[Row], delivery: int) -> dict[str, KeySet]:
    """Per table the ids whose rows may be others without ``delivery``: what it brought, and facts that refer to that.

    Items are found by their sale.
    """
    own = [r for r in log if r["delivery"] == delivery]
    users = KeySet(_brought(store, own, "dim_users").select("user_id"))
    products = KeySet(_brought(store, own, "dim_products").select("product_id"))
    sales = [_brought(store, own, name) for name in ("fact_sales", "fact_sales_items")]
    if users.size:
        sales += [users.among(_brought(store, log, name)) for name in ("fact_sales", "fact_sales_items")]
    if products.size:
        sales.append(products.among(_brought(store, log, "fact_sales_items")))
    touched = KeySet(reduce(DataFrame.unionByName, [rows.select("sale_id") for rows in sales]))
    return {"dim_users": users, "dim_products": products, "fact_sales": touched, "fact_sales_items": touched}


def _put_together(store: TableStore, log: list[Row], touched: dict[str, KeySet]) -> dict[str, DataFrame]:
    """The rows of the ``touched`` ids that the deliveries of ``log`` lead to.

    Of each key the latest row counts. A row only counts if its parents had come by then.
    """

    def with_parent(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
        since = parents.groupBy(key).agg(F.min("delivery").alias("since"))
        return rows.join(since, key).where("since <= delivery").drop("since")

    brought = {name: _brought(store, log, name) for name in touched}
    rows = {name: ids.among(brought[name]) for name, ids in touched.items()}
    users, products = brought["dim_users"], brought["dim_products"]
    rows["fact_sales"] = with_parent(rows["fact_sales"], users, "user_id")
    items = with_parent(with_parent(rows["fact_sales_items"], rows["fact_sales"], "sale_id"), users, "user_id")
    rows["fact_sales_items"] = with_parent(items, products, "product_id")
    latest = {name: first_by(df, [STAR_SPECS[name].primary_key], [F.col("delivery").desc()]) for name, df in rows.items()}
    return {n: df.select(*STAR_SPECS[n].columns) for n, df in latest.items()}


def _changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> Row:
    """How many keys of ``old`` are gone, and how many have another row."""
    row = {side: F.struct(*[F.col(f"{side}.{c}") for c in spec.columns]) for side in ("old", "new")}
    gone = F.col(f"new.{spec.primary_key}").isNull()
    both = old.alias("old").join(new.alias("new"), F.col(f"old.{spec.primary_key}") == F.col(f"new.{spec.primary_key}"), "left")
    return both.agg(F.count_if(gone), F.count_if(~gone & ~row["old"].eqNullSafe(row["new"]))).first()


def withdraw_delivery(store: TableStore, delivery: int) -> DataFrame:
    """Bring the warehouse to where it would be if ``delivery`` had never come.

    Rows that only it brought go, rows that it replaced are as before, later deliveries stay.
    Only rows that the delivery touched are put together again, and tables without such rows stay as they are.
    All tables are written before readers see the first. Returns per table the keys removed, the
    rows restored and the rows stored. Withdrawing a delivery again changes nothing.
    """
    withdrawn = F.col("withdrawn") | (F.col("delivery") == delivery)
    log = store.read(LOG).withColumn("withdrawn", withdrawn).collect()
    before = {name: store.table(store.table_behind(name)) for name in STAR_SPECS}
    remaining = [r for r in log if not r["withdrawn"]]
    touched = _touched(store, log, delivery)
    tables = {"dim_date": _calendar_over([_brought(store, remaining, "dim_date")])}
    for name, rows in _put_together(store, remaining, touched).items():
        if touched[name].size:
            tables[name] = touched[name].others(before[name]).select(*rows.columns).unionByName(rows)
    store.replace({**tables, LOG: _log_table(store, log)}, STAR_SPECS)
    result = []
    for name, spec in STAR_SPECS.items():
        old, new = before[name], store.read(name)
        changed = (0, 0)
        if name in tables:
            changed = _changes(*(touched[name].among(t) if name in touched else t for t in (old, new)), spec)
        result.append((name, *changed, new.count()))
    return store.spark.createDataFrame(result, "table_name string, rows_removed bigint, rows_restored bigint, rows_stored bigint")


def rewrite_deliveries(store: TableStore, name: str, change: Callable[[DataFrame], DataFrame]) -> set[str]:
    """Store the rows that deliveries brought for one table anew, changed; returns the tables that hold them."""
    log = []
    for r in store.read(LOG).collect():
        if r["table_name"] == name:
            rows = change(store.table(r["stored_in"]).select(*STAR_SPECS[name].columns))
            written = store.write({f"delivered_{name}": rows})
            r = (r["delivery"], name, written[f"delivered_{name}"].split(".")[1], r["withdrawn"])
        log.append(tuple(r))
    store.replace({LOG: _log_table(store, log)})
    return {stored_in for _, table, stored_in, _ in log if table == name}
