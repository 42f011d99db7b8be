"""Copies of warehouse data for people outside: a user's own purchases, and masked tables for analysts."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.relational import keep_known
from martforge.schemas import STAR_SPECS
from martforge.sources.store import TableStore

#: Columns of ``dim_users`` that analysts may compare but not read.
MASKED = ("password", "cpf", "cnpj", "bank_cardnumber")


def rows_of_users(store: TableStore, name: str, users: DataFrame) -> DataFrame:
    """The rows of a fact clustered by user that belong to ``users`` (a table with ``user_id``).

    Only the folders that can hold them are read; there are at most ``store.slots``.
    """
    slots = [r["slot"] for r in users.select(store.slot_of("user_id").alias("slot")).distinct().collect()]
    return keep_known(store.stored(name).where(F.col("slot").isin(slots)), users, "user_id").drop("slot")


def purchases_of_users(store: TableStore, requested: DataFrame) -> DataFrame:
    """All purchases of the requested users (``user_id``; repeats and nulls are ignored).

    One row per item of each sale. A sale without items gives one row without item columns, a
    user without sales one row with nothing but ``user_id``; unknown users give none.
    """
    users = keep_known(store.read("dim_users").select("user_id"), requested, "user_id")
    items = rows_of_users(store, "fact_sales_items", users).select("sale_id", "product_id", "quantity", "discountedtotal")
    items = items.join(store.read("dim_products").select("product_id", "title"), "product_id", "left")
    sales = rows_of_users(store, "fact_sales", users).select("user_id", "sale_id", "transaction_date")
    return users.join(sales, "user_id", "left").join(items, "sale_id", "left").select(
        "user_id", "sale_id", "transaction_date", "product_id", "title", "quantity", "discountedtotal")


def keyed_token(column: str, key: bytes) -> Column:
    """HMAC-SHA-256 of a text column: equal values get equal tokens, which only the key's owner can compute.

    The column's name is part of what is signed, so equal values of different columns do not
    show. Null stays null. The key appears in query plans and event logs; keep those closed.
    """
    block = (key if len(key) <= 64 else sha256(key).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    signed = F.sha2(F.concat(inner, F.encode(F.concat(F.lit(f"{column}:"), F.col(column)), "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(signed)), 256)


def copy_masked(store: TableStore, copy: TableStore, key: bytes) -> None:
    """Copy the star tables, with tokens in the masked user columns; nothing unmasked is written."""
    tables = {name: store.read(name) for name in STAR_SPECS}
    tables["dim_users"] = tables["dim_users"].withColumns({c: keyed_token(c, key) for c in MASKED})
    copy.replace(tables, STAR_SPECS)
