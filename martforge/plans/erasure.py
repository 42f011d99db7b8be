"""Erasing the personal data of users from the stored star warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martforge.operators.relational import KeySet
from martforge.plans.deliveries import LOG, rewrite_deliveries
from martforge.plans.star import conform
from martforge.schemas import DIM_USERS, STAR_SPECS
from martforge.sources.store import TableStore


def erase_users(store: TableStore, demands: DataFrame) -> list[str]:
    """Empty every column but ``user_id`` of the users in ``demands`` (``user_id``; repeats and nulls are ignored).

    Their sales stay and still find them. A load that inserts new keys leaves them erased; one
    that replaces rows by key stores what a new delivery says about them. Earlier versions of
    the user table, and what logged deliveries brought for it, are rewritten or dropped, so queries that still
    read those fail. Only tables written through this ``store`` object are dropped; the names
    of others, which still hold the data and must be dropped by hand, are returned. Profile
    histories and copies in other stores are not touched.
    """
    asked = KeySet(demands.select("user_id"))

    def erased(users: DataFrame) -> DataFrame:
        return asked.others(users).unionByName(conform(asked.among(users.select("user_id")), DIM_USERS))

    store.replace({"dim_users": erased(store.read("dim_users"))}, STAR_SPECS)
    used = {store.table_behind("dim_users")}
    if LOG in store.tables():
        used |= rewrite_deliveries(store, "dim_users", erased)
    return store.drop_versions("dim_users", used) + store.drop_versions("delivered_dim_users", used)
