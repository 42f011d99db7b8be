"""Every version of each user's profile, with the time in which it was valid.

Stored are only the documents that start a version, so loads append and never change a row.
When a version ended, and which one is current, follows from the next version on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import insert_time
from martforge.operators.dedup import first_by
from martforge.operators.relational import keep_known
from martforge.plans.star import user_rows
from martforge.schemas import DIM_USERS, USER_VERSIONS
from martforge.sources.store import TableStore


def profile_columns() -> list[str]:
    """Everything that a version records about its user."""
    return [c for c in DIM_USERS.columns if c != "user_id"]


def load_user_versions(store: TableStore, users: DataFrame) -> None:
    """Append the versions that a delivery of user documents starts.

    A document starts a version unless it equals the version before in every column.
    Deliveries come in ``_id`` order: documents that are not newer than a user's stored
    current version change nothing, so a repeated load adds no row.
    """
    store.create([USER_VERSIONS])
    documents = users.where(F.col("id").isNotNull())
    stored = keep_known(store.read(USER_VERSIONS.name), documents, "user_id", "id")
    current = first_by(stored, ["user_id"], [F.col("version").desc()])
    taken = current.select("user_id", F.col("_id").alias("taken"))
    newer = user_rows(documents, USER_VERSIONS).join(taken, "user_id", "left").where("taken is null or _id > taken").drop("taken")

    in_order = Window.partitionBy("user_id").orderBy("_id")
    rows = current.unionByName(newer).withColumn("profile", F.struct(*profile_columns()))
    rows = rows.withColumn("starts", (~F.col("profile").eqNullSafe(F.lag("profile").over(in_order))).cast("int"))
    number = F.coalesce(F.first("version").over(in_order) - 1, F.lit(0)) + F.sum("starts").over(in_order)
    new = rows.withColumn("number", number.cast("int")).where("starts = 1 and version is null").withColumn("version", F.col("number"))
    store.append(USER_VERSIONS.name, new.select(*USER_VERSIONS.columns), USER_VERSIONS)


def user_history(store: TableStore) -> DataFrame:
    """One row per user and version: profile, ``version`` from 1, ``valid_from``, ``valid_to`` and ``is_current``."""
    versions = Window.partitionBy("user_id").orderBy("version")
    return store.read(USER_VERSIONS.name).select(
        "user_id", *profile_columns(), "version", insert_time("_id").alias("valid_from"),
        insert_time(F.lead("_id").over(versions)).alias("valid_to"), F.lead("_id").over(versions).isNull().alias("is_current"))
