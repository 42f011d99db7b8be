"""Raw document collections: full scans with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.schemas import raw_schema


def collection_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_collection(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw collection whole, with its declared nested schema (never inferred).

    ``fmt`` is any file source Spark knows (``parquet``, ``json`` for JSON Lines,
    ``orc``). Filters and projections applied later are pushed into the scan.
    """
    return spark.read.schema(raw_schema(name)).format(fmt).load(collection_path(folder, name, fmt))


@dataclass(frozen=True)
class RawCollections:
    """The three raw collections of one delivery."""

    users: DataFrame
    products: DataFrame
    carts: DataFrame

    def union(self, other: "RawCollections") -> "RawCollections":
        return RawCollections(
            self.users.unionByName(other.users),
            self.products.unionByName(other.products),
            self.carts.unionByName(other.carts),
        )


def read_raw(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawCollections:
    """The base delivery: ``raw_users``, ``raw_products`` and ``raw_carts``."""
    return RawCollections(
        read_collection(spark, folder, "raw_users", fmt),
        read_collection(spark, folder, "raw_products", fmt),
        read_collection(spark, folder, "raw_carts", fmt),
    )


def read_updates(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawCollections:
    """The second delivery: new user and cart documents (no product updates)."""
    products = read_collection(spark, folder, "raw_products", fmt).limit(0)
    return RawCollections(
        read_collection(spark, folder, "user_updates", fmt),
        products,
        read_collection(spark, folder, "cart_updates", fmt),
    )


def read_clean(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawCollections:
    """A delivery without repeated or null ids, whose documents come in order of ``id`` and have no ``_id``."""

    def read(name: str) -> DataFrame:
        return read_collection(spark, folder, name, fmt).withColumn("_id", F.format_string("%024x", "id"))

    return RawCollections(read("clean_users"), read("clean_products"), read("clean_carts"))
