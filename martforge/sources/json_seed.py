"""Seed loading: every JSON-array file or folder of such files becomes a raw collection.

A file ``users.json`` holding ``[{...}, {...}]``, or a folder ``users`` of such files, is
loaded as the collection ``users``, replacing any earlier collection of that name. Known
collection names are read with their declared schemas; fields a document lacks are null
and numbers read into text fields keep their digits.

A JSON array cannot be split, so each file is parsed by one task; large seeds should come
as folders of many files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from martforge.schemas import raw_schema
from martforge.sources.store import TableStore

# Seed file stem -> declared schema of the collection it fills.
SEED_SCHEMAS = {"users": "raw_users", "products": "raw_products", "carts": "raw_carts"}


class NotAJsonArray(ValueError):
    """Raised for a seed file whose content does not start with ``[``."""


#: White space and the bytes of a byte-order mark, which may come before an array.
_SKIPPED = {0x20, 0x09, 0x0A, 0x0D, 0xEF, 0xBB, 0xBF}


def _starts_array(fs, path) -> bool:
    """Whether the first character of a file that is not white space opens an array."""
    stream = fs.open(path)
    try:
        byte = stream.read()
        while byte in _SKIPPED:
            byte = stream.read()
        return byte == ord("[")
    finally:
        stream.close()


def seed_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """``{collection name: path}`` for every ``*.json`` file, and every folder of them, in ``folder``.

    Raises ``NotAJsonArray`` for a file that holds something else.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for entry in fs.listStatus(root):
        path = entry.getPath()
        files = [f.getPath() for f in fs.listStatus(path) if f.getPath().getName().endswith(".json")]
        for file in files:
            if not _starts_array(fs, file):
                raise NotAJsonArray(f"{file} is not a JSON array")
        if files:
            out[path.getName().removesuffix(".json")] = path.toString()
    return dict(sorted(out.items()))


def ingest_json_arrays(spark: SparkSession, folder: str, store: TableStore) -> list[str]:
    """Load every seed of ``folder`` into ``store``; returns the collections loaded."""
    files = seed_files(spark, folder)
    frames = {}
    for name, path in files.items():
        reader = spark.read.option("pathGlobFilter", "*.json").option("multiLine", True).option("mode", "FAILFAST")
        declared = SEED_SCHEMAS.get(name)
        if declared:
            reader = reader.schema(raw_schema(declared))
        frames[name] = reader.json(path)
    if frames:
        store.replace(frames)
    return list(frames)


def collection_schema(name: str) -> T.StructType | None:
    declared = SEED_SCHEMAS.get(name)
    return raw_schema(declared) if declared else None
