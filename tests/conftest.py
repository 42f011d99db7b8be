import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from martforge.sources.collections import read_raw


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("martforge-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martforge-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


# Made-up documents for the golden tests: a repeated user id, a null id, a bad
# height, a missing state code; a shared title, empty, missing and padded
# brands; carts with four date formats, a repeated line, the same line in two
# carts, a repeated cart, an unknown user, a bad date and empty carts.
GOLDEN_USERS = [
    {"id": 1, "firstName": "U1", "gender": "female", "age": 30, "height": "170.5",
     "address": {"city": "Recife", "state": "Pernambuco", "stateCode": "PE", "country": "BR"}},
    {"id": 2, "firstName": "U2", "gender": "male", "age": 40, "height": "tall",
     "address": {"city": "Salvador", "state": "Bahia", "stateCode": "BA", "country": "BR"}},
    {"id": 1, "firstName": "U1 again",
     "address": {"city": "Recife", "state": "Pernambuco", "stateCode": "PE", "country": "BR"}},
    {"id": None, "firstName": "No id",
     "address": {"city": "Salvador", "state": "Bahia", "stateCode": "BA", "country": "BR"}},
    {"id": 3, "firstName": "U3", "gender": "female", "age": 20,
     "address": {"city": "Recife", "state": "Pernambuco", "country": "BR"}},
]
GOLDEN_PRODUCTS = [
    {"id": 10, "title": "Lamp", "category": "home", "price": 10, "brand": "Lux", "tags": ["a", "b"]},
    {"id": 11, "title": "Desk", "category": "home", "price": 50, "brand": ""},
    {"id": 12, "title": "Pen", "category": "office", "price": 5},
    {"id": 13, "title": "Lamp", "category": "office", "price": 20, "brand": " Lux "},
    {"id": 14, "title": "Mug", "category": "home", "price": 25, "brand": "Arc"},
]


def _line(pid, q, price, total, disc, dtotal):
    return {"id": pid, "quantity": q, "price": price, "total": total,
            "discountPercentage": disc, "discountedTotal": dtotal}


GOLDEN_CARTS = [
    {"id": 100, "userId": 1, "total": 96, "discountedTotal": 85, "transaction_date": "1766491200",
     "products": [_line(10, 1, 10, 10, 10, 9), _line(10, 3, 12, 36, 0, 36), _line(11, 1, 50, 50, 20, 40)]},
    {"id": 101, "userId": 2, "total": 70, "discountedTotal": 60, "transaction_date": "27/12/2025",
     "products": [_line(11, 1, 50, 50, 20, 40), _line(12, 4, 5, 20, 0, 20)]},
    {"id": 102, "userId": 3, "total": 65, "discountedTotal": 55, "transaction_date": "2025-12-31T23:30:00-03:00",
     "products": [_line(13, 2, 20, 40, 12.5, 35), _line(14, 1, 25, 25, 20, 20)]},
    {"id": 100, "userId": 2, "total": 999, "discountedTotal": 999, "transaction_date": "01/01/2020", "products": []},
    {"id": 103, "userId": 99, "total": 5, "discountedTotal": 5, "transaction_date": "03/01/2026",
     "products": [_line(12, 1, 5, 5, 0, 5)]},
    {"id": 104, "userId": 1, "total": 10, "discountedTotal": 10, "transaction_date": "garbage",
     "products": [_line(12, 2, 5, 10, 0, 10)]},
    {"id": 105, "userId": 2, "total": 0, "discountedTotal": 0, "transaction_date": "2025-12-24 08:00:00",
     "products": []},
]


def write_collections(folder: str, collections: dict[str, list[dict]]) -> None:
    """Write documents as JSON Lines, giving each an increasing ``_id`` in list order."""
    os.makedirs(folder, exist_ok=True)
    for name, docs in collections.items():
        with open(f"{folder}/{name}.json", "w", encoding="utf-8") as f:
            for i, d in enumerate(docs):
                f.write(json.dumps({"_id": f"{0x60000000 + i:08x}{i:016x}", **d}, ensure_ascii=False) + "\n")


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("golden"))
    write_collections(folder, {
        "raw_users": GOLDEN_USERS,
        "raw_products": GOLDEN_PRODUCTS,
        "raw_carts": GOLDEN_CARTS,
        "user_updates": [],
        "cart_updates": [],
    })
    return folder


@pytest.fixture(scope="session")
def golden_raw(spark, golden_dir):
    return read_raw(spark, golden_dir, fmt="json")
