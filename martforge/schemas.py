"""Raw document schemas and the typed warehouse table specifications.

Raw collections are read with these declared schemas (never inferred), so a
missing field is a null column rather than a schema drift. Warehouse tables are
described by ``TableSpec``: column order, Spark types, primary key, required
columns and foreign keys. Loaders conform every DataFrame to its spec before
writing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_ADDRESS = (
    "STRUCT<address: STRING, city: STRING, state: STRING, stateCode: STRING, "
    "postalCode: STRING, country: STRING, coordinates: STRUCT<lat: STRING, lng: STRING>>"
)

RAW_USERS_DDL = (
    "_id STRING, id BIGINT, firstName STRING, lastName STRING, maidenName STRING, age INT, "
    "gender STRING, email STRING, phone STRING, username STRING, password STRING, "
    "birthDate STRING, image STRING, bloodGroup STRING, height STRING, weight STRING, "
    "eyeColor STRING, hair STRUCT<color: STRING, type: STRING>, ip STRING, macAddress STRING, "
    "university STRING, userAgent STRING, role STRING, cpf STRING, cnpj STRING, "
    f"address {_ADDRESS}, "
    "bank STRUCT<cardExpire: STRING, cardNumber: STRING, cardType: STRING, currency: STRING, "
    "iban: STRING>, "
    f"company STRUCT<department: STRING, name: STRING, title: STRING, address: {_ADDRESS}>, "
    "crypto STRUCT<coin: STRING, wallet: STRING, network: STRING>"
)

RAW_PRODUCTS_DDL = (
    "_id STRING, id BIGINT, title STRING, description STRING, category STRING, price DOUBLE, "
    "discountPercentage DOUBLE, rating DOUBLE, stock INT, tags ARRAY<STRING>, brand STRING, "
    "sku STRING, weight INT, warrantyInformation STRING, shippingInformation STRING, "
    "availabilityStatus STRING, reviews ARRAY<STRUCT<rating: INT, comment: STRING>>, "
    "returnPolicy STRING, minimumOrderQuantity INT, images ARRAY<STRING>, thumbnail STRING, "
    "dimensions STRUCT<width: DOUBLE, height: DOUBLE, depth: DOUBLE>, "
    "meta STRUCT<createdAt: STRING, updatedAt: STRING, barcode: STRING, qrCode: STRING>"
)

RAW_CARTS_DDL = (
    "_id STRING, id BIGINT, userId BIGINT, total DOUBLE, discountedTotal DOUBLE, "
    "totalProducts INT, totalQuantity INT, transaction_date STRING, "
    "products ARRAY<STRUCT<id: BIGINT, quantity: INT, price: DOUBLE, total: DOUBLE, "
    "discountPercentage: DOUBLE, discountedTotal: DOUBLE>>"
)

# Collection name -> declared schema. Update deliveries share their base schema.
RAW_SCHEMAS: dict[str, str] = {
    "raw_users": RAW_USERS_DDL,
    "user_updates": RAW_USERS_DDL,
    "raw_products": RAW_PRODUCTS_DDL,
    "raw_carts": RAW_CARTS_DDL,
    "cart_updates": RAW_CARTS_DDL,
    "clean_users": RAW_USERS_DDL,
    "clean_products": RAW_PRODUCTS_DDL,
    "clean_carts": RAW_CARTS_DDL,
}


def raw_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(RAW_SCHEMAS[name])


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of one warehouse table."""

    name: str
    ddl: str
    primary_key: str | None
    required: tuple[str, ...] = ()
    # column -> (parent table, parent key)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    # rows with one value of this column are stored together
    cluster_by: str | None = None
    # order of rows and files within that
    sort_by: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_COORD = "DECIMAL(10,6)"

DIM_DATE = TableSpec(
    "dim_date",
    "date_id INT, full_date DATE, day INT, month INT, month_name STRING, year INT, "
    "quarter INT, day_of_week STRING, is_weekend BOOLEAN",
    "date_id",
)

_USER_ADDR = (
    "address_address STRING, address_city STRING, address_state STRING, "
    "address_statecode STRING, address_postalcode STRING, address_country STRING, "
    f"address_coordinates_lat {_COORD}, address_coordinates_lng {_COORD}"
)

DIM_USERS = TableSpec(
    "dim_users",
    "user_id BIGINT, firstname STRING, lastname STRING, maidenname STRING, age INT, "
    "gender STRING, email STRING, phone STRING, username STRING, password STRING, "
    "birthdate STRING, image STRING, bloodgroup STRING, height DECIMAL(5,2), "
    "weight DECIMAL(5,2), eyecolor STRING, hair_color STRING, hair_type STRING, ip STRING, "
    "macaddress STRING, university STRING, useragent STRING, role STRING, cpf STRING, "
    f"cnpj STRING, {_USER_ADDR}, bank_cardexpire STRING, bank_cardnumber STRING, "
    "bank_cardtype STRING, bank_currency STRING, bank_iban STRING, "
    "company_department STRING, company_name STRING, company_title STRING, "
    + _USER_ADDR.replace("address_", "company_address_")
    + ", crypto_coin STRING, crypto_wallet STRING, crypto_network STRING",
    "user_id",
)

# The documents that start a version of a user's profile.
USER_VERSIONS = TableSpec(
    "user_versions", f"{DIM_USERS.ddl}, _id STRING, version INT", None, cluster_by="user_id", sort_by=("user_id",)
)

DIM_PRODUCTS = TableSpec(
    "dim_products",
    "product_id BIGINT, title STRING, description STRING, category STRING, "
    "price DECIMAL(10,2), discountpercentage DECIMAL(5,2), rating DECIMAL(3,2), stock INT, "
    "tags STRING, brand STRING, sku STRING, weight INT, warrantyinformation STRING, "
    "shippinginformation STRING, availabilitystatus STRING, reviews STRING, "
    "returnpolicy STRING, minimumorderquantity INT, images STRING, thumbnail STRING, "
    "dimensions_width DECIMAL(10,2), dimensions_height DECIMAL(10,2), "
    "dimensions_depth DECIMAL(10,2), meta_createdat TIMESTAMP_NTZ, "
    "meta_updatedat TIMESTAMP_NTZ, meta_barcode STRING, meta_qrcode STRING",
    "product_id",
)

FACT_SALES = TableSpec(
    "fact_sales",
    "sale_id BIGINT, user_id BIGINT, date_id INT, total DECIMAL(15,2), "
    "discountedtotal DECIMAL(15,2), totalproducts INT, totalquantity INT, "
    "transaction_date TIMESTAMP_NTZ",
    "sale_id",
    required=("user_id", "date_id"),
    foreign_keys={"user_id": ("dim_users", "user_id"), "date_id": ("dim_date", "date_id")},
    cluster_by="user_id",
    sort_by=("date_id", "user_id"),
)

FACT_SALES_ITEMS = TableSpec(
    "fact_sales_items",
    "item_id STRING, sale_id BIGINT, product_id BIGINT, user_id BIGINT, quantity INT, "
    "price DECIMAL(10,2), total DECIMAL(15,2), discountpercentage DECIMAL(5,2), "
    "discountedtotal DECIMAL(15,2)",
    "item_id",
    required=("sale_id", "product_id"),
    foreign_keys={
        "sale_id": ("fact_sales", "sale_id"),
        "product_id": ("dim_products", "product_id"),
    },
    cluster_by="user_id",
    sort_by=("product_id", "sale_id"),
)

# Load order: parents before children.
STAR_TABLES: tuple[TableSpec, ...] = (DIM_DATE, DIM_USERS, DIM_PRODUCTS, FACT_SALES, FACT_SALES_ITEMS)
STAR_SPECS: dict[str, TableSpec] = {s.name: s for s in STAR_TABLES}
