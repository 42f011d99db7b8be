"""Star-model builders: raw documents -> five typed warehouse tables.

Each builder is a lazy DataFrame plan. ``build_star`` wires them together the
way a load into an empty warehouse would: sales only of known users, items only
of kept sales and known products. Items are exploded from the same validated
cart plan that feeds the sales fact, so the largest table never has to be
joined back to the sales fact on ``sale_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import (
    compact_json,
    date_key,
    day_of_week_name,
    fill_blank,
    is_weekend,
    iso_timestamp_utc,
    money,
    month_name,
    parse_transaction_ts,
    plain_decimal,
    round_to_cents,
)
from martforge.operators.dedup import dedup_by_content, first_copy
from martforge.operators.flatten import flatten
from martforge.operators.relational import keep_known, unknown_ids
from martforge.schemas import DIM_DATE, DIM_PRODUCTS, DIM_USERS, FACT_SALES, FACT_SALES_ITEMS, TableSpec
from martforge.sources.collections import RawCollections

STAR_BRAND_PLACEHOLDER = "Nao Informado"

# User columns that arrive as text but are numbers in the warehouse: name -> (precision, scale)
USER_MEASURES: dict[str, tuple[int, int]] = {
    "height": (5, 2),
    "weight": (5, 2),
    "address_coordinates_lat": (10, 6),
    "address_coordinates_lng": (10, 6),
    "company_address_coordinates_lat": (10, 6),
    "company_address_coordinates_lng": (10, 6),
}


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to its types; missing columns become typed nulls."""
    have = set(df.columns)
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def user_rows(users: DataFrame, spec: TableSpec = DIM_USERS) -> DataFrame:
    """Flatten and type user documents (one row per document, no deduplication)."""
    flat = flatten(users, lower=True)
    for name, (p, s) in USER_MEASURES.items():
        flat = flat.withColumn(name, plain_decimal(name, p, s))
    return conform(flat.withColumnRenamed("id", "user_id"), spec)


def star_dim_users(users: DataFrame) -> DataFrame:
    """One flat, typed row per non-null user id, from its first copy (smallest ``_id``)."""
    return user_rows(first_copy(users))


def star_dim_products(products: DataFrame) -> DataFrame:
    """One flat row per non-null product id from its first copy, default brand, parsed times."""
    flat = flatten(first_copy(products).drop("_id"), lower=True)
    flat = (
        flat.withColumn("brand", fill_blank("brand", STAR_BRAND_PLACEHOLDER))
        .withColumn("tags", compact_json("tags"))
        .withColumn("images", compact_json("images"))
        .withColumn("reviews", compact_json("reviews"))
        .withColumn("meta_createdat", iso_timestamp_utc("meta_createdat"))
        .withColumn("meta_updatedat", iso_timestamp_utc("meta_updatedat"))
        .withColumnRenamed("id", "product_id")
    )
    return conform(flat, DIM_PRODUCTS)


def with_sale_time(carts: DataFrame) -> DataFrame:
    """Add the parsed sale time."""
    return carts.withColumn("ts", parse_transaction_ts("transaction_date"))


def first_carts(carts: DataFrame) -> DataFrame:
    """First copy per non-null cart id, with its parsed sale time."""
    return with_sale_time(first_copy(carts))


def sales_rows(first: DataFrame) -> DataFrame:
    """Sales-fact rows of first-copy carts that have a user and a parseable date."""
    valid = first.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return valid.select(
        F.col("id").alias("sale_id"),
        F.col("userId").alias("user_id"),
        date_key("ts").alias("date_id"),
        money("total").alias("total"),
        money("discountedTotal").alias("discountedtotal"),
        F.col("totalProducts").alias("totalproducts"),
        F.col("totalQuantity").alias("totalquantity"),
        F.col("ts").alias("transaction_date"),
    )


def star_fact_sales(carts: DataFrame) -> DataFrame:
    """One header per valid first-copy cart; header totals copied, rounded to cents."""
    return sales_rows(first_carts(carts))


def item_rows(first: DataFrame, merged: bool = True) -> DataFrame:
    """Item-fact rows: lines merged per (cart, product), each line value rounded to cents first.

    Without ``merged`` every cart has to list each product once.
    """
    lines = first.where(F.col("userId").isNotNull()).select(
        F.col("id").alias("sale_id"),
        F.col("userId").alias("user_id"),
        F.inline("products"),
    )
    lines = lines.where(F.col("id").isNotNull()).select(
        "sale_id",
        F.col("id").alias("product_id"),
        "user_id",
        F.col("quantity"),
        round_to_cents("price").alias("price"),
        round_to_cents("total").alias("total"),
        round_to_cents("discountPercentage").alias("discountpercentage"),
        round_to_cents("discountedTotal").alias("discountedtotal"),
    )
    rows = lines.withColumn("quantity", F.coalesce("quantity", F.lit(0))) if not merged else lines.groupBy("sale_id", "product_id", "user_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.round(F.avg("price"), 2).alias("price"),
        F.sum("total").alias("total"),
        F.round(F.avg("discountpercentage"), 2).alias("discountpercentage"),
        F.sum("discountedtotal").alias("discountedtotal"),
    )
    rows = rows.withColumn(
        "item_id", F.concat_ws("_", F.col("sale_id").cast("string"), F.col("product_id").cast("string"))
    )
    return conform(rows, FACT_SALES_ITEMS)


def stored_item_rows(first: DataFrame) -> DataFrame:
    """``item_rows`` of stored carts, which may be read twice.

    Only carts that list a product again have lines to merge, so only theirs are shuffled.
    """
    ids = F.transform("products", lambda line: line["id"])
    again = F.coalesce(F.size(F.array_distinct(ids)) < F.size(ids), F.lit(False))
    return item_rows(first.where(~again), merged=False).unionByName(item_rows(first.where(again)))


def star_fact_items(carts: DataFrame) -> DataFrame:
    """One row per (first-copy cart, product); unknown products and bad dates kept."""
    return item_rows(first_carts(carts))


ITEM_CONTENT = ("quantity", "price", "total", "discountpercentage", "discountedtotal")


def items_content_dedup(items: DataFrame) -> DataFrame:
    """Keep the first item (by sale, then product) among items equal in every content column.

    This is the loader's content rule: rows of different carts or products that
    carry the same quantity, price, discount and totals collapse to one, which
    understates revenue. Nulls compare equal.
    """
    return dedup_by_content(items, ITEM_CONTENT, [F.col("sale_id").asc(), F.col("product_id").asc()])


def calendar(sales: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last sale day; empty without sales.

    The span is a one-row aggregate; the days are generated from it, so the
    output is bounded by the number of calendar days, not by the data volume.
    """
    bounds = sales.agg(
        F.min(F.to_date("transaction_date")).alias("lo"), F.max(F.to_date("transaction_date")).alias("hi")
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    out = days.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        month_name("full_date").alias("month_name"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        day_of_week_name("full_date").alias("day_of_week"),
        is_weekend("full_date").alias("is_weekend"),
    )
    return conform(out, DIM_DATE)


def star_dim_date(carts: DataFrame) -> DataFrame:
    """Calendar over every star sales-fact row, sales of unknown users included."""
    return calendar(star_fact_sales(carts))


@dataclass(frozen=True)
class Star:
    """The five star tables as a load into an empty warehouse would write them."""

    dim_date: DataFrame
    dim_users: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    fact_sales_items: DataFrame

    def known_buyers(self, df: DataFrame) -> DataFrame:
        """Rows of a loaded user; the facts here hold no others."""
        return df

    def sales_to_group(self) -> DataFrame:
        """Sales for reports that group by buyer, then join users or call ``known_buyers``."""
        return self.fact_sales

    def items_to_group(self) -> DataFrame:
        """Items for reports that group by buyer or product, then drop unknown ones likewise."""
        return self.fact_sales_items

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_users": self.dim_users,
            "dim_products": self.dim_products,
            "fact_sales": self.fact_sales,
            "fact_sales_items": self.fact_sales_items,
        }


@dataclass(frozen=True)
class BuiltStar(Star):
    """A star built from raw documents that also offers its facts before the reference checks.

    A check against users leaves the rows partitioned by user, so grouping by user after it
    would put a very active buyer's rows into one task. Grouping first reduces them before
    the shuffle, and the check then sees one row per buyer.
    """

    user_ids: DataFrame
    unchecked_sales: DataFrame
    unchecked_items: DataFrame

    def known_buyers(self, df: DataFrame) -> DataFrame:
        return keep_known(df, self.user_ids, "user_id", "id")

    def sales_to_group(self) -> DataFrame:
        return self.unchecked_sales

    def items_to_group(self) -> DataFrame:
        return self.unchecked_items


def build_star(raw: RawCollections, first: DataFrame | None = None, known: RawCollections | None = None) -> BuiltStar:
    """Star tables with orphans removed; ``first`` gives the first carts if they are stored already.

    ``known`` holds the documents whose ids facts may refer to, by default those of ``raw``.

    Sales keep only known users. Items come from the same validated carts, so
    their sale exists; they keep known users and products. Lines are merged while
    the rows still lie by cart, before any check. The calendar spans all valid
    sales, unknown users included, as the builder defines it.
    """
    stored = first is not None
    to_items = stored_item_rows if stored else item_rows
    first = first if stored else first_carts(raw.carts)
    sales = sales_rows(first)
    items = to_items(first.where(F.col("ts").isNotNull()))
    # Dimension keys are exactly the non-null raw ids, so the semi joins read
    # only the id column of the raw collections.
    known = known or raw
    users, products = known.users.select("id"), known.products.select("id")
    if stored:
        strangers = unknown_ids(first.select(F.col("userId").alias("user_id")), users, "user_id", "id")
        unlisted = unknown_ids(first.select(F.explode("products.id").alias("product_id")), products, "product_id", "id")
        known_sales = strangers.others(sales)
        known_items = unlisted.others(strangers.others(items))
    else:
        known_sales = keep_known(sales, users, "user_id", "id")
        known_items = keep_known(keep_known(items, users, "user_id", "id"), products, "product_id", "id")
    return BuiltStar(
        dim_date=calendar(sales),
        dim_users=star_dim_users(raw.users),
        dim_products=star_dim_products(raw.products),
        fact_sales=known_sales,
        fact_sales_items=known_items,
        user_ids=users,
        unchecked_sales=sales,
        unchecked_items=items,
    )


# ---------------------------------------------------------------- reference SQL
#
# The star warehouse written as DuckDB common table expressions over the raw
# tables (raw_users, raw_products, raw_carts), for testing the Spark plans
# against an independent engine. Only the dimension columns the reports use
# are built. Money is rounded from the double's shortest text, like Spark's
# cast; item means use integer cents so the half-up rounding is exact.

_SQL_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_SQL_ISO = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_SQL_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
_SQL_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _sql_ts(y: str, mo: str, d: str, h: str, mi: str, s: str) -> str:
    def n(x: str) -> str:
        return f"coalesce(CAST(nullif({x}, '') AS BIGINT), 0)"

    return f"try(make_timestamp(CAST({y} AS BIGINT), CAST({mo} AS BIGINT), CAST({d} AS BIGINT), {n(h)}, {n(mi)}, {n(s)}))"


STAR_WAREHOUSE_CTES = f"""
carts_text AS (
  SELECT *, regexp_replace(transaction_date, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS t FROM raw_carts
),
carts_parts AS (
  SELECT *,
    regexp_extract(t, '{_SQL_ISO}', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS iso,
    regexp_extract(t, '{_SQL_SLASH}', ['a', 'b', 'y', 'h', 'mi', 's']) AS sl,
    TRY_CAST(t AS DECIMAL(38, 6)) AS num
  FROM carts_text
),
carts_parsed AS (
  SELECT * EXCLUDE (t, iso, sl, num),
    CASE
      WHEN regexp_full_match(t, '{_SQL_NUM}') THEN
        CASE WHEN num > 0 AND num < 4102444800 THEN make_timestamp(CAST(num * 1000000 AS BIGINT)) END
      WHEN regexp_matches(t, '^[0-9]{{4}}-') THEN
        CASE
          WHEN NOT regexp_full_match(t, '{_SQL_ISO}') THEN NULL
          WHEN iso.z IN ('', 'Z') THEN {_sql_ts("iso.y", "iso.mo", "iso.d", "iso.h", "iso.mi", "iso.s")}
            + to_microseconds(coalesce(CAST(nullif(rpad(left(iso.f, 6), 6, '0'), '') AS BIGINT), 0))
          WHEN CAST(substr(iso.z, 2, 2) AS INT) <= 23 AND CAST(substr(iso.z, 5, 2) AS INT) <= 59 THEN
            {_sql_ts("iso.y", "iso.mo", "iso.d", "iso.h", "iso.mi", "iso.s")}
            + to_microseconds(coalesce(CAST(nullif(rpad(left(iso.f, 6), 6, '0'), '') AS BIGINT), 0))
            - to_minutes((CASE WHEN left(iso.z, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(iso.z, 2, 2) AS BIGINT) * 60 + CAST(substr(iso.z, 5, 2) AS BIGINT)))
        END
      WHEN regexp_full_match(t, '{_SQL_SLASH}') THEN coalesce(
        {_sql_ts("sl.y", "sl.b", "sl.a", "sl.h", "sl.mi", "sl.s")},
        {_sql_ts("sl.y", "sl.a", "sl.b", "sl.h", "sl.mi", "sl.s")})
    END AS ts
  FROM carts_parts
),
carts_first AS (
  SELECT * FROM carts_parsed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id) = 1
),
known_users AS (SELECT DISTINCT id FROM raw_users WHERE id IS NOT NULL),
known_products AS (SELECT DISTINCT id FROM raw_products WHERE id IS NOT NULL),
all_sales AS (
  SELECT id AS sale_id, "userId" AS user_id, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_id,
    CAST(CAST(total AS VARCHAR) AS DECIMAL(15, 2)) AS total,
    CAST(CAST("discountedTotal" AS VARCHAR) AS DECIMAL(15, 2)) AS discountedtotal,
    "totalProducts" AS totalproducts, "totalQuantity" AS totalquantity, ts AS transaction_date
  FROM carts_first WHERE "userId" IS NOT NULL AND ts IS NOT NULL
),
fact_sales AS (SELECT * FROM all_sales WHERE user_id IN (SELECT id FROM known_users)),
item_lines AS (
  SELECT id AS sale_id, "userId" AS user_id, unnest(products) AS l FROM carts_first
  WHERE "userId" IS NOT NULL AND ts IS NOT NULL AND "userId" IN (SELECT id FROM known_users)
),
item_cents AS (
  SELECT sale_id, l.id AS product_id, user_id, l.quantity AS quantity,
    CAST(CAST(CAST(l.price AS VARCHAR) AS DECIMAL(38, 2)) * 100 AS BIGINT) AS price_c,
    CAST(CAST(l.total AS VARCHAR) AS DECIMAL(38, 2)) AS total,
    CAST(CAST(CAST(l."discountPercentage" AS VARCHAR) AS DECIMAL(38, 2)) * 100 AS BIGINT) AS disc_c,
    CAST(CAST(l."discountedTotal" AS VARCHAR) AS DECIMAL(38, 2)) AS discountedtotal
  FROM item_lines WHERE l.id IS NOT NULL AND l.id IN (SELECT id FROM known_products)
),
fact_sales_items AS (
  SELECT CAST(sale_id AS VARCHAR) || '_' || CAST(product_id AS VARCHAR) AS item_id, sale_id, product_id, user_id,
    CAST(coalesce(sum(quantity), 0) AS INTEGER) AS quantity,
    CAST(CAST(CASE WHEN count(price_c) = 0 THEN NULL WHEN sum(price_c) >= 0
      THEN (2 * sum(price_c) + count(price_c)) // (2 * count(price_c))
      ELSE -((-2 * sum(price_c) + count(price_c)) // (2 * count(price_c))) END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS price,
    CAST(sum(total) AS DECIMAL(15, 2)) AS total,
    CAST(CAST(CASE WHEN count(disc_c) = 0 THEN NULL WHEN sum(disc_c) >= 0
      THEN (2 * sum(disc_c) + count(disc_c)) // (2 * count(disc_c))
      ELSE -((-2 * sum(disc_c) + count(disc_c)) // (2 * count(disc_c))) END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS discountpercentage,
    CAST(sum(discountedtotal) AS DECIMAL(15, 2)) AS discountedtotal
  FROM item_cents GROUP BY sale_id, product_id, user_id
),
dim_users AS (
  SELECT id AS user_id, age, gender, address.state AS address_state, company.department AS company_department
  FROM raw_users WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id) = 1
),
dim_products AS (
  SELECT id AS product_id, title, category, coalesce(nullif(brand, ''), 'Nao Informado') AS brand,
    CAST(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) AS price
  FROM raw_products WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id) = 1
)
"""

PARSE_TRANSACTION_DATES_SQL = (
    f"WITH {STAR_WAREHOUSE_CTES} SELECT _id, id, transaction_date AS raw, ts AS transaction_ts, "
    "CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_id FROM carts_parsed"
)
STAR_FACT_SALES_SQL = f"WITH {STAR_WAREHOUSE_CTES} SELECT * FROM all_sales"


def with_star_sql(select: str) -> str:
    """A query over the star warehouse CTEs (``fact_sales``, ``fact_sales_items``, ``dim_users``, ...)."""
    return f"WITH {STAR_WAREHOUSE_CTES} {select}"
