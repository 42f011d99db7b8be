"""Data-quality checks over the raw document collections.

These find what the warehouse load would silently drop or reject: null and
repeated ids, dangling references, missing required fields, unparseable dates,
header totals that disagree with their lines, and repeated deliveries of one
cart in different versions. All are aggregations or anti joins; no check pulls
rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import money, month_label, parse_transaction_ts, round_to_cents, strip_white_space
from martforge.functions.numbers import is_plain_decimal
from martforge.operators.relational import drop_known, keep_known
from martforge.plans.star import STAR_BRAND_PLACEHOLDER, USER_MEASURES, first_carts, item_rows, sales_rows
from martforge.plans.star import star_dim_products, star_dim_users
from martforge.sources.collections import RawCollections

SNOW_BRAND_PLACEHOLDER = "Não Informado"


def raw_key_violations(raw: RawCollections) -> DataFrame:
    """Ids that are null or carried by more than one document, per collection."""

    def one(name: str, df: DataFrame) -> DataFrame:
        counts = df.groupBy("id").agg(F.count(F.lit(1)).alias("documents"))
        return counts.where(F.col("id").isNull() | (F.col("documents") > 1)).select(
            F.lit(name).alias("collection"),
            "id",
            F.when(F.col("id").isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("kind"),
            "documents",
        )

    return (
        one("users", raw.users)
        .unionByName(one("products", raw.products))
        .unionByName(one("carts", raw.carts))
        .orderBy("collection", F.col("id").asc_nulls_first())
    )


def raw_reference_violations(raw: RawCollections) -> DataFrame:
    """Cart user ids and line product ids that no raw document carries."""
    users = drop_known(raw.carts.select(F.col("userId")), raw.users, "userId", "id")
    user_refs = users.groupBy(F.col("userId").alias("missing_id")).agg(F.count(F.lit(1)).alias("references"))
    lines = raw.carts.select(F.explode("products").alias("l")).select(F.col("l.id").alias("pid"))
    prods = drop_known(lines, raw.products, "pid", "id")
    prod_refs = prods.groupBy(F.col("pid").alias("missing_id")).agg(F.count(F.lit(1)).alias("references"))
    return (
        user_refs.select(F.lit("userId").alias("field"), "missing_id", "references")
        .unionByName(prod_refs.select(F.lit("products.id").alias("field"), "missing_id", "references"))
        .orderBy("field", "missing_id")
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_white_space(c) == "")


def raw_required_field_violations(carts: DataFrame) -> DataFrame:
    """Cart documents missing the id, user or sale time the sales fact requires."""
    missing = F.concat_ws(
        ",",
        F.when(F.col("id").isNull(), F.lit("id")),
        F.when(F.col("userId").isNull(), F.lit("userId")),
        F.when(_blank(F.col("transaction_date")), F.lit("transaction_date")),
    )
    return carts.select("_id", "id", missing.alias("missing")).where(F.col("missing") != "").orderBy("_id")


def invalid_date_count(carts: DataFrame) -> DataFrame:
    """First copies of cart ids, those whose sale time does not parse, and those null already."""
    first = first_carts(carts)
    return first.agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(F.col("ts").isNull()).alias("invalid_dates"),
        F.count_if(F.col("transaction_date").isNull()).alias("already_null"),
    )


def _line_sum(field: str, cents: bool) -> Column:
    zero = F.lit(0).cast("decimal(38,2)") if cents else F.lit(0).cast("long")

    def add(acc: Column, x: Column) -> Column:
        v = x[field].cast("decimal(38,2)") if cents else x[field].cast("long")
        return acc + F.coalesce(v, zero)

    return F.aggregate(F.coalesce(F.col("products"), F.array()), zero, add)


def cart_total_reconciliation(carts: DataFrame) -> DataFrame:
    """First-copy carts whose header totals disagree with the sums of their lines.

    Line sums fold the cart's own array (a per-row higher-order function), so
    there is no explode and no shuffle beyond the first-copy selection.
    """
    first = first_carts(carts)
    out = first.select(
        F.col("id").alias("cart_id"),
        F.col("total").cast("decimal(15,2)").alias("header_total"),
        _line_sum("total", True).cast("decimal(15,2)").alias("line_total"),
        F.col("discountedTotal").cast("decimal(15,2)").alias("header_discounted"),
        _line_sum("discountedTotal", True).cast("decimal(15,2)").alias("line_discounted"),
        F.col("totalQuantity").alias("header_quantity"),
        _line_sum("quantity", False).alias("line_quantity"),
        F.col("totalProducts").alias("header_products"),
        F.coalesce(F.size("products"), F.lit(0)).cast("long").alias("lines"),
    )

    def differs(h: str, s: str) -> Column:
        return F.col(h).isNull() | (F.col(h) != F.col(s))

    bad = (
        differs("header_total", "line_total")
        | differs("header_discounted", "line_discounted")
        | differs("header_quantity", "line_quantity")
        | differs("header_products", "lines")
    )
    return out.where(bad).orderBy("cart_id")


def cart_validation(carts: DataFrame, users: DataFrame) -> DataFrame:
    """Every cart document with the first failing rule, or null when it is accepted.

    Rules in order: ``null_id``, ``duplicate`` (not the first copy of its id),
    ``null_user``, ``bad_date``, ``unknown_user``.
    """
    # The first copy is found by a min aggregate (partial aggregation absorbs a
    # hot id) and joined back, rather than ranking every copy in one window.
    firsts = carts.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("_id").alias("__first"))
    known = users.where(F.col("id").isNotNull()).select(F.col("id").alias("__uid")).distinct()
    marked = (
        carts.join(firsts, "id", "left")
        .withColumn("ts", parse_transaction_ts("transaction_date"))
        .join(known, F.col("userId") == F.col("__uid"), "left")
    )
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("_id") != F.col("__first"), F.lit("duplicate"))
        .when(F.col("userId").isNull(), F.lit("null_user"))
        .when(F.col("ts").isNull(), F.lit("bad_date"))
        .when(F.col("__uid").isNull(), F.lit("unknown_user"))
    )
    return marked.withColumn("reason", reason).select(*carts.columns, "reason")


def duplicate_cart_versions(carts: DataFrame) -> DataFrame:
    """Cart ids delivered in at least two differing versions.

    Content is every field but ``_id`` (lines as an ordered list). Each document
    is reduced to a SHA-256 of its JSON content map-side, so the shuffle carries
    a fixed-size digest instead of the whole document.
    """
    content = [c for c in carts.columns if c != "_id"]
    digest = F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)
    return (
        carts.where(F.col("id").isNotNull())
        .select("id", "_id", digest.alias("h"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("h").alias("versions"),
            F.min("_id").alias("first_doc"),
            F.max("_id").alias("last_doc"),
        )
        .where(F.col("versions") >= 2)
        .orderBy("id")
    )


def brand_variants(products: DataFrame) -> DataFrame:
    """Each raw brand spelling and the brand each warehouse model stores for it."""
    stripped = strip_white_space(F.coalesce(F.col("brand"), F.lit("")))
    return (
        products.groupBy("brand")
        .agg(F.count(F.lit(1)).alias("documents"))
        .select(
            "brand",
            F.coalesce(F.nullif(F.col("brand"), F.lit("")), F.lit(STAR_BRAND_PLACEHOLDER)).alias("star_brand"),
            F.when(stripped == "", F.lit(SNOW_BRAND_PLACEHOLDER)).otherwise(stripped).alias("snow_brand"),
            "documents",
        )
        .orderBy(F.col("brand").asc_nulls_first())
    )


def user_measure_coercion(users: DataFrame) -> DataFrame:
    """How the six numeric-looking text columns of user documents convert to numbers."""
    paths = {
        "height": F.col("height"),
        "weight": F.col("weight"),
        "address_coordinates_lat": F.col("address.coordinates.lat"),
        "address_coordinates_lng": F.col("address.coordinates.lng"),
        "company_address_coordinates_lat": F.col("company.address.coordinates.lat"),
        "company_address_coordinates_lng": F.col("company.address.coordinates.lng"),
    }
    assert list(paths) == list(USER_MEASURES)
    aggs = []
    for name, c in paths.items():
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__null"),
            F.count_if(c.isNotNull() & is_plain_decimal(c)).alias(f"{name}__parsed"),
            F.count_if(c.isNotNull() & ~is_plain_decimal(c)).alias(f"{name}__rejected"),
        ]
    wide = users.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                F.col(f"{n}__null").alias("raw_null"),
                F.col(f"{n}__parsed").alias("parsed"),
                F.col(f"{n}__rejected").alias("rejected"),
            )
            for n in paths
        ]
    )
    return wide.select(F.inline(rows))


def orphan_facts_report(raw: RawCollections) -> DataFrame:
    """Fact rows the star load drops because a referenced user, sale or product is missing."""
    users = star_dim_users(raw.users)
    products = star_dim_products(raw.products)
    first = first_carts(raw.carts)
    sales = sales_rows(first)
    items = item_rows(first)
    user_ids = users.select("user_id")
    kept_sales = sales.join(user_ids, "user_id", "left_semi").select("sale_id")
    rows = [
        ("fact_sales", "unknown_user", drop_known(sales.select("user_id"), user_ids, "user_id")),
        ("fact_sales_items", "unknown_user", drop_known(items.select("user_id"), user_ids, "user_id")),
        ("fact_sales_items", "unknown_sale", drop_known(items.select("sale_id"), kept_sales, "sale_id")),
        ("fact_sales_items", "unknown_product", drop_known(items.select("product_id"), products, "product_id")),
    ]
    out = None
    for table, reason, df in rows:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("fact_table"), F.lit(reason).alias("reason"), "rows"
        )
        out = one if out is None else out.unionByName(one)
    return out


def raw_collection_counts(raw: RawCollections) -> DataFrame:
    """Documents per raw collection, all copies and null ids included."""
    parts = [("users", raw.users), ("products", raw.products), ("carts", raw.carts)]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("documents")).select(F.lit(name).alias("collection"), "documents")
        out = one if out is None else out.unionByName(one)
    return out


def revenue_gap_monthly(raw: RawCollections) -> DataFrame:
    """Why the revenue of sales headers differs from that of sold items, per month of sale.

    ``header_revenue = item_revenue + no_product + unknown_product + header_gap``: lines without
    a product, lines of products that are not stored, and what headers and lines disagree on.
    """
    first = first_carts(raw.carts)
    sales = keep_known(first.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()), raw.users, "userId", "id")
    sales = sales.withColumn("year_month", month_label("ts"))
    headers = sales.groupBy("year_month").agg(F.coalesce(F.sum(money("discountedTotal")), F.lit(0)).alias("header_revenue"))
    lines = sales.select("year_month", F.inline("products")).groupBy("year_month", F.col("id").alias("product_id")).agg(
        F.coalesce(F.sum(round_to_cents("discountedTotal")), F.lit(0)).alias("amount"))
    known = raw.products.select(F.col("id").alias("product_id"), F.lit(True).alias("known")).where("product_id is not null").distinct()
    kinds = {"item_revenue": F.col("known"), "no_product": F.col("product_id").isNull(), "unknown_product": F.col("known").isNull() & F.col("product_id").isNotNull()}
    parts = lines.join(known, "product_id", "left").groupBy("year_month").agg(*[F.sum(F.when(kind, F.col("amount"))).alias(n) for n, kind in kinds.items()])
    amounts = [F.coalesce(n, F.lit(0)).cast("decimal(25,2)").alias(n) for n in ("header_revenue", *kinds)]
    gap = F.col("header_revenue") - F.col("item_revenue") - F.col("no_product") - F.col("unknown_product")
    return headers.join(parts, "year_month", "left").select("year_month", *amounts).withColumn("header_gap", gap.cast("decimal(25,2)")).orderBy("year_month")


# ---------------------------------------------------------------- reference SQL (DuckDB)

RAW_KEY_VIOLATIONS_SQL = """
SELECT collection, id, CASE WHEN id IS NULL THEN 'null' ELSE 'repeated' END AS kind, documents FROM (
  SELECT 'users' AS collection, id, count(*) AS documents FROM raw_users GROUP BY id
  UNION ALL SELECT 'products', id, count(*) FROM raw_products GROUP BY id
  UNION ALL SELECT 'carts', id, count(*) FROM raw_carts GROUP BY id
) WHERE id IS NULL OR documents > 1
"""

RAW_REFERENCE_VIOLATIONS_SQL = """
SELECT 'userId' AS field, "userId" AS missing_id, count(*) AS "references" FROM raw_carts
WHERE "userId" IS NOT NULL AND "userId" NOT IN (SELECT id FROM raw_users WHERE id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'products.id', pid, count(*) FROM (SELECT unnest(products).id AS pid FROM raw_carts)
WHERE pid IS NOT NULL AND pid NOT IN (SELECT id FROM raw_products WHERE id IS NOT NULL) GROUP BY 2
"""

RAW_REQUIRED_FIELD_VIOLATIONS_SQL = r"""
SELECT _id, id, missing FROM (
  SELECT _id, id, concat_ws(',',
    CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN "userId" IS NULL THEN 'userId' END,
    CASE WHEN transaction_date IS NULL OR regexp_full_match(transaction_date,
      '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
      THEN 'transaction_date' END) AS missing
  FROM raw_carts
) WHERE missing <> ''
"""

RAW_COLLECTION_COUNTS_SQL = """
SELECT 'users' AS collection, count(*) AS documents FROM raw_users
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'carts', count(*) FROM raw_carts
"""

BRAND_VARIANTS_SQL = r"""
SELECT brand, coalesce(nullif(brand, ''), 'Nao Informado') AS star_brand,
  coalesce(nullif(regexp_replace(coalesce(brand, ''),
    '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g'), ''), 'Não Informado') AS snow_brand,
  count(*) AS documents
FROM raw_products GROUP BY brand
"""

INVALID_DATE_COUNT_SELECT = """
SELECT count(*) AS carts, count(*) FILTER (WHERE ts IS NULL) AS invalid_dates,
  count(*) FILTER (WHERE transaction_date IS NULL) AS already_null
FROM carts_first
"""
