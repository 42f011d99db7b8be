"""Reports over the star warehouse.

Every report takes the star tables (``Star``) and returns a lazy DataFrame.
Two habits keep them scalable:

* Facts are pre-aggregated to the dimension's key before the join and before the
  reference check on that key (items to ``product_id``, sales to ``user_id``), so
  the join sees one row per dimension member instead of every fact row, and hot
  keys collapse in the map-side partial aggregate.
* Day keys come from the fact's own timestamp (``date_id`` is its yyyyMMdd), so
  day and month reports need no join to the calendar.

Ordering follows the warehouse's SQL conventions: descending sorts put nulls
first, ascending sorts put them last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import day_of_week_name, is_weekend, month_label
from martforge.operators.relational import compute_once, count_ranked_before, running_sum_by_value, value_shares
from martforge.plans.star import Star

REVENUE = "decimal(25,2)"


def _revenue_by_product(star: Star) -> DataFrame:
    return star.known_buyers(star.items_to_group()).groupBy("product_id").agg(
        F.sum("discountedtotal").alias("revenue"),
        F.sum("total").alias("gross"),
        F.sum("quantity").alias("units"),
    )


def _with_products(star: Star, *cols: str) -> DataFrame:
    """Item measures per product joined to the product attributes ``cols``."""
    return _revenue_by_product(star).join(star.dim_products.select("product_id", *cols), "product_id")


def title_revenue(star: Star) -> DataFrame:
    """Item revenue per product title; products sharing a title merge, a null title is a group."""
    return (
        _with_products(star, "title")
        .groupBy("title")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )


def _sales_by_user(star: Star) -> DataFrame:
    return star.sales_to_group().groupBy("user_id").agg(
        F.sum("discountedtotal").alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
    )


# ---------------------------------------------------------------- time reports


def revenue_daily(star: Star) -> DataFrame:
    """Revenue per sale day from the sales headers, oldest first; days without sales absent."""
    return (
        star.fact_sales.groupBy(F.to_date("transaction_date").alias("full_date"))
        .agg(F.sum("discountedtotal").cast(REVENUE).alias("revenue"))
        .orderBy(F.col("full_date").asc_nulls_last())
    )


def revenue_monthly(star: Star) -> DataFrame:
    """Revenue per calendar month (``yyyy-MM``) of the sale day, oldest first."""
    return (
        star.fact_sales.groupBy(month_label("transaction_date").alias("year_month"))
        .agg(F.sum("discountedtotal").cast(REVENUE).alias("revenue"))
        .orderBy(F.col("year_month").asc_nulls_last())
    )


def cumulative_daily_revenue(star: Star) -> DataFrame:
    """Daily revenue with its running total from the first sale day.

    The window runs over one row per calendar day, so its size is bounded by
    the date span, not by the number of sales.
    """
    daily = revenue_daily(star)
    w = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(
        "cumulative_revenue", F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(w).cast(REVENUE)
    ).orderBy("full_date")


def month_over_month_growth(star: Star) -> DataFrame:
    """Monthly revenue, the previous calendar month's revenue and the percent growth."""
    monthly = star.fact_sales.groupBy(F.trunc(F.col("transaction_date").cast("date"), "month").alias("m")).agg(
        F.sum("discountedtotal").cast(REVENUE).alias("revenue")
    )
    prev = monthly.select(F.add_months("m", 1).alias("m"), F.col("revenue").alias("prev_revenue"))
    out = monthly.join(prev, "m", "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.round(
            F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
            2,
        ),
    )
    return out.select(
        month_label("m").alias("year_month"), "revenue", "prev_revenue", growth.alias("growth_pct")
    ).orderBy("year_month")


def weekend_vs_weekday_revenue(star: Star) -> DataFrame:
    """Sales count and revenue per weekday name, flagged weekend or not."""
    day = F.to_date("transaction_date")
    return (
        star.fact_sales.groupBy(day_of_week_name(day).alias("day_of_week"), is_weekend(day).alias("is_weekend"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("discountedtotal").cast(REVENUE).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), "day_of_week")
    )


def revenue_by_quarter(star: Star) -> DataFrame:
    """Header revenue and sales count per calendar year and quarter, oldest first."""
    ts = F.col("transaction_date")
    return (
        star.fact_sales.groupBy(F.year(ts).alias("year"), F.quarter(ts).alias("quarter"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("discountedtotal").cast(REVENUE).alias("revenue"))
        .orderBy("year", "quarter")
    )


# ---------------------------------------------------------------- product reports


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` titles with the most item revenue (null revenue first, ties by title)."""
    return title_revenue(star).orderBy(F.col("revenue").desc_nulls_first(), F.col("title").asc_nulls_last()).limit(k)


def _pareto_pct(a: str, total: DataFrame) -> tuple:
    t = total.scalar()
    pct = F.when(
        t.isNotNull() & (t != 0),
        F.round(F.lit(100.0) * F.col(a).cast("double") / t.cast("double"), 2),
    )
    return t, pct


def pareto_products(star: Star, k: int = 20) -> DataFrame:
    """Top ``k`` titles with their cumulative share of all product revenue.

    Only the top ``k`` values (and titles tied with the k-th) are needed for the
    running sum, so it runs over at most ``k`` distinct revenue values; the
    grand total is a separate scalar aggregate. No global window over titles.
    """
    tr = compute_once(title_revenue(star)).where(F.col("revenue").isNotNull())
    order = [F.col("revenue").desc(), F.col("title").asc_nulls_last()]
    top = tr.orderBy(*order).limit(k)
    cutoff = top.agg(F.min("revenue")).scalar()
    values = tr.where(F.col("revenue") >= cutoff).groupBy("revenue").agg(F.sum("revenue").alias("s"))
    running = values.select(
        "revenue",
        F.sum("s").over(Window.orderBy(F.col("revenue").desc()).rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
    )
    _, pct = _pareto_pct("a", tr.agg(F.sum("revenue")))
    return (
        top.join(F.broadcast(running), "revenue")
        .select("title", "revenue", pct.alias("cumulative_pct"))
        .orderBy(*order)
    )


def pareto_cutoff(star: Star, pct: int = 80) -> DataFrame:
    """Every title with its cumulative revenue share and whether it lies within ``pct`` percent.

    The running sum over titles by descending revenue is a distributed prefix
    sum (range partitions plus per-partition offsets), so it scales with the
    number of titles.
    """
    tr = compute_once(title_revenue(star))
    with_a = running_sum_by_value(tr, "revenue", "a", descending=True)
    t, share = _pareto_pct("a", tr.agg(F.sum("revenue")))
    within = F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("a") * F.lit(100) <= t * F.lit(pct), F.lit(False))
    )
    return with_a.select(
        "title", "revenue", share.alias("cumulative_pct"), within.alias("within_cutoff")
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("title").asc_nulls_last())


def revenue_by_category(star: Star) -> DataFrame:
    """Item revenue per product category (null is a group), largest first."""
    return (
        _with_products(star, "category")
        .groupBy("category")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("category").asc_nulls_last())
    )


def top_products_per_category(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` best-selling titles within each category, ranked 1..k."""
    by = (
        _with_products(star, "category", "title")
        .groupBy("category", "title")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("title").asc_nulls_last())
    return (
        by.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "title", F.col("rank").cast("int"), "revenue")
        .orderBy(F.col("category").asc_nulls_last(), "rank")
    )


def top_products_per_state(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` best-selling titles among the buyers of each state."""
    per_user_product = star.items_to_group().groupBy("user_id", "product_id").agg(
        F.sum("discountedtotal").alias("revenue")
    )
    joined = per_user_product.join(star.dim_users.select("user_id", "address_state"), "user_id").join(
        star.dim_products.select("product_id", "title"), "product_id"
    )
    by = joined.groupBy("address_state", "title").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    w = Window.partitionBy("address_state").orderBy(F.col("revenue").desc_nulls_last(), F.col("title").asc_nulls_last())
    return (
        by.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("address_state", "title", F.col("rank").cast("int"), "revenue")
        .orderBy(F.col("address_state").asc_nulls_last(), "rank")
    )


def discount_depth_by_category(star: Star) -> DataFrame:
    """Gross and net item revenue per category and the share the discounts remove."""
    by = _with_products(star, "category").groupBy("category").agg(
        F.sum("gross").cast(REVENUE).alias("gross"),
        F.sum("revenue").cast(REVENUE).alias("net"),
        F.sum("units").cast("long").alias("units"),
    )
    share = F.when(
        F.col("gross").isNotNull() & (F.col("gross") != 0),
        F.lit(1.0) - F.col("net").cast("double") / F.col("gross").cast("double"),
    )
    return by.select("category", "gross", "net", share.alias("discount_share"), "units").orderBy(
        F.col("category").asc_nulls_last()
    )


def brand_category_share(star: Star) -> DataFrame:
    """Each brand's share of item revenue within its category.

    Category totals are a separate partial-then-final aggregate joined back on
    the category, so no single task has to hold every brand of a large category.
    """
    by = (
        _with_products(star, "category", "brand")
        .groupBy("category", "brand")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )
    totals = by.groupBy("category").agg(F.sum("revenue").alias("__cat"))
    joined = by.join(totals, by["category"].eqNullSafe(totals["category"])).drop(totals["category"])
    cat = F.col("__cat")
    pct = F.when(cat.isNotNull() & (cat != 0), F.lit(100.0) * F.col("revenue").cast("double") / cat.cast("double"))
    return joined.select("category", "brand", "revenue", pct.alias("pct")).orderBy(
        F.col("category").asc_nulls_last(), F.col("revenue").desc_nulls_first(), F.col("brand").asc_nulls_last()
    )


def star_revenue_by_brand(star: Star) -> DataFrame:
    """Item revenue and units per brand of the star product dimension, largest first.

    Brands are as stored in the star (null or empty already replaced by the
    placeholder, padding and case kept), so each spelling is its own group.
    """
    return (
        _with_products(star, "brand")
        .groupBy("brand")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("units").cast("long").alias("units"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("brand").asc_nulls_last())
    )


def category_shares(star: Star) -> DataFrame:
    """Share of loaded products in each non-null category, largest first."""
    shares = value_shares(star.dim_products, "category", "products", "pct")
    return shares.select("category", "products", "pct").orderBy(F.col("pct").desc(), "category")


def approx_top_products(star: Star, share: float = 0.01) -> DataFrame:
    """Products whose units sold reach ``share`` of all units (heavy hitters).

    Units per product come from a partial-then-final aggregate, which already
    stays small per task whatever the skew; the threshold is a scalar subquery.
    The result holds at most ``1 / share`` products.
    """
    items = star.fact_sales_items
    units = items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = items.agg(F.sum("quantity")).scalar()
    return (
        units.where(F.col("units") >= total * F.lit(share))
        .select("product_id", F.col("units").cast("long"))
        .orderBy(F.col("units").desc(), "product_id")
    )


def approx_distinct_products_monthly(star: Star, lg_k: int = 12) -> DataFrame:
    """Distinct products sold per month, estimated with a mergeable HLL sketch.

    Up to a few hundred values the sketch keeps exact coupons, so small counts
    are exact; beyond that the relative error is about 1.6% (``lg_k`` = 12).
    """
    months = star.fact_sales.select("sale_id", month_label("transaction_date").alias("year_month"))
    items = star.fact_sales_items.select("sale_id", "product_id").join(months, "sale_id")
    return (
        items.groupBy("year_month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).alias("products"))
        .orderBy("year_month")
    )


# ---------------------------------------------------------------- buyer reports


def revenue_by_state(star: Star) -> DataFrame:
    """Header revenue by the buyer's state as stored (each spelling its own group)."""
    return (
        _sales_by_user(star)
        .join(star.dim_users.select("user_id", "address_state"), "user_id")
        .groupBy("address_state")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("address_state").asc_nulls_last())
    )


def revenue_by_state_month(star: Star) -> DataFrame:
    """Header revenue and sales count per buyer state and calendar month."""
    per_user_month = star.sales_to_group().groupBy("user_id", month_label("transaction_date").alias("year_month")).agg(
        F.sum("discountedtotal").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )
    return (
        per_user_month.join(star.dim_users.select("user_id", "address_state"), "user_id")
        .groupBy("address_state", "year_month")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("sales").cast("long").alias("sales"))
        .orderBy(F.col("address_state").asc_nulls_last(), "year_month")
    )


def company_department_revenue(star: Star) -> DataFrame:
    """Buyers and header revenue by the buyer's employer department."""
    return (
        _sales_by_user(star)
        .join(star.dim_users.select("user_id", "company_department"), "user_id")
        .groupBy("company_department")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("company_department").asc_nulls_last())
    )


def revenue_by_age_band_gender(star: Star) -> DataFrame:
    """Buyers and header revenue by age decade (``30-39``, or ``unknown``) and gender."""
    lo = (F.floor(F.col("age") / 10) * 10).cast("int")
    band = F.when(F.col("age").isNull(), F.lit("unknown")).otherwise(
        F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string"))
    )
    return (
        _sales_by_user(star)
        .join(star.dim_users.select("user_id", "age", "gender"), "user_id")
        .groupBy(band.alias("age_band"), "gender")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy("age_band", F.col("gender").asc_nulls_last())
    )


def customer_spend_summary(star: Star) -> DataFrame:
    """Per buyer: orders, revenue, gross value, first and last purchase, mean ticket."""
    per_user = star.sales_to_group().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("discountedtotal").cast(REVENUE).alias("revenue"),
        F.sum("total").cast(REVENUE).alias("gross"),
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
        F.avg("discountedtotal").cast("double").alias("avg_ticket"),
    )
    return star.known_buyers(per_user)


def monthly_cohort_retention(star: Star) -> DataFrame:
    """Buyers of each first-purchase month cohort active k months later."""
    months = star.sales_to_group().select(
        "user_id", F.trunc(F.col("transaction_date").cast("date"), "month").alias("m")
    )
    active = star.known_buyers(months.distinct())
    cohort = active.groupBy("user_id").agg(F.min("m").alias("c"))
    offsets = active.join(cohort, "user_id").select(
        "user_id", "c", F.months_between("m", "c").cast("int").alias("month_offset")
    )
    counts = offsets.groupBy("c", "month_offset").agg(F.count(F.lit(1)).alias("active_buyers"))
    sizes = cohort.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        counts.join(sizes, "c")
        .select(
            month_label("c").alias("cohort_month"),
            F.col("month_offset").cast("int"),
            F.col("active_buyers").cast("long"),
            F.col("cohort_size").cast("long"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def basket_size_distribution(star: Star) -> DataFrame:
    """Sales and header revenue by number of item rows in the sale (0 when none)."""
    counts = star.fact_sales_items.groupBy("sale_id").agg(F.count(F.lit(1)).alias("n"))
    sized = star.fact_sales.select("sale_id", "discountedtotal").join(counts, "sale_id", "left")
    return (
        sized.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("products"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("discountedtotal").cast(REVENUE).alias("revenue"))
        .orderBy("products")
    )


def rfm_scores(star: Star) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every buyer.

    A score is ``1 + floor(5 * rank / n)`` where rank counts buyers with a
    strictly better-placed value; equal values share a score. The ranks are
    distributed prefix counts over distinct values, not a global window. The
    per-buyer table is written once and read by all three rankings.
    """
    last_days = star.known_buyers(
        star.sales_to_group().groupBy("user_id").agg(
            F.max(F.to_date("transaction_date")).alias("last_day"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("discountedtotal"), F.lit(0)).cast(REVENUE).alias("monetary"),
        )
    )
    last_days = compute_once(last_days)
    latest = last_days.agg(F.max("last_day")).scalar()
    per_user = last_days.withColumn("recency_days", F.datediff(latest, "last_day"))
    n = last_days.agg(F.count(F.lit(1))).scalar()
    scored = count_ranked_before(per_user, "frequency", "__f")
    scored = count_ranked_before(scored, "monetary", "__m")
    scored = count_ranked_before(scored, "recency_days", "__r", descending=True)

    def score(c: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / n)).cast("int")

    return scored.select(
        "user_id",
        F.col("recency_days").cast("int"),
        F.col("frequency").cast("long"),
        "monetary",
        score("__r").alias("r_score"),
        score("__f").alias("f_score"),
        score("__m").alias("m_score"),
    )


def approx_distinct_buyers_daily(star: Star, lg_k: int = 12) -> DataFrame:
    """Distinct buyers per sale day, estimated with a mergeable HLL sketch."""
    return (
        star.fact_sales.groupBy(F.to_date("transaction_date").alias("full_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("buyers"))
        .orderBy("full_date")
    )


def approx_cart_value_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the sales' discounted total.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is
    at most ``n / accuracy``.
    """
    qs = [0.5, 0.9, 0.99]
    agg = star.fact_sales.agg(
        F.percentile_approx("discountedtotal", qs, accuracy).alias("v")
    )
    return agg.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "v"
    ).select(F.col("q").cast("double"), F.col("v")[F.col("i")].cast("decimal(15,2)").alias("value"))


# ---------------------------------------------------------------- profiles


def profile_users(star: Star) -> DataFrame:
    """Gender shares of loaded users (values as stored) and their overall mean age."""
    users = star.dim_users
    shares = value_shares(users, "gender", "n", "pct")
    avg_age = users.agg(F.avg("age")).scalar()
    return shares.select("gender", "pct", avg_age.cast("double").alias("overall_avg_age")).orderBy(
        F.col("pct").desc(), "gender"
    )


def profile_products(star: Star) -> DataFrame:
    """Number of distinct non-null categories and mean product price."""
    return star.dim_products.agg(
        F.count_distinct("category").alias("categories"),
        F.avg("price").cast("double").alias("avg_price"),
    )


def profile_sales(star: Star) -> DataFrame:
    """Gross revenue (sum of header ``total``) and mean cart value."""
    return star.fact_sales.agg(
        F.sum("total").cast(REVENUE).alias("gross_revenue"),
        F.avg("total").cast("double").alias("avg_ticket"),
    )


def profile_items(star: Star) -> DataFrame:
    """Units sold in the item fact (0 when there are no items)."""
    return star.fact_sales_items.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))


# ---------------------------------------------------------------- reference SQL
#
# Each report as DuckDB SQL over the star warehouse CTEs (see
# ``star.with_star_sql``), used to test the Spark plans above.

REVENUE_DAILY_SQL = """
SELECT CAST(transaction_date AS DATE) AS full_date, CAST(sum(discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales GROUP BY 1 ORDER BY 1
"""

REVENUE_MONTHLY_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS year_month, CAST(sum(discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_STATE_SQL = """
SELECT u.address_state, CAST(sum(s.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales s JOIN dim_users u USING (user_id)
GROUP BY 1 ORDER BY revenue DESC NULLS FIRST, address_state
"""

TITLE_REVENUE_SQL = """
SELECT p.title, CAST(sum(i.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales_items i JOIN dim_products p USING (product_id) GROUP BY 1
"""

TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({TITLE_REVENUE_SQL}) ORDER BY revenue DESC NULLS FIRST, title LIMIT 10
"""

PARETO_CUTOFF_SQL = f"""
SELECT title, revenue,
  CASE WHEN tot <> 0 THEN round(100.0 * CAST(a AS DOUBLE) / CAST(tot AS DOUBLE), 2) END AS cumulative_pct,
  CASE WHEN tot IS NULL THEN NULL ELSE coalesce(a * 100 <= tot * 80, false) END AS within_cutoff
FROM (
  SELECT title, revenue,
    sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
    sum(revenue) OVER () AS tot
  FROM ({TITLE_REVENUE_SQL})
)
"""

PARETO_PRODUCTS_SQL = f"""
SELECT title, revenue, cumulative_pct FROM ({PARETO_CUTOFF_SQL})
WHERE revenue IS NOT NULL ORDER BY revenue DESC, title LIMIT 20
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(i.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales_items i JOIN dim_products p USING (product_id)
GROUP BY 1 ORDER BY revenue DESC NULLS FIRST, category
"""

CATEGORY_SHARES_SQL = """
SELECT category, count(*) AS products, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM dim_products WHERE category IS NOT NULL GROUP BY 1 ORDER BY pct DESC, category
"""

PROFILE_PRODUCTS_SQL = """
SELECT count(DISTINCT category) AS categories, CAST(avg(price) AS DOUBLE) AS avg_price FROM dim_products
"""

PROFILE_SALES_SQL = """
SELECT CAST(sum(total) AS DECIMAL(25, 2)) AS gross_revenue, CAST(avg(total) AS DOUBLE) AS avg_ticket FROM fact_sales
"""

PROFILE_ITEMS_SQL = """
SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM fact_sales_items
"""

PROFILE_USERS_SQL = """
SELECT gender, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
  (SELECT CAST(avg(age) AS DOUBLE) FROM dim_users) AS overall_avg_age
FROM dim_users WHERE gender IS NOT NULL GROUP BY 1 ORDER BY pct DESC, gender
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT user_id, count(*) AS orders, CAST(sum(discountedtotal) AS DECIMAL(25, 2)) AS revenue,
  CAST(sum(total) AS DECIMAL(25, 2)) AS gross, min(transaction_date) AS first_sale,
  max(transaction_date) AS last_sale, CAST(avg(discountedtotal) AS DOUBLE) AS avg_ticket
FROM fact_sales GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(coalesce(n, 0) AS BIGINT) AS products, count(*) AS sales,
  CAST(sum(s.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales s LEFT JOIN (SELECT sale_id, count(*) AS n FROM fact_sales_items GROUP BY 1) c USING (sale_id)
GROUP BY 1 ORDER BY 1
"""

WEEKEND_VS_WEEKDAY_REVENUE_SQL = """
SELECT strftime(transaction_date, '%A') AS day_of_week, isodow(transaction_date) >= 6 AS is_weekend,
  count(*) AS sales, CAST(sum(discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales GROUP BY 1, 2
"""

REVENUE_BY_STATE_MONTH_SQL = """
SELECT u.address_state, strftime(s.transaction_date, '%Y-%m') AS year_month,
  CAST(sum(s.discountedtotal) AS DECIMAL(25, 2)) AS revenue, count(*) AS sales
FROM fact_sales s JOIN dim_users u USING (user_id) GROUP BY 1, 2
"""

COMPANY_DEPARTMENT_REVENUE_SQL = """
SELECT u.company_department, count(DISTINCT s.user_id) AS buyers,
  CAST(sum(s.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales s JOIN dim_users u USING (user_id) GROUP BY 1
"""

REVENUE_BY_AGE_BAND_GENDER_SQL = """
SELECT CASE WHEN u.age IS NULL THEN 'unknown'
    ELSE CAST(10 * (u.age // 10) AS VARCHAR) || '-' || CAST(10 * (u.age // 10) + 9 AS VARCHAR) END AS age_band,
  u.gender, count(DISTINCT s.user_id) AS buyers, CAST(sum(s.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales s JOIN dim_users u USING (user_id) GROUP BY 1, 2
"""

DISCOUNT_DEPTH_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(i.total) AS DECIMAL(25, 2)) AS gross, CAST(sum(i.discountedtotal) AS DECIMAL(25, 2)) AS net,
  CASE WHEN sum(i.total) <> 0 THEN 1.0 - CAST(sum(i.discountedtotal) AS DOUBLE) / CAST(sum(i.total) AS DOUBLE) END
    AS discount_share,
  CAST(sum(i.quantity) AS BIGINT) AS units
FROM fact_sales_items i JOIN dim_products p USING (product_id) GROUP BY 1
"""

CUMULATIVE_DAILY_REVENUE_SQL = f"""
SELECT full_date, revenue,
  CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY full_date) AS DECIMAL(25, 2)) AS cumulative_revenue
FROM ({REVENUE_DAILY_SQL}) ORDER BY full_date
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
SELECT strftime(m.month, '%Y-%m') AS year_month, m.revenue, p.revenue AS prev_revenue,
  CASE WHEN p.revenue <> 0 THEN
    round(100.0 * CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE), 2) END AS growth_pct
FROM (SELECT date_trunc('month', transaction_date) AS month, CAST(sum(discountedtotal) AS DECIMAL(25, 2)) AS revenue
      FROM fact_sales GROUP BY 1) m
LEFT JOIN (SELECT date_trunc('month', transaction_date) AS month, CAST(sum(discountedtotal) AS DECIMAL(25, 2)) AS revenue
      FROM fact_sales GROUP BY 1) p ON p.month = m.month - INTERVAL 1 MONTH
ORDER BY 1
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, title, CAST(rank AS INTEGER) AS rank, revenue FROM (
  SELECT p.category, p.title, CAST(sum(i.discountedtotal) AS DECIMAL(25, 2)) AS revenue,
    row_number() OVER (PARTITION BY p.category ORDER BY sum(i.discountedtotal) DESC NULLS LAST, p.title) AS rank
  FROM fact_sales_items i JOIN dim_products p USING (product_id) GROUP BY 1, 2
) WHERE rank <= 5
"""

BRAND_CATEGORY_SHARE_SQL = """
SELECT category, brand, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY category) <> 0
    THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) END AS pct
FROM (
  SELECT p.category, p.brand, CAST(sum(i.discountedtotal) AS DECIMAL(25, 2)) AS revenue
  FROM fact_sales_items i JOIN dim_products p USING (product_id) GROUP BY 1, 2
)
"""

REVENUE_BY_QUARTER_SQL = """
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(quarter(transaction_date) AS INTEGER) AS quarter,
  count(*) AS sales, CAST(sum(discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
"""

STAR_REVENUE_BY_BRAND_SQL = """
SELECT p.brand, CAST(sum(i.discountedtotal) AS DECIMAL(25, 2)) AS revenue, CAST(sum(i.quantity) AS BIGINT) AS units
FROM fact_sales_items i JOIN dim_products p USING (product_id)
GROUP BY 1 ORDER BY revenue DESC NULLS FIRST, brand
"""
