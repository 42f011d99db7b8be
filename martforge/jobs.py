"""Runnable jobs: one function per named query, each taking ``(spark, raw_dir)``.

``raw_dir`` is the folder holding the raw collections (``raw_users``,
``raw_products``, ``raw_carts`` and the update deliveries ``user_updates`` and
``cart_updates``) as Parquet. Report jobs build the star warehouse as a lazy
plan over the raw collections and return the report; Catalyst prunes the plan
to the columns and tables each report needs. Jobs that load or publish tables
write under the session's shared folder (``spark.checkpoint.dir``) and return a
summary read back from what they wrote.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import date_key, parse_transaction_ts
from martforge.operators.dedup import first_copy_in_place
from martforge.plans import (
    baskets, content_rule, deliveries, demand, erasure, exports, history, learning, quality, report_refresh, reports, snowflake, sql_reports,
    star, warehouse,
)
from martforge.schemas import STAR_SPECS
from martforge.session import run_folder, scratch_folder, use_utc
from martforge.sources.collections import RawCollections, read_clean, read_collection, read_raw, read_updates
from martforge.sources.store import TableStore
from martforge.streaming import documents as streams


def _star(spark: SparkSession, raw_dir: str) -> star.Star:
    use_utc(spark)
    return star.build_star(read_raw(spark, raw_dir))


def _report(fn):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return fn(_star(spark, raw_dir))

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


revenue_daily = _report(reports.revenue_daily)
revenue_monthly = _report(reports.revenue_monthly)
cumulative_daily_revenue = _report(reports.cumulative_daily_revenue)
month_over_month_growth = _report(reports.month_over_month_growth)
weekend_vs_weekday_revenue = _report(reports.weekend_vs_weekday_revenue)
top_products = _report(reports.top_products)
pareto_products = _report(reports.pareto_products)
pareto_cutoff = _report(reports.pareto_cutoff)
revenue_by_category = _report(reports.revenue_by_category)
top_products_per_category = _report(reports.top_products_per_category)
top_products_per_state = _report(reports.top_products_per_state)
discount_depth_by_category = _report(reports.discount_depth_by_category)
brand_category_share = _report(reports.brand_category_share)
category_shares = _report(reports.category_shares)
approx_top_products = _report(reports.approx_top_products)
approx_distinct_products_monthly = _report(reports.approx_distinct_products_monthly)
revenue_by_state = _report(reports.revenue_by_state)
revenue_by_state_month = _report(reports.revenue_by_state_month)
company_department_revenue = _report(reports.company_department_revenue)
revenue_by_age_band_gender = _report(reports.revenue_by_age_band_gender)
customer_spend_summary = _report(reports.customer_spend_summary)
monthly_cohort_retention = _report(reports.monthly_cohort_retention)
basket_size_distribution = _report(reports.basket_size_distribution)
rfm_scores = _report(reports.rfm_scores)
approx_distinct_buyers_daily = _report(reports.approx_distinct_buyers_daily)
approx_cart_value_quantiles = _report(reports.approx_cart_value_quantiles)
profile_users = _report(reports.profile_users)
profile_products = _report(reports.profile_products)
profile_sales = _report(reports.profile_sales)
profile_items = _report(reports.profile_items)
revenue_by_quarter = _report(reports.revenue_by_quarter)
star_revenue_by_brand = _report(reports.star_revenue_by_brand)


# ---------------------------------------------------------------- star builders


def _raw(spark: SparkSession, raw_dir: str):
    use_utc(spark)
    return read_raw(spark, raw_dir)


def star_dim_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Star user dimension: one flat, typed row per user id."""
    return star.star_dim_users(_raw(spark, raw_dir).users)


def star_dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Star product dimension: one flat, typed row per product id."""
    return star.star_dim_products(_raw(spark, raw_dir).products)


def star_fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Star sales fact: one header per valid first-copy cart (users not yet checked)."""
    return star.star_fact_sales(_raw(spark, raw_dir).carts)


def star_fact_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Star item fact: one row per first-copy cart and product."""
    return star.star_fact_items(_raw(spark, raw_dir).carts)


def star_dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gap-free calendar over every sales-fact row."""
    return star.star_dim_date(_raw(spark, raw_dir).carts)


# ---------------------------------------------------------------- data quality



def raw_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null or repeated document ids in the three raw collections."""
    return quality.raw_key_violations(_raw(spark, raw_dir))


def raw_reference_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cart references to users or products that no raw document has."""
    return quality.raw_reference_violations(_raw(spark, raw_dir))


def raw_required_field_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cart documents missing the id, user or sale time."""
    return quality.raw_required_field_violations(_raw(spark, raw_dir).carts)


def invalid_date_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cart first copies whose sale time does not parse."""
    return quality.invalid_date_count(_raw(spark, raw_dir).carts)


def cart_total_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Carts whose header totals disagree with the sums of their lines."""
    return quality.cart_total_reconciliation(_raw(spark, raw_dir).carts)


def duplicate_cart_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cart ids delivered in more than one differing version, over both deliveries."""
    raw = _raw(spark, raw_dir)
    return quality.duplicate_cart_versions(raw.carts.unionByName(read_updates(spark, raw_dir).carts))


def brand_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw brand spellings and the brand each warehouse model stores."""
    return quality.brand_variants(_raw(spark, raw_dir).products)


def user_measure_coercion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How the numeric-looking text columns of user documents convert."""
    return quality.user_measure_coercion(_raw(spark, raw_dir).users)


def orphan_facts_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows the star load drops for a missing user, sale or product."""
    return quality.orphan_facts_report(_raw(spark, raw_dir))


def revenue_gap_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Why header revenue and item revenue differ, per month."""
    return quality.revenue_gap_monthly(_raw(spark, raw_dir))


def raw_collection_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Documents per raw collection, read with the declared schemas."""
    return quality.raw_collection_counts(_raw(spark, raw_dir))


def quarantine_bad_carts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split cart documents into a clean table and a quarantine table with reasons.

    Both tables are published together under the shared folder; the quarantine
    table is returned as read back.
    """
    raw = _raw(spark, raw_dir)
    marked = quality.cart_validation(raw.carts, raw.users)
    store = TableStore(spark, run_folder(spark, "quarantine"))
    store.replace(
        {
            "clean_carts": marked.where(F.col("reason").isNull()).drop("reason"),
            "quarantined_carts": marked.where(F.col("reason").isNotNull()),
        }
    )
    return store.read("quarantined_carts").select("_id", "id", "reason")


# ---------------------------------------------------------------- snowflake


def _snow(spark: SparkSession, raw_dir: str) -> snowflake.Snowflake:
    return snowflake.build_snowflake(_raw(spark, raw_dir))


def snow_dim_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snowflake location dimension."""
    return snowflake.snow_dim_locations(_raw(spark, raw_dir).users)


def snow_dim_company(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snowflake company dimension."""
    return snowflake.snow_dim_company(_raw(spark, raw_dir).users)


def snow_dim_finance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snowflake finance table."""
    return snowflake.snow_dim_finance(_raw(spark, raw_dir).users)


def snow_dim_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snowflake user dimension with location and company keys."""
    return snowflake.snow_dim_users(_raw(spark, raw_dir).users)


def snow_dim_brands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snowflake brand dimension."""
    return snowflake.snow_dim_brands(_raw(spark, raw_dir).products)


def snow_dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snowflake product table with brand ids."""
    return snowflake.snow_dim_products(_raw(spark, raw_dir).products)


def snow_fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snowflake sales fact: every cart header."""
    return snowflake.snow_fact_sales(_raw(spark, raw_dir).carts)


def snow_fact_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snowflake item fact: every cart line."""
    return snowflake.snow_fact_items(_raw(spark, raw_dir).carts)


def users_with_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snowflake users with their location."""
    return snowflake.users_with_location(_snow(spark, raw_dir))


def revenue_by_brand(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line revenue per brand over the snowflake."""
    return snowflake.revenue_by_brand(_snow(spark, raw_dir))


def snowflake_rebuild(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the eight snowflake tables; publish them only if all 13 key checks pass.

    Returns the check counts. The tables are built and checked first and
    replaced together last, so failing input leaves the previous tables intact.
    """
    store = TableStore(spark, run_folder(spark, "snowflake"))
    return snowflake.rebuild_snowflake(_raw(spark, raw_dir), store)


def snowflake_publish_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish the snowflake twice from a delivery without key defects.

    The second run replaces what the first published and adds nothing.
    """
    use_utc(spark)
    store = TableStore(spark, run_folder(spark, "snowflake-clean"))
    snowflake.rebuild_snowflake(read_clean(spark, raw_dir), store)
    return snowflake.publish_summary(snowflake.rebuild_snowflake(read_clean(spark, raw_dir), store), store)


# ---------------------------------------------------------------- star loads


def _fresh_store(spark: SparkSession, purpose: str) -> tuple[TableStore, str]:
    root = run_folder(spark, purpose)
    return TableStore(spark, f"{root}/warehouse"), f"{root}/scratch"


def _load(spark: SparkSession, raw_dir: str, purpose: str):
    store, scratch = _fresh_store(spark, purpose)
    result = warehouse.load_star(spark, store, _raw(spark, raw_dir), f"{scratch}/1")
    return store, scratch, result


def star_warehouse_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full star load into an empty warehouse: rows offered, inserted and stored per table."""
    _, _, result = _load(spark, raw_dir, "star-load")
    return warehouse.load_summary(spark, result)


def star_load_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run metrics of one star load: documents extracted, invalid dates, offered, inserted."""
    _, _, result = _load(spark, raw_dir, "star-metrics")
    return warehouse.load_metrics(spark, result)


def star_constraint_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys, required columns and references of a freshly loaded star warehouse."""
    store, _, _ = _load(spark, raw_dir, "star-check")
    return warehouse.constraint_check(store)


def warehouse_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded star tables with their row counts and column names."""
    store, _, _ = _load(spark, raw_dir, "star-profile")
    return warehouse.warehouse_profile(store)


def star_incremental_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the base delivery, then base plus updates; report what the second run inserted."""
    store, scratch, _ = _load(spark, raw_dir, "star-incremental")
    both = _raw(spark, raw_dir).union(read_updates(spark, raw_dir))
    second = warehouse.load_star(spark, store, both, f"{scratch}/2")
    rows = [(s.name, second.inserted[s.name], second.stored[s.name]) for s in warehouse.STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_inserted bigint, rows_stored bigint")


def star_load_restart(spark: SparkSession, raw_dir: str, stop_after: int = 2) -> DataFrame:
    """Stop a star load after ``stop_after`` committed tables, rerun it, report rows stored."""
    store, scratch = _fresh_store(spark, "star-restart")
    raw = _raw(spark, raw_dir)
    try:
        warehouse.load_star(spark, store, raw, f"{scratch}/1", stop_after=stop_after)
    except warehouse.LoadInterrupted:
        pass
    result = warehouse.load_star(spark, store, raw, f"{scratch}/2")
    rows = [(s.name, result.stored[s.name]) for s in warehouse.STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_stored bigint")


def star_upsert_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the base delivery, then let the update delivery replace rows by key."""
    store, _, _ = _load(spark, raw_dir, "star-upsert")
    return warehouse.upsert_star(spark, store, warehouse.upsert_incoming(store, read_updates(spark, raw_dir)))


def star_content_rule_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load both deliveries by the content rule and report what became of the offered rows of each."""
    store, scratch = _fresh_store(spark, "star-content")
    first = content_rule.load_by_content(spark, store, _raw(spark, raw_dir), f"{scratch}/1").withColumn("run", F.lit(1))
    second = content_rule.load_by_content(spark, store, read_updates(spark, raw_dir), f"{scratch}/2").withColumn("run", F.lit(2))
    both = first.unionByName(second)
    return both.select("run", *[c for c in both.columns if c != "run"])


def revenue_reports_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store four revenue reports, upsert the second delivery, and list the groups whose revenue changed."""
    store, _, _ = _load(spark, raw_dir, "star-reports")
    report_refresh.save_reports(store)
    incoming = warehouse.upsert_incoming(store, read_updates(spark, raw_dir))
    warehouse.upsert_star(spark, store, incoming)
    return report_refresh.refresh_reports(store, incoming)


def user_dimension_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of each user's profile over both deliveries, with its time span."""
    use_utc(spark)
    store, _ = _fresh_store(spark, "user-history")
    for delivery in ("raw_users", "user_updates"):
        history.load_user_versions(store, read_collection(spark, raw_dir, delivery))
    return history.user_history(store)


def user_data_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All purchases of the users named in the second delivery, from the loaded warehouse."""
    store, _, _ = _load(spark, raw_dir, "user-export")
    return exports.purchases_of_users(store, read_updates(spark, raw_dir).users.select(F.col("id").alias("user_id")))


def masked_warehouse_copy(spark: SparkSession, raw_dir: str, key: bytes | None = None) -> DataFrame:
    """Copy the loaded warehouse with tokens for passwords, tax ids and card numbers; returns the copied users.

    ``key`` makes tokens equal between runs. Without one a random key is used and forgotten.
    """
    store, _, _ = _load(spark, raw_dir, "masked")
    copy, _ = _fresh_store(spark, "masked-copy")
    exports.copy_masked(store, copy, key or secrets.token_bytes(32))
    return copy.read("dim_users")


def delivery_withdrawal(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the base delivery, new carts and new users one after the other, then withdraw the carts."""
    store, _, _ = _load(spark, raw_dir, "star-withdrawal")
    deliveries.log_deliveries(store)
    new = read_updates(spark, raw_dir)
    carts = deliveries.load_delivery(store, RawCollections(new.users.limit(0), new.products, new.carts))
    deliveries.load_delivery(store, RawCollections(new.users, new.products, new.carts.limit(0)))
    return deliveries.withdraw_delivery(store, carts)


def user_erasure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Erase the users named in the second delivery, load the base delivery again, and return all users."""
    raw = _raw(spark, raw_dir)
    store, _ = _fresh_store(spark, "user-erasure")
    with scratch_folder(spark, "user-erasure-work") as scratch:
        warehouse.load_star(spark, store, raw, f"{scratch}/1")
        erasure.erase_users(store, read_updates(spark, raw_dir).users.select(F.col("id").alias("user_id")))
        warehouse.load_star(spark, store, raw, f"{scratch}/2")
    return store.read("dim_users")


def sql_report_file(spark: SparkSession, raw_dir: str, path: str | None = None) -> DataFrame:
    """Run a file of SQL reports over the loaded warehouse; returns each result's labels and revenues.

    Without ``path`` the standard reports run. Every report of the file needs a label and a
    revenue as its first two columns.
    """
    store, _, _ = _load(spark, raw_dir, "sql-reports")
    with open(path or sql_reports.STANDARD_REPORTS, encoding="utf-8") as file:
        return sql_reports.labelled_revenue(store, sql_reports.run_reports(store, file.read()))


def product_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units that each product sold in the last 28 days, beside their forecast; stores that for the next 28."""
    store, _, _ = _load(spark, raw_dir, "demand")
    return demand.forecast_demand(store)


# ---------------------------------------------------------------- dates and content rules


def parse_transaction_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every cart document's sale-time text parsed to a UTC timestamp and a day key."""
    carts = _raw(spark, raw_dir).carts
    ts = parse_transaction_ts("transaction_date")
    return carts.select(
        "_id", "id", F.col("transaction_date").alias("raw"), ts.alias("transaction_ts")
    ).withColumn("date_id", date_key("transaction_ts"))


def star_fact_items_content_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item fact under the loader's content deduplication rule.

    Carts are neither shuffled nor sorted, only the ids of repeated ones and the items are.
    """
    carts = _raw(spark, raw_dir).carts
    first = first_copy_in_place(carts, carts, f"{run_folder(spark, 'content-dedup')}/repeated_carts")
    return star.items_content_dedup(star.stored_item_rows(first))


# ---------------------------------------------------------------- baskets and models


def product_pair_cooccurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product pairs bought together in at least two sales, with lift."""
    return baskets.product_pair_cooccurrence(_star(spark, raw_dir))


def basket_association_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Association rules between products of one sale (FP-growth)."""
    return baskets.basket_association_rules(_star(spark, raw_dir))


def category_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out products with their true and predicted category."""
    return learning.category_classifier(star.star_dim_products(_raw(spark, raw_dir).products))


def review_rating_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out reviews with their true and predicted rating."""
    return learning.review_rating_model(star.star_dim_products(_raw(spark, raw_dir).products))


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top products per buyer from implicit ALS."""
    return learning.product_recommendations(_star(spark, raw_dir))


def repeat_purchase_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out buyers with the probability that they buy again within 90 days."""
    return learning.repeat_purchase_model(_star(spark, raw_dir))


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buyer segments from recency, frequency and spend."""
    return learning.customer_segments(_star(spark, raw_dir))


def daily_revenue_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue forecast for the weeks after the last sale day."""
    return learning.daily_revenue_forecast(_star(spark, raw_dir))


def user_identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Users linked by a shared e-mail, phone or card number."""
    return learning.user_identity_clusters(star.star_dim_users(_raw(spark, raw_dir).users))


# ---------------------------------------------------------------- streams


def _stream_paths(raw_dir: str, *names: str) -> list[str]:
    # A glob of all deliveries makes them one source, whether each is a file or a folder of files.
    return [f"{raw_dir.rstrip('/')}/{{{','.join(names)}}}.parquet"]


def stream_cart_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales fact kept current from a stream of both cart deliveries."""
    use_utc(spark)
    root = run_folder(spark, "stream-carts")
    streams.run_cart_facts(spark, _stream_paths(raw_dir, "raw_carts", "cart_updates"), root)
    return streams.cart_facts(spark, root)


def stream_revenue_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily sales and revenue maintained over the cart stream, late documents included."""
    use_utc(spark)
    root = run_folder(spark, "stream-daily")
    streams.run_cart_facts(spark, _stream_paths(raw_dir, "raw_carts", "cart_updates"), root)
    return streams.daily_revenue(spark, root)


def stream_revenue_daily_restart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue from a cart stream that stops after its first file and is started again."""
    use_utc(spark)
    root, paths = run_folder(spark, "stream-restart"), _stream_paths(raw_dir, "raw_carts", "cart_updates")
    try:
        streams.run_cart_facts(spark, paths, root, max_files=1, stop_before=1)
    except streams.StreamStopped:
        streams.run_cart_facts(spark, paths, root)
    return streams.daily_revenue(spark, root)


def stream_warehouse_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item fact of a star warehouse fed by three document streams, in any order of arrival.

    The streams take in what is there; then all five tables are published together.
    """
    use_utc(spark)
    root = run_folder(spark, "stream-warehouse")
    paths = {
        "users": _stream_paths(raw_dir, "raw_users", "user_updates"),
        "products": _stream_paths(raw_dir, "raw_products"),
        "carts": _stream_paths(raw_dir, "raw_carts", "cart_updates"),
    }
    streams.run_warehouse(spark, paths, f"{root}/streams")
    store = TableStore(spark, f"{root}/warehouse")
    store.replace(streams.current_warehouse(spark, f"{root}/streams").tables(), STAR_SPECS)
    return store.read("fact_sales_items")


def stream_invalid_dates_monitor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Documents and unparseable sale times per hour of arrival."""
    use_utc(spark)
    root = run_folder(spark, "stream-dates")
    streams.run_invalid_dates_monitor(spark, _stream_paths(raw_dir, "raw_carts", "cart_updates"), root)
    return streams.invalid_dates_by_hour(spark, root)


def stream_late_carts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cart documents inserted more than a day after their sale time."""
    use_utc(spark)
    root = run_folder(spark, "stream-late")
    streams.run_late_carts(spark, _stream_paths(raw_dir, "raw_carts", "cart_updates"), root)
    return streams.late_carts(spark, root)


def stream_user_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest typed profile per user id over the stream of both user deliveries."""
    use_utc(spark)
    root = run_folder(spark, "stream-users")
    streams.run_user_latest(spark, _stream_paths(raw_dir, "raw_users", "user_updates"), root)
    return streams.user_latest(spark, root)


# ---------------------------------------------------------------- relational publish


def staged_warehouse_publish(spark: SparkSession, raw_dir: str, url: str | None = None) -> DataFrame:
    """Publish the offered star tables to a relational database through staging tables.

    ``url`` is any JDBC URL whose driver is on the classpath. Without one, an
    embedded Derby database is created in the run folder; it is only visible
    to this process, which suits local runs and tests.
    """
    from martforge.sources.jdbc import JdbcPublisher

    if url is None:
        folder = run_folder(spark, "publish")
        local = folder[len("file:"):] if folder.startswith("file:") else folder
        url = f"jdbc:derby:{local}/warehouse_db;create=true"
    publisher = JdbcPublisher(spark, url)
    built = _star(spark, raw_dir)
    rows = []
    for spec in warehouse.STAR_TABLES:
        df = star.conform(built.tables()[spec.name], spec)
        added = publisher.publish(df, spec)
        rows.append((spec.name, added, publisher.count(spec.name)))
    return spark.createDataFrame(rows, "table_name string, rows_published bigint, rows_in_target bigint")
