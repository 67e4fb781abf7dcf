"""Runnable queries of the warehouse, each a function of (spark, root).

`root` is a folder holding the landed tables as Parquet
(`<root>/sale_records.parquet`, `<root>/landing_files.parquet`,
`<root>/load_runs.parquet`). Each function reads what it needs and returns
a DataFrame; nothing is collected to the driver. Functions that write
(jobs, publishing, round trips) take an output folder, or create a fresh
one inside the session's checkpoint folder when none is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import checks, companions, cube, expiry, forecast, history, jobs, marts, people, profile, star, views
from starloom.schema import (
    CUSTOMER,
    DATE_FIELDS,
    DOUBLE_FIELDS,
    INTEGER_FIELDS,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    Dimension,
)
from starloom.session import materialize
from starloom.sources import csv
from starloom.sources.landing import conform_to_headers, csv_files, csv_records, landed_records
from starloom.sources.store import publish, scratch_folder
from starloom.sources.tables import read_table


# Marts computed straight from landed records group by business keys.
SUPPLIER_BY = ("supplier_bk", "product_bk")
AMOUNT, UNITS = "sale_total_price", "sale_quantity"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_records")


def _star(spark: SparkSession, root: str) -> star.Star:
    """The star of the landed records; its typed, keyed records and dimensions are written once when first used."""
    return star.Star(_records(spark, root))


def _dimension(spark: SparkSession, root: str, dim: Dimension) -> DataFrame:
    return star.build_dimension(star.keyed_lines(_records(spark, root)), dim)


def _inputs(spark: SparkSession, root: str, measures: list[str], *dims: Dimension) -> list[DataFrame]:
    """What a mart reads: measures of every sale by business key, and the dimensions of those keys."""
    sales = star.sales(_records(spark, root), [*[d.business_key for d in dims], *measures])
    return [sales, *[_dimension(spark, root, d) for d in dims]]


def _top_inputs(spark: SparkSession, root: str, measures: list[str], *dims: Dimension) -> list[DataFrame]:
    """As `_inputs`, with dimensions that are not numbered."""
    lines = star.keyed_lines(_records(spark, root))
    return [star.sales(_records(spark, root), [*[d.business_key for d in dims], *measures]), *[star.entities(lines, d) for d in dims]]


# ------------------------------------------------------------ record level


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each CSV line once on the fixed 50-field layout, bound to its file's header."""
    return conform_to_headers(landed_records(_records(spark, root)), read_table(spark, root, "landing_files"))


def clean_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each CSV line once, every field trimmed (spaces only) and empty text as NULL."""
    return star.clean_records(landed_records(_records(spark, root)))


def lenient_numeric_cast(spark: SparkSession, root: str) -> DataFrame:
    """The 8 integer and 4 double fields typed leniently, per line."""
    return star.typed_records(star.clean_records(landed_records(_records(spark, root), INTEGER_FIELDS + DOUBLE_FIELDS)))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """The three M/d/yyyy date fields parsed strictly, per line."""
    return star.typed_records(star.clean_records(landed_records(_records(spark, root), DATE_FIELDS)))


def ingest_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV line once with raw_sale_key 1..N in (source_file, source_line) order."""
    return star.ingest_sequence(_records(spark, root))


def raw_landing(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the raw table, each CSV line once, cleaned, numbered, still text; returns it as stored."""
    target = warehouse or scratch_folder(spark, "warehouse")
    return publish(star.raw_landing(_records(spark, root)), target, "raw_landing")


def typed_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw table with its numeric and date fields typed."""
    return star.typed_records(star.raw_landing(_records(spark, root)))


def business_key(spark: SparkSession, root: str) -> DataFrame:
    """raw_sale_key and the five entity business keys of every record."""
    return star.business_keys(star.with_business_keys(typed_records(spark, root)))


# ------------------------------------------------------------------- star


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: one row per distinct typed customer tuple."""
    return _dimension(spark, root, CUSTOMER)


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension: one row per distinct typed seller tuple."""
    return _dimension(spark, root, SELLER)


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: one row per distinct typed product tuple."""
    return _dimension(spark, root, PRODUCT)


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension: one row per distinct typed store tuple."""
    return _dimension(spark, root, STORE)


def dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Supplier dimension: one row per distinct typed supplier tuple."""
    return _dimension(spark, root, SUPPLIER)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: one row per distinct sale date."""
    return star.date_dimension(star.keyed_lines(_records(spark, root)))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: one row per raw record with dimension keys and measures."""
    return _star(spark, root).fact


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row widened with its date, customer, product, store and supplier."""
    return _star(spark, root).sales()


# ------------------------------------------------------------------- marts


def report_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Product sales mart with sales rank and category subtotal."""
    return marts.report_product_sales(*_inputs(spark, root, [UNITS, AMOUNT], PRODUCT), by="product_bk")


def report_customer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Customer sales mart with spending rank and country subtotals."""
    return marts.report_customer_sales(*_inputs(spark, root, [AMOUNT], CUSTOMER), by="customer_bk")


def report_time_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales mart with whole-year, previous-month and previous-year revenue."""
    return marts.report_time_sales(star.sales(_records(spark, root), ["date_key", AMOUNT]))


def report_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store sales mart with revenue rank and city and country subtotals."""
    return marts.report_store_sales(*_inputs(spark, root, [AMOUNT], STORE), by="store_bk")


def report_supplier_sales(spark: SparkSession, root: str) -> DataFrame:
    """Supplier sales mart with revenue rank and country subtotal."""
    return marts.report_supplier_sales(*_inputs(spark, root, [UNITS, AMOUNT], SUPPLIER, PRODUCT), by=SUPPLIER_BY)


def report_product_quality(spark: SparkSession, root: str) -> DataFrame:
    """Product quality mart with best and worst rating ranks and the correlation."""
    return marts.report_product_quality(*_inputs(spark, root, [UNITS], PRODUCT), by="product_bk")


def rating_sales_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of product rating and units sold across products."""
    return marts.rating_sales_correlation(*_inputs(spark, root, [UNITS], PRODUCT), by="product_bk")


# ------------------------------------------------------------ top-k reads


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products, without ranking the whole mart."""
    return marts.top_products(*_top_inputs(spark, root, [UNITS, AMOUNT], PRODUCT), 10, by="product_bk")


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers who spent most, without ranking the whole mart."""
    return marts.top_customers(*_top_inputs(spark, root, [AMOUNT], CUSTOMER), 10, by="customer_bk")


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    """The five stores with most revenue, without ranking the whole mart."""
    return marts.top_stores(*_top_inputs(spark, root, [AMOUNT], STORE), 5, by="store_bk")


def top_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """The five suppliers with most revenue, without ranking the whole mart."""
    return marts.top_suppliers(*_top_inputs(spark, root, [UNITS, AMOUNT], SUPPLIER, PRODUCT), 5, by=SUPPLIER_BY)


def preview_time(spark: SparkSession, root: str) -> DataFrame:
    """The first ten months of the monthly mart."""
    return views.preview_time(report_time_sales(spark, root), 10)


def preview_quality(spark: SparkSession, root: str) -> DataFrame:
    """The first ten rows of the quality mart by its sort key."""
    return views.preview_quality(report_product_quality(spark, root), 10)


# ------------------------------------------------------------------ views


def _product_mart_unranked(spark: SparkSession, root: str) -> DataFrame:
    return marts.report_product_sales(*_inputs(spark, root, [UNITS, AMOUNT], PRODUCT), ranked=False, by="product_bk")


def _customer_mart_unranked(spark: SparkSession, root: str) -> DataFrame:
    return marts.report_customer_sales(*_inputs(spark, root, [AMOUNT], CUSTOMER), ranked=False, by="customer_bk")


def _store_mart_unranked(spark: SparkSession, root: str) -> DataFrame:
    return marts.report_store_sales(*_inputs(spark, root, [AMOUNT], STORE), ranked=False, by="store_bk")


def _supplier_mart_unranked(spark: SparkSession, root: str) -> DataFrame:
    return marts.report_supplier_sales(*_inputs(spark, root, [UNITS, AMOUNT], SUPPLIER, PRODUCT), ranked=False, by=SUPPLIER_BY)


def vw_product_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_product_category_revenue(_product_mart_unranked(spark, root))


def vw_product_rating_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_product_rating_reviews(_product_mart_unranked(spark, root))


def vw_customer_country_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_customer_country_distribution(_customer_mart_unranked(spark, root))


def vw_customer_avg_check(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_customer_avg_check(_customer_mart_unranked(spark, root))


def vw_time_monthly_yearly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_time_monthly_yearly_trends(report_time_sales(spark, root))


def vw_time_revenue_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_time_revenue_comparison(report_time_sales(spark, root))


def vw_time_avg_order_size(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_time_avg_order_size(report_time_sales(spark, root))


def vw_store_city_country_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_store_city_country_distribution(_store_mart_unranked(spark, root))


def vw_store_avg_check(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_store_avg_check(_store_mart_unranked(spark, root))


def vw_supplier_avg_product_price(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_supplier_avg_product_price(_supplier_mart_unranked(spark, root))


def vw_supplier_country_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_supplier_country_distribution(_supplier_mart_unranked(spark, root))


def vw_quality_highest_rated_products(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_quality_highest_rated_products(report_product_quality(spark, root), 10)


def vw_quality_lowest_rated_products(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_quality_lowest_rated_products(report_product_quality(spark, root), 10)


def vw_quality_most_reviewed_products(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view over its mart; see starloom.plans.views."""
    return views.vw_quality_most_reviewed_products(report_product_quality(spark, root), 10)


# ------------------------------------------------------------------ checks


def _raw_with_lineage(spark: SparkSession, root: str) -> DataFrame:
    return star.raw_landing(_records(spark, root), with_lineage=True)


def record_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine list: records with numeric or date text that cannot be typed; stored, then read back."""
    folder = out or scratch_folder(spark, "quarantine")
    return publish(checks.record_validation(_raw_with_lineage(spark, root)), folder, "quarantine")


def entity_versions(spark: SparkSession, root: str) -> DataFrame:
    """Source ids whose entity attributes changed between records."""
    return checks.entity_versions(_records(spark, root))


def duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales recorded on more than one line. The raw table is read twice, so it is checkpointed once."""
    return checks.duplicate_sales(materialize(_raw_with_lineage(spark, root), "raw-records"))


def hash_collision_check(spark: SparkSession, root: str) -> DataFrame:
    """Tuples per business key; repeated reads of a line add no tuple, so lines are not de-duplicated."""
    return checks.hash_collision_check(star.keyed_lines(_records(spark, root)))


def late_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per landing month, how many sales arrived long after they happened."""
    lines = star.typed_records(star.clean_records(landed_records(_records(spark, root), ["sale_date"])))
    return checks.late_sales(lines, read_table(spark, root, "landing_files"))


def approx_country_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per customer country."""
    return checks.approx_country_customers(star.sales(_records(spark, root), ["customer_bk", "customer_country"]))


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per sale month."""
    return checks.approx_monthly_customers(star.sales(_records(spark, root), ["customer_bk", "sale_date"]))


# -------------------------------------------------------------------- jobs


def star_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Whole first job into `warehouse` (a fresh folder by default); rows per written table."""
    target = warehouse or scratch_folder(spark, "warehouse")
    stored = jobs.star_build(_records(spark, root), read_table(spark, root, "landing_files"), target)
    return jobs.row_counts(stored)


def marts_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Whole second job. Without a warehouse holding a star, the first job runs first into a fresh one."""
    target = warehouse
    if target is None:
        target = scratch_folder(spark, "warehouse")
        jobs.star_build(_records(spark, root), read_table(spark, root, "landing_files"), target)
    return jobs.row_counts(jobs.marts_build(spark, target))


def row_count_audit(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rows of the raw table, the seven star tables and the six marts, stored as a table."""
    target = warehouse or scratch_folder(spark, "warehouse")
    stored = jobs.star_build(_records(spark, root), read_table(spark, root, "landing_files"), target)
    stored.update(jobs.marts_build(spark, target))
    return publish(jobs.row_counts(stored), target, "row_count_audit")


def mart_publish(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the six marts with declared schemas and sort keys; rows per mart."""
    target = warehouse or scratch_folder(spark, "warehouse")
    tables = _star(spark, root).tables()
    tables["fact_sales"] = materialize(tables["fact_sales"], "fact")  # six marts read it
    return jobs.row_counts(jobs.publish_marts(spark, jobs.build_marts(tables), target))


def fact_partitioned_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fact written partitioned by sale month; rows per month partition."""
    folder = out or scratch_folder(spark, "fact-by-month")
    return jobs.fact_month_partitions(_star(spark, root).fact, folder)


# ----------------------------------------------------------------- sources


def csv_recursive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV file of the landing folder (any depth, any extension case) and its record count.

    Raises NoCsvFilesError when no landing file is a CSV file.
    """
    files = read_table(spark, root, "landing_files")
    jobs.require_csv_files(files)
    return csv.file_record_counts(csv_files(files), _records(spark, root))


def header_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Header check of every CSV file; files not accepted are stored as a table."""
    report = csv.header_problems(read_table(spark, root, "landing_files"))
    folder = out or scratch_folder(spark, "header-check")
    publish(report.where(~report["accepted"]), folder, "rejected_headers")
    return report


def resume_star_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Incremental load of files no successful earlier load took, into `folder` (fresh by default)."""
    from starloom.plans.incremental import resume_star_load as run

    target = folder or scratch_folder(spark, "incremental")
    return run(
        _records(spark, root),
        read_table(spark, root, "landing_files"),
        read_table(spark, root, "load_runs"),
        target,
    )


def incremental_warehouse_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily refresh: the files of earlier loads, then all newer ones, extend one star; marts follow from the whole star.

    Returns revenue and number of sales per mart row.
    """
    from starloom.plans import incremental

    target = folder or scratch_folder(spark, "incremental")
    records = _records(spark, root)
    files = csv_records(records).select(F.col("source_file").alias("file_path")).distinct()
    earlier = incremental.loaded_files(read_table(spark, root, "load_runs"))
    incremental.extend_star(records, files.join(earlier, "file_path", "left_semi"), target)
    stored = incremental.refresh_warehouse(records, files, target)
    return incremental.mart_revenues(stored, incremental.IncrementalStar(spark, target).tables())


# -------------------------------------------------------- history and cohorts


def dimension_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Which attributes a customer, seller or product had from when to when, stored as a table."""
    target = warehouse or scratch_folder(spark, "warehouse")
    return publish(history.dimension_history(_records(spark, root)), target, "dimension_history")


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-purchase month buy again later, and for how much."""
    return history.customer_retention(_records(spark, root))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the ten products whose buyers overlap most with its own."""
    return companions.bought_together(_records(spark, root))


def customer_master(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One master record per person, stored with the person of every sale."""
    target = warehouse or scratch_folder(spark, "warehouse")
    master, keys = people.customer_master(_records(spark, root))
    publish(keys, target, "person_keys")
    return publish(master, target, "customer_master")


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by quarter, store country, product category and customer country, with every subtotal."""
    return cube.sales_cube(_records(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected units and sufficient stock of every product in each of the next three months."""
    return forecast.demand_forecast(_records(spark, root))


def expire_customer_data(
    spark: SparkSession, root: str, warehouse: str | None = None, before: dt.date = dt.date(2021, 11, 1)
) -> DataFrame:
    """Erase customers without a sale since `before` from the tables of both jobs; every stored sale with its customer's key.

    Without a warehouse holding star and marts, both jobs run first into a fresh one.
    """
    target = warehouse
    if target is None:
        target = scratch_folder(spark, "warehouse")
        jobs.star_build(_records(spark, root), read_table(spark, root, "landing_files"), target)
        jobs.marts_build(spark, target)
    expiry.expire_customers(spark, target, before)
    stored = jobs.read_star(spark, target)
    customers = stored["dim_customer"].select("customer_key", "customer_bk")
    return stored["fact_sales"].join(customers, "customer_key", "left").select("raw_sale_key", "sale_customer_id", "customer_bk", "sale_total_price")


def field_profile(spark: SparkSession, root: str) -> DataFrame:
    """How full, varied and well-formed each of the 50 exported fields is."""
    return profile.field_profile(_records(spark, root))


# Analyst views named after their top-k reports.


def vw_product_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products (same rows as top_products)."""
    return top_products(spark, root)


def vw_customer_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers who spent most (same rows as top_customers)."""
    return top_customers(spark, root)


def vw_store_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five stores with most revenue (same rows as top_stores)."""
    return top_stores(spark, root)


def vw_supplier_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five suppliers with most revenue (same rows as top_suppliers)."""
    return top_suppliers(spark, root)


def vw_quality_rating_sales_correlation(spark: SparkSession, root: str) -> DataFrame:
    """The rating-to-units correlation of the quality mart, as one row."""
    return marts.rating_sales_correlation(*_inputs(spark, root, [UNITS], PRODUCT), by="product_bk")
