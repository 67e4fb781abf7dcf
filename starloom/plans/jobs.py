"""The two batch jobs and the publishing steps around them.

* `star_build`: landed records -> raw_landing, five entity dimensions,
  dim_date and fact_sales. They become current together.
* `marts_build`: the stored star -> six marts, each cast to its declared
  schema, stored sorted by its sort key. They become current together too, so
  a stopped build leaves the earlier ones as they were.

Each stage reads back what the previous stage stored instead of keeping a
long lineage: the raw table is typed from its stored copy, and the fact is
keyed against the stored dimensions. A lost executor then recomputes from
stored files, not from the landing folder. Copies made on the way are removed
once the tables are stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import marts
from starloom.plans.star import (
    build_dimension,
    date_dimension,
    fact_sales,
    narrow_sales,
    raw_landing,
    typed_records,
    with_business_keys,
)
from starloom.session import removing_copies
from starloom.schema import DIMENSIONS, MART_SORT_KEYS, MART_TABLES, STAR_TABLES
from starloom.sources.csv import NoCsvFilesError, read_landing_csv
from starloom.sources.landing import csv_files
from starloom.sources.store import commit_set, new_set_version, publish, read_set


def require_csv_files(landing_files: DataFrame) -> None:
    """Fail before anything is written when no landing file is a CSV file."""
    if not csv_files(landing_files).limit(1).take(1):
        raise NoCsvFilesError("no CSV file (*.csv, any letter case) found under the landing root")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows: one lazily computed count per table, as one frame."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_build(
    sale_records: DataFrame, landing_files: DataFrame, warehouse: str, loaded_at: Column | None = None
) -> dict[str, DataFrame]:
    """Land the raw table and publish the star; returns every stored table read back."""
    require_csv_files(landing_files)
    return _build_star(sale_records, warehouse, loaded_at)


def csv_star_build(
    spark: SparkSession, folder: str, warehouse: str, loaded_at: Column | None = None
) -> dict[str, DataFrame]:
    """`star_build` from the CSV files of a folder, at any depth."""
    version = new_set_version()
    # Copies made while reading go before the star is built, as they can be as large as the files.
    with removing_copies(spark):
        raw = publish(raw_landing(read_landing_csv(spark, folder)), warehouse, "raw_landing", version=version)
    return _star_of(raw, warehouse, version, loaded_at)


def _build_star(sale_records: DataFrame, warehouse: str, loaded_at: Column | None) -> dict[str, DataFrame]:
    version = new_set_version()
    with removing_copies(sale_records.sparkSession):
        raw = publish(raw_landing(sale_records), warehouse, "raw_landing", version=version)
    return _star_of(raw, warehouse, version, loaded_at)


def _star_of(raw: DataFrame, warehouse: str, version: str, loaded_at: Column | None) -> dict[str, DataFrame]:
    """Publish the star of a stored raw table under the same version."""
    spark = raw.sparkSession
    stored: dict[str, DataFrame] = {"raw_landing": raw}
    with removing_copies(spark):
        # Each dimension reads its own columns of the raw table; dates and the fact share a narrow copy without them.
        keyed = with_business_keys(typed_records(raw))
        narrow = narrow_sales(keyed)
        # The six dimensions are independent Spark jobs over the same stored
        # records; submitting them together lets the scheduler overlap them.
        builds = {d.table: (lambda d=d: build_dimension(keyed, d)) for d in DIMENSIONS}
        builds["dim_date"] = lambda: date_dimension(narrow)
        stored.update(_publish_concurrently(builds, warehouse, version=version))
        dims = {d.entity: stored[d.table] for d in DIMENSIONS}
        stored["fact_sales"] = publish(fact_sales(narrow, dims, loaded_at), warehouse, "fact_sales", version=version)
    commit_set(spark, warehouse, list(stored), version)
    return stored


def _publish_concurrently(
    builds: dict, warehouse: str, sort_keys: dict | None = None, version: str | None = None
) -> dict[str, DataFrame]:
    """Build and publish several tables from parallel driver threads; returns them read back."""

    def run(name: str) -> DataFrame:
        order = None
        if sort_keys and name in sort_keys:
            order = [F.col(c).asc_nulls_first() for c in sort_keys[name]]
        return publish(builds[name](), warehouse, name, sort_by=order, version=version)

    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = {name: pool.submit(copy_context().run, run, name) for name in builds}
        return {name: futures[name].result() for name in builds}


def read_star(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The tables of the last star that was published whole."""
    return read_set(spark, warehouse, STAR_TABLES)


class _LazyMarts(dict):
    """Mart frames built on first access, so that ranking runs inside the publishing thread."""

    def __init__(self, builders):
        super().__init__()
        self._builders = builders

    def __missing__(self, name):
        value = self[name] = self._builders[name]()
        return value

    def keys(self):
        return self._builders.keys()


def build_marts(star: dict[str, DataFrame], sums: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The six marts over star tables; each is built (and ranked) when first used.

    With `sums`, stored sums of sales by the keys of each mart stand in for the fact.
    """
    sales = lambda by: sums[f"sums_by_{by}"] if sums else star["fact_sales"]
    return _LazyMarts(
        {
            "report_product_sales": lambda: marts.report_product_sales(sales("product"), star["dim_product"]),
            "report_customer_sales": lambda: marts.report_customer_sales(sales("customer"), star["dim_customer"]),
            "report_time_sales": lambda: marts.report_time_sales(sales("month")),
            "report_store_sales": lambda: marts.report_store_sales(sales("store"), star["dim_store"]),
            "report_supplier_sales": lambda: marts.report_supplier_sales(sales("supplier"), star["dim_supplier"], star["dim_product"]),
            "report_product_quality": lambda: marts.report_product_quality(sales("product"), star["dim_product"]),
        }
    )


def publish_marts(spark: SparkSession, mart_frames: dict[str, DataFrame], warehouse: str) -> dict[str, DataFrame]:
    """Store each mart with its declared schema, sorted by its sort key; readers see either all of the new ones or none."""
    builds = {name: (lambda name=name: marts.conform_mart(mart_frames[name], name)) for name in MART_TABLES}
    version = new_set_version()
    with removing_copies(spark):
        stored = _publish_concurrently(builds, warehouse, MART_SORT_KEYS, version)
    commit_set(spark, warehouse, MART_TABLES, version)
    return stored


def marts_build(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Read the stored star, build and publish the six marts; returns them read back."""
    return publish_marts(spark, build_marts(read_star(spark, warehouse)), warehouse)


def fact_month_partitions(fact: DataFrame, folder: str) -> DataFrame:
    """Write the fact partitioned by sale month ('yyyy-MM', NULL for undated sales).

    A filter on sale_month then reads only that month's files. Returns
    month and rows per partition, counted from the written folder.
    """
    month = F.when(
        F.col("date_key").isNotNull(),
        F.format_string("%04d-%02d", (F.col("date_key") / F.lit(10000)).cast("int"), ((F.col("date_key") / F.lit(100)).cast("int") % F.lit(100))),
    )
    with_month = fact.withColumn("sale_month", month)
    # Adaptive execution splits busy months over several writers, by their measured size.
    with_month.hint("rebalance", "sale_month").write.mode("errorifexists").partitionBy("sale_month").parquet(folder)
    stored = fact.sparkSession.read.schema(with_month.schema).parquet(folder)
    return stored.groupBy(F.col("sale_month").cast("string").alias("month")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
