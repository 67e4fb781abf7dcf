"""Data-quality reports over the landed records and the star.

All of them are aggregations that Spark combines map-side before the
shuffle, so a hot group (one product in a tenth of all sales, or a line
copied many times) costs one partial row per partition, not one task.
Distinct counts are done as two explicit aggregation levels rather than
`countDistinct`, which would expand every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import month_start
from starloom.operators.key_sets import key_words, mark_keys
from starloom.plans.star import sales, typed
from starloom.schema import CUSTOMER, DATE_FIELDS, DIMENSIONS, DOUBLE_FIELDS, INTEGER_FIELDS, PRODUCT, SELLER, SOURCE_FIELDS

TYPED_FIELDS = sorted(INTEGER_FIELDS + DOUBLE_FIELDS + DATE_FIELDS)


def record_validation(raw: DataFrame) -> DataFrame:
    """Records with a typed field whose cleaned text is present but cannot be typed.

    `raw` is the raw table with lineage (raw_sale_key, source_file,
    source_line and the 50 cleaned fields). bad_fields lists the field names
    in ascending order.
    """
    flags = [F.when(F.col(f).isNotNull() & typed(f).isNull(), F.lit(f)) for f in TYPED_FIELDS]
    out = raw.select(
        "raw_sale_key", "source_file", "source_line", F.array_compact(F.array(*flags)).alias("bad_fields")
    )
    return out.where(F.size("bad_fields") > F.lit(0))


def entity_versions(sale_records: DataFrame) -> DataFrame:
    """Source ids that map to more than one dimension row (entity attributes changed).

    Counting distinct business keys is counting distinct surrogate keys: the
    two are in one-to-one correspondence.
    """
    parts = []
    for dim in (CUSTOMER, SELLER, PRODUCT):
        pairs = (
            sales(sale_records, [dim.source_id, dim.business_key])
            .where(F.col(dim.source_id).isNotNull())
            .groupBy(F.col(dim.source_id).alias("source_id"), F.col(dim.business_key).alias("_bk"))
            .agg(F.count(F.lit(1)).alias("_records"))
        )
        per_id = pairs.groupBy("source_id").agg(
            F.count(F.lit(1)).alias("versions"), F.sum("_records").alias("records")
        )
        parts.append(per_id.where(F.col("versions") > F.lit(1)).select(F.lit(dim.entity).alias("entity"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", F.col("source_id").cast("int"), F.col("versions").cast("long"), F.col("records").cast("long"))


def duplicate_sales(raw: DataFrame) -> DataFrame:
    """Groups of two or more records whose 50 cleaned fields are all equal (NULL equals NULL).

    Copies are rare, so candidates are found first by a 64-bit hash of the
    fields, which aggregates one long column instead of fifty strings. Only
    records whose hash occurs twice are grouped by the full field values,
    so the result is exact whatever the hash collisions. Their keys are sent to
    the records as bits: joined by hash, all records would be shuffled once the
    copies are too many to broadcast.
    """
    hashed = raw.select("raw_sale_key", F.xxhash64(*SOURCE_FIELDS).alias("_h"))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(1)).select("_h")
    words = key_words(hashed.join(repeated, on="_h", how="left_semi"), "raw_sale_key")
    candidates = mark_keys(raw, words, "raw_sale_key", "_candidate").where("_candidate")
    per_file = candidates.groupBy(*SOURCE_FIELDS, "source_file").agg(
        F.min("raw_sale_key").alias("_first"), F.count(F.lit(1)).alias("_copies")
    )
    groups = per_file.groupBy(*SOURCE_FIELDS).agg(
        F.min("_first").alias("first_sale_key"),
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("files"),
    )
    return groups.where(F.col("copies") > F.lit(1)).select(
        F.col("first_sale_key").cast("long"), F.col("copies").cast("long"), F.col("files").cast("long")
    )


def hash_collision_check(keyed: DataFrame) -> DataFrame:
    """Business keys shared by different attribute tuples, per entity; usually empty."""
    parts = []
    for dim in DIMENSIONS:
        tuples = keyed.select(F.col(dim.business_key).alias("bk"), *dim.attributes).distinct()
        per_key = tuples.groupBy("bk").agg(F.count(F.lit(1)).alias("tuples"))
        parts.append(per_key.where(F.col("tuples") > F.lit(1)).select(F.lit(dim.entity).alias("entity"), "bk", "tuples"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", "bk", F.col("tuples").cast("long"))


# Relative standard deviation asked of the HyperLogLog++ sketches; estimates
# then stay well inside a 5% relative error.
DISTINCT_RSD = 0.01


def approx_country_customers(keyed: DataFrame) -> DataFrame:
    """Estimated distinct buying customers and exact record count per customer country.

    HyperLogLog++ sketches merge across partitions, so no customer key is
    shuffled; the sketch size is fixed whatever the number of customers.
    """
    return keyed.groupBy("customer_country").agg(
        F.approx_count_distinct(F.col(CUSTOMER.business_key), DISTINCT_RSD).cast("long").alias("customers"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_monthly_customers(keyed: DataFrame) -> DataFrame:
    """Estimated distinct buying customers and exact record count per sale month."""
    return keyed.groupBy(month_start("sale_date").alias("month_start")).agg(
        F.approx_count_distinct(F.col(CUSTOMER.business_key), DISTINCT_RSD).cast("long").alias("customers"),
        F.count(F.lit(1)).alias("order_count"),
    )


# Sales dated this many days or more before their file landed count as late.
LATE_AFTER_DAYS = 90


def late_sales(lines: DataFrame, landing_files: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing month: records, undated, late and future-dated sales, and the largest delay.

    `lines` are distinct CSV lines with source_file and a typed sale_date.
    A sale is late when its date is more than `late_after_days` days before
    the day its file landed, and future-dated when it is after that day.
    The file table has one row per file; Spark broadcasts it when it is
    small and joins by sort-merge otherwise.
    """
    files = landing_files.select(
        F.col("file_path").alias("source_file"), F.to_date("modified_at").alias("_landed")
    )
    delay = F.datediff(F.col("_landed"), F.col("sale_date"))
    dated = lines.select("source_file", "sale_date").join(files, on="source_file", how="left")
    return dated.groupBy(F.trunc("_landed", "month").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("sale_date").isNull()).alias("undated_records"),
        F.count_if(delay > F.lit(late_after_days)).alias("late_records"),
        F.count_if(delay < F.lit(0)).alias("future_dated_records"),
        F.max(delay).alias("max_days_late"),
    )
