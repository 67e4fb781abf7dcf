"""What a delivery holds, field by field, before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import lenient_double, lenient_int, strict_mdy_date
from starloom.plans.star import clean_records
from starloom.schema import DATE_FIELDS, DOUBLE_FIELDS, INTEGER_FIELDS, SOURCE_FIELDS
from starloom.session import materialize
from starloom.sources.landing import landed_records


def field_profile(sale_records: DataFrame) -> DataFrame:
    """One row per source field: how full, varied and well-formed it is.

    Records are turned into (field, value) pairs and counted before the
    shuffle, so a frequent value costs one row per partition. All other figures
    follow from these counts, which keeps distinct values exact.
    """
    records = materialize(clean_records(landed_records(sale_records)), "clean-records")
    filled_fields = F.explode(F.filter(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in SOURCE_FIELDS]), lambda x: x["value"].isNotNull()))
    values = records.select(filled_fields.alias("f")).groupBy("f.field", "f.value").agg(F.count(F.lit(1)).alias("records"))
    typed = (
        F.when(F.col("field").isin(INTEGER_FIELDS), lenient_int("value").isNotNull())
        .when(F.col("field").isin(DOUBLE_FIELDS), lenient_double("value").isNotNull())
        .when(F.col("field").isin(DATE_FIELDS), strict_mdy_date("value").isNotNull())
        .otherwise(True)
    )
    profile = values.groupBy("field").agg(
        F.sum("records").alias("filled"),
        F.sum(F.when(typed, 0).otherwise(F.col("records"))).alias("untypable"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct((-F.col("records")).alias("rarity"), "value")).alias("top"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    per_file = records.groupBy("source_file").agg(*[F.count(f).alias(f) for f in SOURCE_FIELDS])
    empty = per_file.agg(*[F.count_if(F.col(f) == 0).alias(f) for f in SOURCE_FIELDS])
    fields = empty.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("empty_files")) for f in SOURCE_FIELDS])).alias("f")).select("f.*")
    zero = F.lit(0).cast("long")
    return fields.join(profile, "field", "left").select(
        "field",
        F.coalesce("filled", zero).alias("filled"),
        "empty_files",
        F.coalesce("untypable", zero).alias("untypable"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.rarity"), zero).alias("top_count"),
        "min_length",
        "max_length",
    )
