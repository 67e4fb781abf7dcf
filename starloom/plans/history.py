"""How entities change and whether customers come back.

Sales are reduced to one row per entity and day, or per customer and month,
before any window runs over them. Such a window then holds at most as many
rows as there are days or months, however often an entity is sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import add_money, money_sum, month_start, round_money, to_double
from starloom.plans.star import keyed_lines, sales
from starloom.schema import CUSTOMER, LINEAGE_FIELDS, PRODUCT, SELLER


def dimension_history(sale_records: DataFrame) -> DataFrame:
    """Which version of its attributes a customer, seller or product had, from when to when.

    An entity is a source id; its version on a day is the business key of the
    day's last record in file order. Days without sales continue the version
    before them, and a version that returns gets a new period. valid_to is
    NULL for the latest period. Records without id or date are left out.
    """
    versions = F.explode(
        F.array(*[F.struct(F.lit(d.entity).alias("entity"), F.col(d.source_id).alias("source_id"), F.col(d.business_key).alias("bk")) for d in (CUSTOMER, SELLER, PRODUCT)])
    )
    lines = keyed_lines(sale_records).where(F.col("sale_date").isNotNull())
    seen = lines.select(*LINEAGE_FIELDS, "sale_date", versions.alias("v")).select(*LINEAGE_FIELDS, "sale_date", "v.*")
    daily = (
        seen.where(F.col("source_id").isNotNull())
        .groupBy("entity", "source_id", "sale_date")
        .agg(F.max_by("bk", F.struct(*LINEAGE_FIELDS)).alias("bk"))
    )
    in_time = Window.partitionBy("entity", "source_id").orderBy("sale_date")
    changes = daily.withColumn("before", F.lag("bk").over(in_time)).where(~F.col("bk").eqNullSafe(F.col("before")))
    return changes.select(
        "entity",
        "source_id",
        "bk",
        F.col("sale_date").alias("valid_from"),
        F.date_sub(F.lead("sale_date").over(in_time), 1).alias("valid_to"),
    )


def customer_retention(sale_records: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many customers bought, and for how much.

    A customer is one source id. Records without id or date are left out; refunds
    and sales without an amount count as purchases.
    """
    bought = sales(sale_records, ["sale_customer_id", "sale_date", "sale_total_price"]).where(
        F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    monthly = bought.groupBy("sale_customer_id", month_start("sale_date").alias("month")).agg(money_sum("sale_total_price").alias("spent"))
    first = F.min("month").over(Window.partitionBy("sale_customer_id"))
    months = lambda day: F.year(day) * 12 + F.month(day)
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", (months("month") - months("cohort_month")).alias("months_after"))
        .agg(F.count(F.lit(1)).alias("customers"), add_money("spent").alias("spent"))
    )
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_after",
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        to_double(round_money("spent")).alias("revenue"),
    )
