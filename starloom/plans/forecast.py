"""How many units of each product will sell in the next months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import month_start
from starloom.plans.star import sales
from starloom.session import materialize

# Weight of a month's sales, relative to those of the month after it.
MEMORY = 0.75
# A calendar month counts as ordinary until this many years have shown otherwise.
ORDINARY_YEARS = 0.5
# The last month with at least this part of an average month's sales ends the history; later ones hold stray dates.
BUSY = 0.1
# Standard deviations above the expectation that cover nine months in ten.
NINE_IN_TEN = 1.2816


def demand_forecast(sale_records: DataFrame, months: int = 3, last_month: dt.date | None = None) -> DataFrame:
    """Expected units of every product in each of the `months` after `last_month`, and the stock that suffices in nine months of ten.

    A product's level is the average of its monthly units since its first
    sale, in which recent months weigh more and months without a sale count as
    zero. All products share the seasons: how far a calendar month usually
    lies above or below its year. Sales without a product id, a date or units
    are left out, as are those after `last_month`; by default, that is the last
    busy month. Returned units are never negative, though refunds may be.
    """
    sold = sales(sale_records, ["sale_product_id", "sale_date", "sale_quantity"]).dropna()
    by_month = sold.groupBy(F.col("sale_product_id").alias("product_id"), month_start("sale_date").alias("month"))
    history = materialize(by_month.agg(F.sum(F.col("sale_quantity").cast("long")).alias("units")), "monthly-units")
    totals = history.groupBy("month").agg(F.sum("units").alias("units"))
    if last_month is None:
        busy = totals.where(F.col("units") >= F.lit(BUSY) * totals.agg(F.avg("units")).scalar())
        last = busy.agg(F.max("month")).first()[0]
    else:
        last = last_month.replace(day=1)
    end = F.lit(last).cast("date")
    history, totals = history.where(F.col("month") <= end), totals.where(F.col("month") <= end)

    # Twelve rows at most; a month is compared with the average month of its year.
    year = Window.partitionBy(F.year("month"))
    against_year = totals.select(F.month("month").alias("season"), F.try_divide("units", F.avg("units").over(year)).alias("ratio"))
    seasons = against_year.where(F.col("ratio") > 0).groupBy("season")
    seasons = seasons.agg(((F.sum("ratio") + ORDINARY_YEARS) / (F.count("ratio") + ORDINARY_YEARS)).alias("factor"))

    def in_season(table: DataFrame) -> DataFrame:
        return table.join(F.broadcast(seasons), F.month("month") == F.col("season"), "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))

    age = F.months_between(end, "month")
    weight, usual = F.pow(F.lit(MEMORY), age), F.col("units") / F.col("factor")
    levels = in_season(history).groupBy("product_id").agg(
        F.sum(weight * usual).alias("sum"), F.sum(weight * usual * usual).alias("squares"), (F.max(age) + 1).cast("int").alias("history_months")
    )
    # The weights of all months since the first sale, those without a sale included.
    weights = (F.lit(1.0) - F.pow(F.lit(MEMORY), F.col("history_months"))) / F.lit(1.0 - MEMORY)
    level = F.greatest(F.col("sum") / weights, F.lit(0.0))
    levels = levels.select("product_id", "history_months", level.alias("level"), (F.col("squares") / weights).alias("square"))
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(months)), lambda i: F.add_months(end, i)))
    expected = F.col("level") * F.col("factor")
    # Sales vary at least as much as independent purchases do, and the level itself is uncertain.
    variance = F.greatest(F.col("square") - F.col("level") * F.col("level"), F.col("level"))
    spread = F.sqrt(variance * F.lit(1 + (1 - MEMORY) / (1 + MEMORY))) * F.col("factor")
    return in_season(levels.withColumn("month", ahead)).select(
        "product_id",
        F.col("month").alias("month_start"),
        F.round(expected, 2).alias("expected_units"),
        F.ceil(expected + F.lit(NINE_IN_TEN) * spread).cast("long").alias("sufficient_stock"),
        "history_months",
    )
