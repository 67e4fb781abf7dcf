"""Forecasts against demand worked out by hand, and against what was held out."""

import datetime as dt
import math

import numpy as np

from starloom.plans.forecast import MEMORY, ORDINARY_YEARS, demand_forecast

FIELDS = "source_file string, source_line long, id string, sale_product_id string, sale_date string, sale_quantity string"


def sale_records(spark, rows):
    """Records with only the fields that a forecast reads; all others are empty."""
    from starloom.schema import SOURCE_FIELDS
    from pyspark.sql import functions as F

    given = spark.createDataFrame([("a.csv", i, str(i), *row) for i, row in enumerate(rows, 1)], FIELDS)
    return given.select("*", *[F.lit(None).cast("string").alias(f) for f in SOURCE_FIELDS[1:] if f not in given.columns])


def test_months_without_sales_count_as_zero(spark):
    rows = [("1", "1/5/2021", "4"), ("1", "3/5/2021", "2"), ("2", "3/9/2021", "-5"), ("2", "2/1/2021", "1"), (None, "3/1/2021", "9"), ("3", "soon", "9"), ("1", "3/1/2021", "x")]
    found = {(r.product_id, r.month_start): r for r in demand_forecast(sale_records(spark, rows), 2, dt.date(2021, 3, 31)).collect()}
    assert set(found) == {(p, dt.date(2021, m, 1)) for p in (1, 2) for m in (4, 5)}
    # Units of all products: 4, 1 and -3, so 2/3 on average; March is no ordinary month, and neither has a factor below zero.
    factors = {1: (4 / (2 / 3) + ORDINARY_YEARS) / (1 + ORDINARY_YEARS), 3: 1.0}
    level = (MEMORY**2 * 4 / factors[1] + 2 / factors[3]) / (1 + MEMORY + MEMORY**2)
    assert found[1, dt.date(2021, 4, 1)].expected_units == round(level, 2)
    assert found[1, dt.date(2021, 4, 1)].history_months == 3
    assert found[2, dt.date(2021, 4, 1)].expected_units == 0


def test_no_records_give_no_forecast(spark):
    assert demand_forecast(sale_records(spark, [("1", "1/1/2021", "1")]).limit(0)).collect() == []


def test_held_out_months_are_closer_than_the_last_months(spark):
    # Made-up demand of forty products: own levels, a strong season, and chance.
    rng = np.random.default_rng(4)
    months = [(2019 + m // 12, m % 12 + 1) for m in range(39)]
    levels = rng.uniform(5, 40, 40)
    units = {(p, m): int(rng.poisson(levels[p] * (1 + 0.6 * math.sin(m * math.pi / 6)))) for p in range(40) for m in range(39)}
    rows = [(str(p), f"{months[m][1]}/10/{months[m][0]}", str(n)) for (p, m), n in units.items() if m < 36]
    found = demand_forecast(sale_records(spark, [*rows, ("1", "1/1/2031", "1")])).collect()
    assert len(found) == 120
    actual = {r: units[r.product_id, 36 + r.month_start.month - 1] for r in found}
    error = sum(abs(r.expected_units - n) for r, n in actual.items())
    assert error < 0.75 * sum(abs(units[r.product_id, 35] - n) for r, n in actual.items())
    assert 0.8 < sum(r.sufficient_stock >= n for r, n in actual.items()) / 120
