"""Queries without an exact twin: the fact (its load time is open) and the approximate counts."""

import os

from pyspark.sql import functions as F

from starloom import warehouse
from starloom.plans import star
from starloom.sources.tables import read_table


def exact_customers(spark, root, group_col):
    keyed = star.with_business_keys(star.typed_records(star.raw_landing(read_table(spark, root, "sale_records"))))
    if group_col == "month_start":
        keyed = keyed.withColumn("month_start", F.trunc("sale_date", "month"))
    return {
        r[0]: (r[1], r[2])
        for r in keyed.groupBy(group_col).agg(F.countDistinct("customer_bk"), F.count(F.lit(1))).collect()
    }


def within(estimate, exact, tolerance=0.05):
    return abs(estimate - exact) <= tolerance * exact


def test_approx_country_customers_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = exact_customers(spark, root, "customer_country")
    got = {r.customer_country: (r.customers, r.records) for r in warehouse.approx_country_customers(spark, root).collect()}
    assert got.keys() == exact.keys()
    for country, (customers, records) in got.items():
        assert records == exact[country][1]
        assert within(customers, exact[country][0])


def test_approx_monthly_customers_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = exact_customers(spark, root, "month_start")
    got = {r.month_start: (r.customers, r.order_count) for r in warehouse.approx_monthly_customers(spark, root).collect()}
    assert got.keys() == exact.keys()
    for month, (customers, count) in got.items():
        assert count == exact[month][1]
        assert within(customers, exact[month][0])
