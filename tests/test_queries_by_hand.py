"""Queries over the six-line export, against rows worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom import warehouse
from starloom.plans import jobs

from golden import golden_records

JAN, MAR, NEXT_JAN = dt.date(2021, 1, 1), dt.date(2021, 3, 1), dt.date(2022, 1, 1)
MONTHS_REVENUE = [(None, 4.0, None, None), (JAN, 30.5, 4.0, None), (MAR, 30.0, 30.5, None), (NEXT_JAN, 18.0, 30.0, 30.5)]
BY_HIGHEST = [("Leash", 4.5, 1), ("Kibble", 3.0, 2), ("Kibble", 3.0, 3), ("Ball", None, 4)]
TOP_PRODUCTS = [("Kibble", 6, 30.0, 1), ("Leash", 3, 30.5, 2), ("Kibble", 3, 18.0, 3), ("Ball", None, 4.0, 4)]
TOP_CUSTOMERS = [("Ada Ng", 30.5, 1), ("Bo", 30.0, 2), ("Cy Oz", 22.0, 3)]
TOP_STORES = [("South", 48.0, 1), ("North", 30.5, 2), ("East", 4.0, 3)]
TOP_SUPPLIERS = [("Bolt", 48.0, 1), ("Acme", 34.5, 2)]
MART_ROWS = [
    ("report_customer_sales", 3), ("report_product_quality", 4), ("report_product_sales", 4),
    ("report_store_sales", 3), ("report_supplier_sales", 2), ("report_time_sales", 4),
]
STAR_ROWS = [
    ("dim_customer", 3), ("dim_date", 4), ("dim_product", 4), ("dim_seller", 1), ("dim_store", 3), ("dim_supplier", 2),
    ("fact_sales", 6), ("raw_landing", 6),
]

EXPECTED = {
    "top_products": ("product_name total_units_sold total_revenue sales_rank", TOP_PRODUCTS),
    "vw_product_top10": ("product_name total_units_sold total_revenue sales_rank", TOP_PRODUCTS),
    "top_customers": ("customer_full_name total_spent spending_rank", TOP_CUSTOMERS),
    "vw_customer_top10": ("customer_full_name total_spent spending_rank", TOP_CUSTOMERS),
    "top_stores": ("store_name total_revenue revenue_rank", TOP_STORES),
    "vw_store_top5": ("store_name total_revenue revenue_rank", TOP_STORES),
    "top_suppliers": ("supplier_name total_revenue revenue_rank", TOP_SUPPLIERS),
    "vw_supplier_top5": ("supplier_name total_revenue revenue_rank", TOP_SUPPLIERS),
    "preview_time": ("month_start monthly_revenue previous_month_revenue previous_year_same_month_revenue", MONTHS_REVENUE),
    "preview_quality": ("product_name avg_rating highest_rating_rank", BY_HIGHEST),
    "vw_product_category_revenue": ("product_category category_revenue", [("Food", 48.0), ("Gear", 34.5)]),
    "vw_product_rating_reviews": (
        "product_name avg_rating total_reviews", [("Kibble", 3.0, 14), ("Leash", 4.5, 20), ("Kibble", 3.0, 7), ("Ball", None, None)],
    ),
    "vw_customer_country_distribution": ("customer_country country_customer_count country_total_spent", [("FR", 2, 60.5), ("US", 1, 22.0)]),
    "vw_customer_avg_check": ("customer_full_name avg_check", [("Ada Ng", 15.25), ("Bo", 15.0), ("Cy Oz", 11.0)]),
    "vw_time_monthly_yearly_trends": (
        "year_number month_number monthly_revenue yearly_revenue",
        [(None, None, 4.0, 4.0), (2021, 1, 30.5, 60.5), (2021, 3, 30.0, 60.5), (2022, 1, 18.0, 18.0)],
    ),
    "vw_time_revenue_comparison": ("month_start monthly_revenue previous_month_revenue previous_year_same_month_revenue", MONTHS_REVENUE),
    "vw_time_avg_order_size": ("month_start avg_order_size", [(None, 4.0), (JAN, 15.25), (MAR, 15.0), (NEXT_JAN, 18.0)]),
    "vw_store_city_country_distribution": (
        "store_city store_country city_revenue country_revenue",
        [("Paris", "FR", 30.5, 34.5), ("Paris", "US", 48.0, 48.0), ("Lyon", "FR", 4.0, 34.5)],
    ),
    "vw_store_avg_check": ("store_name avg_check", [("North", 15.25), ("South", 16.0), ("East", 4.0)]),
    "vw_supplier_avg_product_price": ("supplier_name avg_product_price", [("Bolt", 5.33), ("Acme", 7.33)]),
    "vw_supplier_country_distribution": ("supplier_country supplier_country_revenue", [("DE", 82.5)]),
    "vw_quality_highest_rated_products": ("product_name avg_rating highest_rating_rank", BY_HIGHEST),
    "vw_quality_lowest_rated_products": (
        "product_name avg_rating lowest_rating_rank", [("Ball", None, 1), ("Kibble", 3.0, 2), ("Kibble", 3.0, 3), ("Leash", 4.5, 4)],
    ),
    "vw_quality_most_reviewed_products": ("product_name review_count", [("Leash", 20), ("Kibble", 14), ("Kibble", 7), ("Ball", None)]),
    "vw_quality_rating_sales_correlation": ("round(rating_sales_correlation,9)", [(-0.5,)]),
    "row_count_audit": ("table_name rows", STAR_ROWS + MART_ROWS),
    "mart_publish": ("table_name rows", MART_ROWS),
    "record_validation": ("raw_sale_key bad_fields", [(5, ["product_rating", "sale_date", "sale_quantity"])]),
    "hash_collision_check": ("entity tuples", []),
    "entity_versions": ("entity source_id versions records", [("customer", 7, 2, 3), ("product", 8, 2, 3)]),
    "late_sales": ("records undated_records late_records", [(6, 1, 4)]),
    "star_join": (
        "fact_sale_key year_number customer_first_name product_name store_city supplier_name sale_total_price",
        [
            (1, 2021, "Ada", "Leash", "Paris", "Acme", 20.0), (2, 2021, "Ada", "Leash", "Paris", "Acme", 10.5),
            (3, 2021, "Bo", "Kibble", "Paris", "Bolt", 15.0), (4, 2022, "Cy", "Kibble", "Paris", "Bolt", 18.0),
            (5, None, "Cy", "Ball", "Lyon", "Acme", 4.0), (6, 2021, "Bo", "Kibble", "Paris", "Bolt", 15.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    records = golden_records(spark)
    # Source ids: customer 7 is Ada once and Bo twice, product 8 is both kinds of Kibble.
    ids = {
        "sale_customer_id": F.when(F.col("source_line").isin(1, 3, 6), "7"),
        "sale_product_id": F.when(F.col("product_name") == "Kibble", "8"),
    }
    records = records.withColumns(ids)
    records.unionByName(records.limit(2)).write.parquet(os.path.join(folder, "sale_records.parquet"))
    files = [("landing/golden.csv", 1, dt.datetime(2022, 1, 15), None)]
    spark.createDataFrame(files, "file_path string, size_bytes long, modified_at timestamp, header array<string>").write.parquet(
        os.path.join(folder, "landing_files.parquet")
    )
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_expected_rows(spark, root, name):
    columns, rows = EXPECTED[name]
    got = getattr(warehouse, name)(spark, root).selectExpr(*columns.split()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(rows, key=repr)


def test_duplicate_sales_are_grouped(spark, root):
    assert warehouse.duplicate_sales(spark, root).count() == 1


def test_monthly_revenue_reads_four_fields_and_writes_no_copy(spark, root):
    plan = warehouse.report_time_sales(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,source_line:bigint,sale_date:string,sale_total_price:string>" in plan


def test_a_build_that_stops_before_the_fact_leaves_the_star_as_it_was(spark, root, scratch, monkeypatch):
    files = spark.read.parquet(os.path.join(root, "landing_files.parquet"))
    records = spark.read.parquet(os.path.join(root, "sale_records.parquet"))
    jobs.star_build(records, files, scratch)
    before = sorted(map(tuple, jobs.marts_build(spark, scratch)["report_store_sales"].collect()))

    def stops(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "fact_sales", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.star_build(records.where("store_name != 'East'"), files, scratch)
    assert sorted(map(tuple, jobs.marts_build(spark, scratch)["report_store_sales"].collect())) == before


def test_star_from_a_folder_of_csv_files(spark, scratch):
    folder, warehouse_folder = os.path.join(scratch, "in", "_staging"), os.path.join(scratch, "out")
    os.makedirs(folder)
    with open(os.path.join(folder, "b.CSV"), "w") as out:
        out.write('id,store_name,sale_date,sale_total_price\n1,"North\nEnd",5/7/2021,2.50\n2,South,,1\n')
    with open(os.path.join(scratch, "in", "a.csv"), "w") as out:
        out.write("notes,source_row_id,Store_Name,sale_total_price\nx,9,North,4\n")
    stored = jobs.csv_star_build(spark, os.path.join(scratch, "in"), warehouse_folder)
    sales = stored["fact_sales"].join(stored["dim_store"], "store_key").orderBy("raw_sale_key")
    got = [tuple(r) for r in sales.select("raw_sale_key", "source_row_id", "store_name", "date_key", "sale_total_price").collect()]
    assert got == [(1, 1, "North\nEnd", 20210507, 2.5), (2, 2, "South", None, 1.0), (3, 9, None, None, 4.0)]
