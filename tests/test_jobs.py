"""The two jobs end to end, publishing, partitioned fact, and plan properties."""

import os

import pytest
from pyspark.sql import functions as F

from starloom import warehouse
from starloom.plans import jobs
from starloom.schema import MART_TABLES
from starloom.sources.store import current_version, publish, read_current, read_set
from starloom.sources.tables import read_table


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    wh = str(tmp_path_factory.mktemp("warehouse"))
    star = jobs.star_build(read_table(spark, root, "sale_records"), read_table(spark, root, "landing_files"), wh)
    marts = jobs.marts_build(spark, wh)
    return root, wh, star, marts


def test_raw_rows_equal_fact_rows(built):
    _, _, star, _ = built
    assert star["raw_landing"].count() == star["fact_sales"].count()


def test_store_and_supplier_revenue_agree(built):
    _, _, _, marts = built
    stores = marts["report_store_sales"].agg(F.sum("total_revenue")).first()[0]
    suppliers = marts["report_supplier_sales"].agg(F.sum("total_revenue")).first()[0]
    rows = marts["report_store_sales"].count() + marts["report_supplier_sales"].count()
    assert abs(stores - suppliers) <= 0.005 * rows


def test_mart_revenue_adds_up_to_fact(built):
    _, _, star, marts = built
    fact_total = star["fact_sales"].agg(F.sum(F.col("sale_total_price").cast("decimal(38,6)"))).first()[0]
    product_total = marts["report_product_sales"].agg(F.sum("total_revenue")).first()[0]
    assert abs(float(fact_total) - product_total) <= 0.005 * marts["report_product_sales"].count()


def test_marts_have_declared_schema_and_gap_free_ranks(built):
    from starloom.schema import MART_SCHEMAS

    _, _, _, marts = built
    for name, df in marts.items():
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in MART_SCHEMAS[name].fields]
    ranks = [r[0] for r in marts["report_customer_sales"].select("spending_rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_second_run_gives_same_tables(spark, built):
    root, wh, star, _ = built
    again = jobs.star_build(read_table(spark, root, "sale_records"), read_table(spark, root, "landing_files"), wh)
    for name in ("raw_landing", "dim_customer", "dim_product", "dim_date"):
        assert sorted(map(tuple, again[name].collect())) == sorted(map(tuple, star[name].collect()))
    cols = [c for c in star["fact_sales"].columns if c != "loaded_at"]
    assert sorted(map(tuple, again["fact_sales"].select(cols).collect())) == sorted(
        map(tuple, star["fact_sales"].select(cols).collect())
    )


def test_failed_publish_keeps_previous_version(spark, scratch):
    good = spark.range(3)
    publish(good, scratch, "t")
    before = current_version(spark, scratch, "t")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish(bad, scratch, "t")
    assert current_version(spark, scratch, "t") == before
    assert sorted(r.id for r in read_current(spark, scratch, "t").collect()) == [0, 1, 2]


@pytest.mark.parametrize("stopped_at", MART_TABLES)
def test_a_stopped_build_leaves_all_earlier_marts(spark, built, scratch, monkeypatch, stopped_at):
    _, _, _, marts = built
    small = {name: df.limit(3) for name, df in marts.items()}
    first = jobs.publish_marts(spark, small, scratch)
    stops = {**small, stopped_at: small[stopped_at].withColumn("order_count", F.raise_error(F.lit("stopped")))}
    if "order_count" not in small[stopped_at].columns:
        stops[stopped_at] = small[stopped_at].withColumn("review_count", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        jobs.publish_marts(spark, stops, scratch)
    for name in MART_TABLES:
        assert read_current(spark, scratch, name).inputFiles() == first[name].inputFiles()
    again = jobs.publish_marts(spark, small, scratch)
    found = read_set(spark, scratch, MART_TABLES)
    assert all(found[name].inputFiles() == again[name].inputFiles() != first[name].inputFiles() for name in MART_TABLES)


def test_no_csv_file_fails_before_writing(spark, scratch):
    files = spark.createDataFrame([("landing/notes.txt", 1)], "file_path string, size_bytes long")
    records = spark.createDataFrame([], "source_file string, source_line long, id string")
    with pytest.raises(jobs.NoCsvFilesError):
        jobs.star_build(records, files, scratch)
    assert os.listdir(scratch) == []


def test_month_partitions_prune(spark, tiny_root, scratch):
    scratch = os.path.join(scratch, "fact")
    counts = warehouse.fact_partitioned_publish(spark, tiny_root, out=scratch)
    assert counts.agg(F.sum("rows")).first()[0] == warehouse.fact_sales(spark, tiny_root).count()
    assert counts.where(F.col("month").isNull()).count() == 1
    plan = spark.read.parquet(scratch).where(F.col("sale_month") == "2020-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan


def test_plans_have_no_python_udfs(spark, tiny_root):
    for fn in (warehouse.raw_landing, warehouse.typed_records, warehouse.star_join, warehouse.report_supplier_sales):
        plan = fn(spark, tiny_root)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
