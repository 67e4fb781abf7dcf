"""What is shuffled when tables are too large to broadcast. All sales are made up for the tests."""

import re

import pytest
from starloom.plans.checks import duplicate_sales
from starloom.schema import SOURCE_FIELDS


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _records(spark, rows: list[dict], key: str):
    schema = f"{key} long, source_file string, source_line long, " + ", ".join(f"{f} string" for f in SOURCE_FIELDS)
    return spark.createDataFrame([(i, "a.csv" if i % 2 else "b.csv", i, *[r.get(f) for f in SOURCE_FIELDS]) for i, r in enumerate(rows, 1)], schema)


def test_only_copied_sales_are_shuffled(spark, no_broadcast, capsys):
    names = ["Bowl", "Leash", "Bowl", None, "Bowl", "Ball", None]
    found = duplicate_sales(_records(spark, [{"product_name": n} for n in names], "raw_sale_key"))
    found.explain()
    assert sorted(map(tuple, found.collect())) == [(1, 3, 1), (4, 2, 2)]
    assert "SortMergeJoin" not in capsys.readouterr().out
