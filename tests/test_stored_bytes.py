"""Stored tables and entities take few bytes. All rows are made up for the tests."""

import glob

import pyarrow.parquet as pq

from starloom.plans.star import distinct_tuples, narrow_sales, with_business_keys
from starloom.schema import DIMENSIONS, DOUBLE_FIELDS, INTEGER_FIELDS, PRODUCT, SOURCE_FIELDS
from starloom.sources.store import publish


def test_published_tables_are_compressed_well(spark, scratch):
    publish(spark.range(5), scratch, "numbers")
    [part] = glob.glob(f"{scratch}/numbers/v*/part-*.parquet")[:1]
    assert pq.ParquetFile(part).metadata.row_group(0).column(0).compression == "ZSTD"


def test_tuples_get_the_keys_that_sales_have(spark):
    """Signed zeros are equal numbers with different texts, so they have different keys."""
    types = {f: "double" for f in DOUBLE_FIELDS} | {f: "int" for f in INTEGER_FIELDS}
    schema = ", ".join(f"{a} {types.get(a, 'string')}" for a in SOURCE_FIELDS)
    rows = [tuple(price if a == "product_price" else None for a in SOURCE_FIELDS) for price in (0.0, -0.0, 1.5, 1.5, None)]
    typed = spark.createDataFrame(rows, schema)
    found = {(r[PRODUCT.business_key].hex(), str(r.product_price)) for r in distinct_tuples(typed, PRODUCT).collect()}
    keys = [r[PRODUCT.business_key] for r in with_business_keys(typed).collect()]
    assert found == {(keys[0], "0.0"), (keys[1], "0.0"), (keys[2], "1.5"), (keys[4], "None")} and len(found) == 4


def test_copied_sales_hold_short_keys(spark):
    types = {f: "double" for f in DOUBLE_FIELDS} | {f: "int" for f in INTEGER_FIELDS} | {"sale_date": "date"}
    schema = "raw_sale_key long, " + ", ".join(f"{a} {types.get(a, 'string')}" for a in SOURCE_FIELDS)
    keyed = with_business_keys(spark.createDataFrame([(1, *[None] * len(SOURCE_FIELDS))], schema))
    [sale], [copy] = keyed.collect(), narrow_sales(keyed).collect()
    assert [copy[d.business_key].hex() for d in DIMENSIONS] == [sale[d.business_key][:32] for d in DIMENSIONS]
