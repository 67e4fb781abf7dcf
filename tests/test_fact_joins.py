import re

from starloom.plans.star import SALE_COLUMNS, fact_sales
from starloom.schema import DIMENSIONS

# Made-up sales: keys of entities as SHA-256 would give them.
KEYS = ["00" * 32, "ab" * 32, "ff" * 32]


def test_sales_find_their_entities_and_no_shuffle_holds_several_business_keys(spark, capsys):
    types = {"raw_sale_key": "long", "sale_date": "date", "sale_total_price": "double"}
    schema = ", ".join(f"{c} {'string' if c.endswith('_bk') else types.get(c, 'int')}" for c in SALE_COLUMNS)
    rows = [tuple(KEYS[(i + c) % 3] if n.endswith("_bk") else i if n == "raw_sale_key" else None for c, n in enumerate(SALE_COLUMNS)) for i in range(9)]
    dims = {d.entity: spark.createDataFrame([(k, n) for n, k in enumerate(KEYS, 1)], f"{d.business_key} string, {d.surrogate_key} long") for d in DIMENSIONS}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = fact_sales(spark.createDataFrame(rows, schema), dims)
        fact.explain("formatted")
        found = fact.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    expected = {(i, *[KEYS.index(rows[i][SALE_COLUMNS.index(d.business_key)]) + 1 for d in DIMENSIONS]) for i in range(9)}
    assert {(r.raw_sale_key, *[r[d.surrogate_key] for d in DIMENSIONS]) for r in found} == expected
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and all(columns.count("_bk") <= 1 for columns in shuffled)
