"""Customer master records and product companions against brute force."""

import os
import random

from pyspark.sql import functions as F

from starloom import warehouse
from starloom.plans import companions, people
from starloom.schema import CUSTOMER, SOURCE_FIELDS


def brute_force_people(rows):
    """Per person, what their records give; rows are (key, id, e-mail, date, amount, attributes)."""
    groups = []
    for row in rows:
        marks = {("id", row[1])} if row[1] is not None else set()
        marks |= {("mail", "".join(c.lower() if c.isascii() else c for c in row[2]))} if row[2] is not None else set()
        own = [g for g in groups if g[0] & marks]
        groups = [g for g in groups if not g[0] & marks] + [(marks.union(*[g[0] for g in own]), [row, *(r for g in own for r in g[1])])]
    for marks, records in groups:
        records.sort(key=lambda r: (r[3] is not None, r[3] or 0, r[0]), reverse=True)
        latest = [next((r[5][i] for r in records if r[5][i] is not None), None) for i in range(len(CUSTOMER.attributes))]
        amounts = [r[4] for r in records if r[4] is not None]
        spent = round(sum(amounts), 2) if amounts else None
        count = lambda kind: sum(mark[0] == kind for mark in marks)
        yield min(r[0] for r in records), len(records), count("id"), count("mail"), spent, *latest


def test_customer_master_matches_brute_force(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    found = warehouse.customer_master(spark, root, scratch)
    typed = warehouse.typed_records(spark, root).withColumn("attributes", F.array(*[F.col(a).cast("string") for a in CUSTOMER.attributes]))
    rows = typed.select("raw_sale_key", "sale_customer_id", "customer_email", "sale_date", "sale_total_price", "attributes").collect()
    expected = {r[0]: r for r in brute_force_people(rows)}
    texts = found.withColumn("customer_age", F.col("customer_age").cast("string")).collect()
    assert len(texts) == len(expected)
    for row in texts:
        wanted = expected[row.person_key]
        assert (row[:4], row[5:]) == (wanted[:4], wanted[5:])
        assert row[4] == wanted[4] or abs(row[4] - wanted[4]) < 0.011
    keys = spark.read.parquet(f"{scratch}/person_keys/*")
    assert keys.count() == keys.select("raw_sale_key").distinct().count() == len(rows)
    assert keys.groupBy("person_key").count().join(found, "person_key").where("count <> records").count() == 0


def sales_of(spark, pairs):
    """Made-up records of (customer, product)."""
    rows = [("a.csv", i + 1, str(c), str(p)) for i, (c, p) in enumerate(pairs)]
    table = spark.createDataFrame(rows, "source_file string, source_line long, sale_customer_id string, sale_product_id string")
    return table.withColumns({f: F.lit(None).cast("string") for f in SOURCE_FIELDS if f not in table.columns})


def test_companions_with_wide_baskets(spark):
    # Customers 0 to 4 buy nearly everything; some products have no other buyers.
    rng = random.Random(5)
    pairs = [(c, p) for c in range(5) for p in range(60) if rng.random() < 0.8]
    pairs += [(rng.randint(5, 40), rng.randint(0, 40)) for _ in range(150)]
    buyers = {}
    for customer, product in pairs:
        buyers.setdefault(product, set()).add(customer)
    expected = []
    for product, own in buyers.items():
        others = [(-len(own & b) / len(own | b), q, len(own & b)) for q, b in buyers.items() if q != product and own & b]
        expected += [(product, rank, q, common, -s) for rank, (s, q, common) in enumerate(sorted(others)[:4], 1)]
    for wide_basket in (8, 1000):
        found = companions.bought_together(sales_of(spark, pairs), count=4, wide_basket=wide_basket)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_people_of_nothing(spark):
    master, keys = people.customer_master(sales_of(spark, [(1, 1)]).limit(0))
    assert master.count() == keys.count() == 0
