"""The six-line export end to end: star row counts and every mart value."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import marts
from starloom.plans.star import Star
from starloom.schema import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER

from golden import golden_records


@pytest.fixture(scope="module")
def star(spark):
    return Star(golden_records(spark))


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_star_counts(star):
    assert star.raw.count() == 6
    assert star.fact.count() == 6
    counts = {d.entity: star.dimension(d).count() for d in (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)}
    assert counts == {"customer": 3, "seller": 1, "product": 4, "store": 3, "supplier": 2}
    assert star.dim_date.count() == 4
    seller = star.dimension(SELLER).first()
    assert all(seller[a] is None for a in SELLER.attributes)


def test_fact_keys_never_null(star):
    keys = ["customer_key", "seller_key", "product_key", "store_key", "supplier_key"]
    assert star.fact.where(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0
    assert star.fact.where("date_key IS NULL").count() == 1


def product_names(star):
    dim = star.dimension(PRODUCT).select("product_key", "product_name", "product_price").collect()
    return {r.product_key: f"{r.product_name}@{r.product_price}" for r in dim}


def test_product_sales(star):
    names = product_names(star)
    mart = {names[k]: v for k, v in by(marts.report_product_sales(star.fact, star.dimension(PRODUCT)), "product_key").items()}
    expect = {
        "Kibble@5.0": (6, 30.0, 2, 1, 48.0, 3.0, 14),
        "Leash@10.0": (3, 30.5, 2, 2, 34.5, 4.5, 20),
        "Kibble@6.0": (3, 18.0, 1, 3, 48.0, 3.0, 7),
        "Ball@2.0": (None, 4.0, 1, 4, 34.5, None, None),
    }
    cols = ["total_units_sold", "total_revenue", "order_count", "sales_rank", "category_revenue", "avg_rating", "total_reviews"]
    assert {k: tuple(v[c] for c in cols) for k, v in mart.items()} == expect


def test_product_quality(star):
    names = product_names(star)
    mart = {names[k]: v for k, v in by(marts.report_product_quality(star.fact, star.dimension(PRODUCT)), "product_key").items()}
    ranks = {k: (v["highest_rating_rank"], v["lowest_rating_rank"], v["review_count"]) for k, v in mart.items()}
    assert ranks == {"Kibble@5.0": (2, 3, 14), "Leash@10.0": (1, 4, 20), "Kibble@6.0": (3, 2, 7), "Ball@2.0": (4, 1, None)}
    assert {round(v["rating_sales_correlation"], 12) for v in mart.values()} == {-0.5}


def test_customer_sales(star):
    mart = by(marts.report_customer_sales(star.fact, star.dimension(CUSTOMER)), "customer_full_name")
    cols = ["total_spent", "order_count", "avg_check", "spending_rank", "country_customer_count", "country_total_spent"]
    got = {k: tuple(v[c] for c in cols) for k, v in mart.items()}
    assert got == {
        "Ada Ng": (30.5, 2, 15.25, 1, 2, 60.5),
        "Bo": (30.0, 2, 15.0, 2, 2, 60.5),
        "Cy Oz": (22.0, 2, 11.0, 3, 1, 22.0),
    }


def test_time_sales(star):
    rows = marts.report_time_sales(star.fact).collect()
    got = [
        (str(r.month_start) if r.month_start else None, r.monthly_revenue, r.yearly_revenue, r.previous_month_revenue,
         r.previous_year_same_month_revenue, r.avg_order_size, r.order_count)
        for r in rows
    ]
    assert got == [
        (None, 4.0, 4.0, None, None, 4.0, 1),
        ("2021-01-01", 30.5, 60.5, 4.0, None, 15.25, 2),
        ("2021-03-01", 30.0, 60.5, 30.5, None, 15.0, 2),
        ("2022-01-01", 18.0, 18.0, 30.0, 30.5, 18.0, 1),
    ]


def test_store_sales(star):
    mart = by(marts.report_store_sales(star.fact, star.dimension(STORE)), "store_name")
    cols = ["total_revenue", "order_count", "avg_check", "revenue_rank", "city_revenue", "country_revenue"]
    assert {k: tuple(v[c] for c in cols) for k, v in mart.items()} == {
        "South": (48.0, 3, 16.0, 1, 48.0, 48.0),
        "North": (30.5, 2, 15.25, 2, 30.5, 34.5),
        "East": (4.0, 1, 4.0, 3, 4.0, 34.5),
    }


def test_supplier_sales(star):
    mart = by(marts.report_supplier_sales(star.fact, star.dimension(SUPPLIER), star.dimension(PRODUCT)), "supplier_name")
    cols = ["total_revenue", "total_units_sold", "avg_product_price", "order_count", "revenue_rank", "supplier_country_revenue"]
    assert {k: tuple(v[c] for c in cols) for k, v in mart.items()} == {
        "Bolt": (48.0, 9, 5.33, 3, 1, 82.5),
        "Acme": (34.5, 3, 7.33, 3, 2, 82.5),
    }


def test_top_k_equals_ranked_mart(star):
    full = marts.report_product_sales(star.fact, star.dimension(PRODUCT))
    top = marts.top_products(star.fact, star.dimension(PRODUCT), 2)
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, full.where(F.col("sales_rank") <= 2).collect()))
