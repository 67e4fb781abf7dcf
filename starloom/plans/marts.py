"""Second job: the star schema -> six report marts.

Each mart adds up the sales of one dimension key first (Spark combines
partial sums map-side, so a product in a tenth of all sales costs one
row per partition), and only then joins the dimension attributes it needs.
Instead of sales, a mart also takes sums that earlier loads stored.
Money is summed exactly as decimals and rounded to cents half away from
zero; subtotals add the rounded totals. Ranks are gap-free
row numbers over a total order that ends on the surrogate key, computed in
parallel by `rank_rows`. Every mart has a `*_measures` form without the
rank, which views and top-k reads use so that they do not sort the whole
mart. Aggregates that subtotals or ranks read again are written once, one row
per entity, so the sales themselves are read once per mart and never copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import (
    add_money,
    full_name,
    money,
    money_average,
    month_start_from_date_key,
    round_money,
    times,
    to_double,
)
from starloom.operators.correlation import correlation, safe_corr
from starloom.operators.numbering import rank_rows
from starloom.operators.subtotals import attach_subtotal
from starloom.schema import MART_SCHEMAS
from starloom.session import materialize


def conform_mart(df: DataFrame, table: str) -> DataFrame:
    """Cast to the mart's declared column names and types, in order."""
    schema = MART_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _attach(per_key: DataFrame, dim: DataFrame, by: str, key: str, cols: list[str]) -> DataFrame:
    """Join the dimension's surrogate key and attributes to aggregates grouped by `by`.

    `by` is the surrogate key when the input is the stored fact, or the
    business key when aggregating typed records directly; either way the
    dimension is joined once per aggregate row, never per sale.
    """
    wanted = [key] + [c for c in cols if c != key]
    if by == key:
        return per_key.join(dim.select(*wanted), on=key, how="left")
    return per_key.join(dim.select(by, *wanted), on=by, how="left").drop(by)


def add_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Exact revenue, units, sale rows and rows with an amount or units per `keys`, as far as the measures are there.

    `sales` has a row for each sale, or is a union of what this function made
    of parts of them: sums of sums equal the sums over all sales at once.
    """
    if "sale_rows" not in sales.columns:
        measures = [F.lit(1).cast("long").alias("sale_rows")]
        if "sale_quantity" in sales.columns:
            units = F.col("sale_quantity").cast("long")
            measures += units.alias("units"), units.isNotNull().cast("long").alias("counted_rows")
        if "sale_total_price" in sales.columns:
            amount = money("sale_total_price")
            measures += amount.alias("revenue"), amount.isNotNull().cast("long").alias("priced_rows")
        sales = sales.select(*keys, *measures)
    totals = {name: F.sum(name) for name in ("sale_rows", "units", "counted_rows", "priced_rows")} | {"revenue": add_money("revenue")}
    return sales.groupBy(*keys).agg(*[total.alias(name) for name, total in totals.items() if name in sales.columns])


def negative_sums(sums: DataFrame) -> DataFrame:
    """Sums of sales that take these sales away again when `add_sales` adds them to the others."""
    revenue = F.struct(*[(-F.col("revenue")[part]).alias(part) for part in ("whole", "fraction")])
    return sums.withColumns({"revenue": revenue} | {name: -F.col(name) for name in ("sale_rows", "units", "counted_rows", "priced_rows")})


def remaining_sums(sums: DataFrame) -> DataFrame:
    """Sums with negative ones added: keys without a sale go, and a total of no value is NULL again instead of 0."""
    return sums.where(F.col("sale_rows") > 0).withColumns(
        {"units": F.when(F.col("counted_rows") > 0, F.col("units")), "revenue": F.when(F.col("priced_rows") > 0, F.col("revenue"))}
    )


def by_month(sales: DataFrame) -> DataFrame:
    """Sales with the first day of their month."""
    return sales.withColumn("month_start", month_start_from_date_key("date_key"))


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc_first(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _key(c: str) -> Column:
    return F.col(c).asc()


def _ranked(df: DataFrame, order: list[Column], rank_name: str, ranked: bool) -> DataFrame:
    """Add the gap-free rank, or a NULL rank for reads that do not use it."""
    if ranked:
        return rank_rows(df, order, rank_name)
    return df.withColumn(rank_name, F.lit(None).cast("long"))


def _top(df: DataFrame, key: str, order: list[Column], rank_name: str, k: int) -> DataFrame:
    """The first k rows by `order` and their ranks 1..k, without sorting the whole frame.

    Where `key` is still a business key, it becomes the surrogate key: the
    number of business keys up to it, as `df` has one row for each.
    """
    best = df.orderBy(*order).limit(k).withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    if df.schema[key].dataType != T.StringType():
        return best
    best = materialize(best, "top-rows")
    names = [row[0] for row in best.select(key).collect()]
    if not names:
        return best
    places = df.agg(*[F.count_if(F.col(key) <= F.lit(name)) for name in names]).first()
    return best.withColumn(key, F.create_map(*[F.lit(x) for pair in zip(names, places) for x in pair])[F.col(key)])


# ---------------------------------------------------------------- products


def product_sales_order() -> list[Column]:
    return [_desc("total_units_sold"), _desc("_revenue"), _key("product_key")]


def product_measures(fact: DataFrame, dim_product: DataFrame, by: str = "product_key") -> DataFrame:
    """Per product: units, revenue, sale rows, rating, reviews and the category subtotal.

    Rating and reviews are product attributes, equal on every fact row of a
    product, so their per-row average is the rating itself and their per-row
    sum is reviews times sale rows.
    """
    attrs = ["product_name", "product_category", "product_rating", "product_reviews"]
    m = _attach(add_sales(fact, by), dim_product, by, "product_key", attrs).select(
        "product_key",
        "product_name",
        "product_category",
        F.col("units").alias("total_units_sold"),
        round_money("revenue").alias("_revenue"),
        F.col("sale_rows").alias("order_count"),
        round_money(money("product_rating")).alias("_rating"),
        (F.col("product_reviews").cast("long") * F.col("sale_rows")).alias("total_reviews"),
    )
    return attach_subtotal(materialize(m, "product-totals"), ["product_category"], F.sum("_revenue"), "_category_revenue")


def _finish_product_sales(m: DataFrame) -> DataFrame:
    return conform_mart(
        m.select(
            "*",
            to_double("_revenue").alias("total_revenue"),
            to_double("_category_revenue").alias("category_revenue"),
            to_double("_rating").alias("avg_rating"),
        ),
        "report_product_sales",
    )


def report_product_sales(
    fact: DataFrame, dim_product: DataFrame, ranked: bool = True, by: str = "product_key"
) -> DataFrame:
    m = product_measures(fact, dim_product, by)
    return _finish_product_sales(_ranked(m, product_sales_order(), "sales_rank", ranked))


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10, by: str = "product_key") -> DataFrame:
    return _finish_product_sales(_top(product_measures(fact, dim_product, by), "product_key", product_sales_order(), "sales_rank", k))


# --------------------------------------------------------------- customers


def customer_order() -> list[Column]:
    return [_desc("_spent"), _key("customer_key")]


def customer_measures(fact: DataFrame, dim_customer: DataFrame, by: str = "customer_key") -> DataFrame:
    named = dim_customer.withColumn(
        "customer_full_name", full_name("customer_first_name", "customer_last_name")
    )
    m = _attach(add_sales(fact, by), named, by, "customer_key", ["customer_full_name", "customer_email", "customer_country"]).select(
        "customer_key",
        "customer_full_name",
        "customer_email",
        "customer_country",
        round_money("revenue").alias("_spent"),
        F.col("sale_rows").alias("order_count"),
        money_average("revenue", "priced_rows").alias("_avg"),
    )
    m = attach_subtotal(materialize(m, "customer-totals"), ["customer_country"], F.count(F.lit(1)), "country_customer_count")
    return attach_subtotal(m, ["customer_country"], F.sum("_spent"), "_country_spent")


def _finish_customer_sales(m: DataFrame) -> DataFrame:
    return conform_mart(
        m.select(
            "*",
            to_double("_spent").alias("total_spent"),
            to_double("_avg").alias("avg_check"),
            to_double("_country_spent").alias("country_total_spent"),
        ),
        "report_customer_sales",
    )


def report_customer_sales(
    fact: DataFrame, dim_customer: DataFrame, ranked: bool = True, by: str = "customer_key"
) -> DataFrame:
    m = customer_measures(fact, dim_customer, by)
    return _finish_customer_sales(_ranked(m, customer_order(), "spending_rank", ranked))


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10, by: str = "customer_key") -> DataFrame:
    return _finish_customer_sales(_top(customer_measures(fact, dim_customer, by), "customer_key", customer_order(), "spending_rank", k))


# ------------------------------------------------------------------ months


def report_time_sales(fact: DataFrame) -> DataFrame:
    """One row per sale month, undated sales in one row with NULL month.

    The mart has one row per calendar month, so its windows (previous month,
    same month a year before, whole-year total) run over a small table.
    """
    months = fact if "month_start" in fact.columns else by_month(fact)
    m = add_sales(months, "month_start").select(
        F.year("month_start").cast("long").alias("year_number"),
        F.month("month_start").cast("long").alias("month_number"),
        "month_start",
        round_money("revenue").alias("_monthly"),
        money_average("revenue", "priced_rows").alias("_avg"),
        F.col("sale_rows").alias("order_count"),
    )
    in_order = Window.orderBy(F.col("month_start").asc_nulls_first())
    same_month = Window.partitionBy("month_number").orderBy(F.col("year_number").asc_nulls_first())
    whole_year = Window.partitionBy("year_number")
    m = m.select(
        "*",
        F.sum("_monthly").over(whole_year).alias("_yearly"),
        F.lag("_monthly").over(in_order).alias("_previous_month"),
        F.lag("_monthly").over(same_month).alias("_previous_year"),
    )
    return conform_mart(
        m.select(
            "*",
            to_double("_monthly").alias("monthly_revenue"),
            to_double("_yearly").alias("yearly_revenue"),
            to_double("_previous_month").alias("previous_month_revenue"),
            to_double("_previous_year").alias("previous_year_same_month_revenue"),
            to_double("_avg").alias("avg_order_size"),
        ),
        "report_time_sales",
    ).orderBy(F.col("month_start").asc_nulls_first())


# ------------------------------------------------------------------ stores


def store_order() -> list[Column]:
    return [_desc("_revenue"), _key("store_key")]


def store_measures(fact: DataFrame, dim_store: DataFrame, by: str = "store_key") -> DataFrame:
    m = _attach(add_sales(fact, by), dim_store, by, "store_key", ["store_name", "store_city", "store_country"]).select(
        "store_key",
        "store_name",
        "store_city",
        "store_country",
        round_money("revenue").alias("_revenue"),
        F.col("sale_rows").alias("order_count"),
        money_average("revenue", "priced_rows").alias("_avg"),
    )
    m = attach_subtotal(materialize(m, "store-totals"), ["store_city", "store_country"], F.sum("_revenue"), "_city_revenue")
    return attach_subtotal(m, ["store_country"], F.sum("_revenue"), "_country_revenue")


def _finish_store_sales(m: DataFrame) -> DataFrame:
    return conform_mart(
        m.select(
            "*",
            to_double("_revenue").alias("total_revenue"),
            to_double("_avg").alias("avg_check"),
            to_double("_city_revenue").alias("city_revenue"),
            to_double("_country_revenue").alias("country_revenue"),
        ),
        "report_store_sales",
    )


def report_store_sales(
    fact: DataFrame, dim_store: DataFrame, ranked: bool = True, by: str = "store_key"
) -> DataFrame:
    return _finish_store_sales(_ranked(store_measures(fact, dim_store, by), store_order(), "revenue_rank", ranked))


def top_stores(fact: DataFrame, dim_store: DataFrame, k: int = 5, by: str = "store_key") -> DataFrame:
    return _finish_store_sales(_top(store_measures(fact, dim_store, by), "store_key", store_order(), "revenue_rank", k))


# --------------------------------------------------------------- suppliers


def supplier_order() -> list[Column]:
    return [_desc("_revenue"), _key("supplier_key")]


def supplier_measures(
    fact: DataFrame, dim_supplier: DataFrame, dim_product: DataFrame, by: tuple[str, str] = ("supplier_key", "product_key")
) -> DataFrame:
    """Per supplier, with the product price averaged over sale rows.

    The fact is first reduced to one row per (supplier, product) pair, so
    the price lookup joins pairs rather than sales.
    """
    sup_by, prod_by = by
    pairs = add_sales(fact, sup_by, prod_by)
    prices = dim_product.select(prod_by, money("product_price").alias("_price"))
    priced = pairs.join(prices, on=prod_by, how="left")
    per_key = priced.groupBy(sup_by).agg(
        add_money("revenue").alias("_revenue_exact"),
        F.sum("units").alias("total_units_sold"),
        F.sum("sale_rows").alias("order_count"),
        add_money(times("_price", "sale_rows")).alias("_price_total"),
        F.sum(F.when(F.col("_price").isNotNull(), F.col("sale_rows"))).alias("_priced_rows"),
    )
    m = _attach(per_key, dim_supplier, sup_by, "supplier_key", ["supplier_name", "supplier_country"]).select(
        "supplier_key",
        "supplier_name",
        "supplier_country",
        round_money("_revenue_exact").alias("_revenue"),
        "total_units_sold",
        money_average("_price_total", "_priced_rows").alias("_avg_price"),
        "order_count",
    )
    return attach_subtotal(materialize(m, "supplier-totals"), ["supplier_country"], F.sum("_revenue"), "_country_revenue")


def _finish_supplier_sales(m: DataFrame) -> DataFrame:
    return conform_mart(
        m.select(
            "*",
            to_double("_revenue").alias("total_revenue"),
            to_double("_avg_price").alias("avg_product_price"),
            to_double("_country_revenue").alias("supplier_country_revenue"),
        ),
        "report_supplier_sales",
    )


def report_supplier_sales(
    fact: DataFrame,
    dim_supplier: DataFrame,
    dim_product: DataFrame,
    ranked: bool = True,
    by: tuple[str, str] = ("supplier_key", "product_key"),
) -> DataFrame:
    m = supplier_measures(fact, dim_supplier, dim_product, by)
    return _finish_supplier_sales(_ranked(m, supplier_order(), "revenue_rank", ranked))


def top_suppliers(
    fact: DataFrame,
    dim_supplier: DataFrame,
    dim_product: DataFrame,
    k: int = 5,
    by: tuple[str, str] = ("supplier_key", "product_key"),
) -> DataFrame:
    m = supplier_measures(fact, dim_supplier, dim_product, by)
    return _finish_supplier_sales(_top(m, "supplier_key", supplier_order(), "revenue_rank", k))


# ----------------------------------------------------------------- quality


def highest_rating_order() -> list[Column]:
    return [_desc("avg_rating"), _desc("review_count"), _key("product_key")]


def lowest_rating_order() -> list[Column]:
    return [_asc_first("avg_rating"), _asc_first("review_count"), _key("product_key")]


def quality_measures(fact: DataFrame, dim_product: DataFrame, by: str = "product_key") -> DataFrame:
    attrs = ["product_name", "product_category", "product_rating", "product_reviews"]
    return _attach(add_sales(fact, by), dim_product, by, "product_key", attrs).select(
        "product_key",
        "product_name",
        "product_category",
        to_double(round_money(money("product_rating"))).alias("avg_rating"),
        (F.col("product_reviews").cast("long") * F.col("sale_rows")).alias("review_count"),
        F.col("units").alias("total_units_sold"),
    )


def rating_sales_correlation(fact: DataFrame, dim_product: DataFrame, by: str = "product_key") -> DataFrame:
    """One row: correlation of rating and units across products; 0.0 when undefined."""
    m = quality_measures(fact, dim_product, by)
    return correlation(m, "avg_rating", "total_units_sold", "rating_sales_correlation")


def report_product_quality(fact: DataFrame, dim_product: DataFrame, by: str = "product_key") -> DataFrame:
    m = materialize(quality_measures(fact, dim_product, by), "product-quality")
    corr_value = m.agg(
        safe_corr(F.col("total_units_sold").cast("double"), F.col("avg_rating"))
    ).scalar()
    ranked = rank_rows(m, highest_rating_order(), "highest_rating_rank")
    ranked = rank_rows(ranked, lowest_rating_order(), "lowest_rating_rank")
    return conform_mart(ranked.withColumn("rating_sales_correlation", corr_value), "report_product_quality")
