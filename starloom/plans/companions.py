"""Products that are bought by the same customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.star import sales
from starloom.session import materialize

# Customers of more products than this are compared only where they can matter.
WIDE_BASKET = 256


def bought_together(sale_records: DataFrame, count: int = 10, wide_basket: int = WIDE_BASKET) -> DataFrame:
    """For every product, the `count` products whose buyers overlap most with its own (Jaccard similarity).

    Customers of few products are listed pair by pair, which grows with the
    number of sales. Those of many products are kept as a set beside each product
    and only intersected. After the pairs from small baskets, each product
    knows a similarity t that companions must reach. A product with n buyers
    shares at least t * n of them with such a companion. So if fewer than that
    have wide baskets, no companion is missing; otherwise the companion must share
    one of all but (t * n - 1) of these customers, the ones with the fewest products.
    """
    ids = ["sale_customer_id", "sale_product_id"]
    bought = sales(sale_records, ids).select(F.col("sale_customer_id").alias("customer"), F.col("sale_product_id").alias("product"))
    buyers = materialize(bought.where(F.col("customer").isNotNull() & F.col("product").isNotNull()).distinct(), "buyers")
    baskets = materialize(buyers.groupBy("customer").agg(F.count(F.lit(1)).alias("width")), "baskets")
    sized = materialize(buyers.join(baskets, "customer"), "sized-buyers")
    wide = sized.where(F.col("width") > wide_basket)
    # Wide baskets are few: each holds over `wide_basket` of the buyers' rows.
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("width", "customer"))), lambda w: w["customer"])
    own_wide = wide.groupBy("product").agg(in_order.alias("wide"))
    products = buyers.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")).join(own_wide, "product", "left")
    products = materialize(products.withColumn("wide", F.coalesce("wide", F.array().cast("array<int>"))), "product-buyers")

    narrow = sized.where(F.col("width") <= wide_basket)
    other = narrow.select("customer", F.col("product").alias("companion"))
    shared = narrow.join(other, "customer").where(F.col("product") < F.col("companion")).groupBy("product", "companion").agg(F.count(F.lit(1)).alias("narrow"))
    found = materialize(_both_ways(_compare(shared, products)), "companions")

    last = _best(found, count).groupBy("product").agg(F.when(F.count(F.lit(1)) == count, F.min("similarity")).alias("least"))
    needed = F.greatest(F.lit(1), F.ceil(F.coalesce("least", F.lit(0.0)) * F.col("buyers") - 1e-6)).cast("int")
    open_products = products.join(last, "product", "left").select("product", "wide", needed.alias("needed")).where(F.size("wide") >= F.col("needed"))
    rarest = open_products.select("product", F.explode(F.slice("wide", F.lit(1), F.size("wide") - F.col("needed") + 1)).alias("customer"))
    more = rarest.join(wide.select("customer", F.col("product").alias("companion")), "customer").where(F.col("product") != F.col("companion"))
    pairs = more.select("product", "companion").distinct().join(found.select("product", "companion"), ["product", "companion"], "left_anti")
    found = found.union(_compare(pairs.withColumn("narrow", F.lit(0).cast("long")), products).select(*found.columns))
    return _best(found, count).select(
        F.col("product").alias("product_id"), "companion_rank", F.col("companion").alias("companion_id"), "common_buyers", "similarity"
    )


def _compare(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Common buyers and similarity of pairs that share `narrow` customers with small baskets."""
    first = products.select("product", F.col("buyers").alias("own"), F.col("wide").alias("own_wide"))
    second = products.select(F.col("product").alias("companion"), F.col("buyers").alias("others"), F.col("wide").alias("others_wide"))
    common: Column = F.col("narrow") + F.size(F.array_intersect("own_wide", "others_wide"))
    compared = pairs.join(first, "product").join(second, "companion").select("product", "companion", common.alias("common_buyers"), "own", "others")
    similarity = F.col("common_buyers") / (F.col("own") + F.col("others") - F.col("common_buyers"))
    return compared.select("product", "companion", "common_buyers", similarity.alias("similarity"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    turned = pairs.select(F.col("companion").alias("product"), F.col("product").alias("companion"), "common_buyers", "similarity")
    return pairs.union(turned)


def _best(pairs: DataFrame, count: int) -> DataFrame:
    """The `count` most similar companions of each product; Spark drops the others before it shuffles."""
    order = Window.partitionBy("product").orderBy(F.desc("similarity"), "companion")
    return pairs.withColumn("companion_rank", F.row_number().over(order)).where(F.col("companion_rank") <= count)
