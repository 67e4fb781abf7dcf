"""Analyst views over the marts.

Each view is a projection or a top-k read of one mart. Views that need no
rank read the mart's `*_measures` form, so they never sort the whole mart;
views that list ranked rows read the ranked mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_by_rank(mart: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows with rank 1..k; ranks are gap-free, so this is a filter, not a sort."""
    return mart.where(F.col(rank_col) <= F.lit(k))


def preview_time(time_mart: DataFrame, k: int = 10) -> DataFrame:
    """The first k months, the undated row counting as earliest."""
    return time_mart.orderBy(F.col("month_start").asc_nulls_first()).limit(k)


def preview_quality(quality_mart: DataFrame, k: int = 10) -> DataFrame:
    return top_by_rank(quality_mart, "highest_rating_rank", k)


def vw_product_category_revenue(product_mart: DataFrame) -> DataFrame:
    return product_mart.select("product_category", "category_revenue").distinct()


def vw_product_rating_reviews(product_mart: DataFrame) -> DataFrame:
    return product_mart.select("product_key", "product_name", "avg_rating", "total_reviews")


def vw_customer_country_distribution(customer_mart: DataFrame) -> DataFrame:
    return customer_mart.select("customer_country", "country_customer_count", "country_total_spent").distinct()


def vw_customer_avg_check(customer_mart: DataFrame) -> DataFrame:
    return customer_mart.select("customer_key", "customer_full_name", "avg_check")


def vw_time_monthly_yearly_trends(time_mart: DataFrame) -> DataFrame:
    return time_mart.select("year_number", "month_number", "month_start", "monthly_revenue", "yearly_revenue")


def vw_time_revenue_comparison(time_mart: DataFrame) -> DataFrame:
    return time_mart.select(
        "month_start", "monthly_revenue", "previous_month_revenue", "previous_year_same_month_revenue"
    )


def vw_time_avg_order_size(time_mart: DataFrame) -> DataFrame:
    return time_mart.select("month_start", "avg_order_size")


def vw_store_city_country_distribution(store_mart: DataFrame) -> DataFrame:
    return store_mart.select("store_city", "store_country", "city_revenue", "country_revenue").distinct()


def vw_store_avg_check(store_mart: DataFrame) -> DataFrame:
    return store_mart.select("store_key", "store_name", "avg_check")


def vw_supplier_avg_product_price(supplier_mart: DataFrame) -> DataFrame:
    return supplier_mart.select("supplier_key", "supplier_name", "avg_product_price")


def vw_supplier_country_distribution(supplier_mart: DataFrame) -> DataFrame:
    return supplier_mart.select("supplier_country", "supplier_country_revenue").distinct()


def vw_quality_highest_rated_products(quality_mart: DataFrame, k: int = 10) -> DataFrame:
    return top_by_rank(quality_mart, "highest_rating_rank", k)


def vw_quality_lowest_rated_products(quality_mart: DataFrame, k: int = 10) -> DataFrame:
    return top_by_rank(quality_mart, "lowest_rating_rank", k)


def vw_quality_most_reviewed_products(quality_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most reviews over their sales; a top-k read, no full sort."""
    return quality_mart.orderBy(F.col("review_count").desc_nulls_last(), F.col("product_key").asc()).limit(k)


def vw_quality_rating_sales_correlation(quality_mart: DataFrame) -> DataFrame:
    """The correlation the quality mart carries on every row, once."""
    return quality_mart.select("rating_sales_correlation").distinct()
