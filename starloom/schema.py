"""Column layout of the pet-shop sales warehouse.

Everything that names a column lives here, so the jobs can be read as
operations over these lists rather than over literal column names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 50 fields of one exported sale, in file order. The export may call the
# first one `id`; inside the warehouse it is always `source_row_id`.
SOURCE_FIELDS: list[str] = [
    "source_row_id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
]

# Header names that both land in `source_row_id`.
ROW_ID_ALIASES: tuple[str, ...] = ("id", "source_row_id")

# Fields typed on the way into the star; every other field stays text.
INTEGER_FIELDS: list[str] = [
    "source_row_id",
    "customer_age",
    "product_quantity",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "product_reviews",
]
DOUBLE_FIELDS: list[str] = [
    "product_price",
    "sale_total_price",
    "product_weight",
    "product_rating",
]
DATE_FIELDS: list[str] = ["sale_date", "product_release_date", "product_expiry_date"]

# Where a record came from: file path relative to the landing root and the
# 1-based position of the record in that file.
LINEAGE_FIELDS: list[str] = ["source_file", "source_line"]


@dataclass(frozen=True)
class Dimension:
    """An entity dimension: attribute tuple -> business key -> surrogate key."""

    entity: str
    attributes: tuple[str, ...]
    source_id: str | None = None

    @property
    def business_key(self) -> str:
        return f"{self.entity}_bk"

    @property
    def surrogate_key(self) -> str:
        return f"{self.entity}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.entity}"


CUSTOMER = Dimension(
    "customer",
    (
        "customer_first_name",
        "customer_last_name",
        "customer_age",
        "customer_email",
        "customer_country",
        "customer_postal_code",
        "customer_pet_type",
        "customer_pet_name",
        "customer_pet_breed",
    ),
    "sale_customer_id",
)
SELLER = Dimension(
    "seller",
    (
        "seller_first_name",
        "seller_last_name",
        "seller_email",
        "seller_country",
        "seller_postal_code",
    ),
    "sale_seller_id",
)
PRODUCT = Dimension(
    "product",
    (
        "product_name",
        "product_category",
        "product_price",
        "product_quantity",
        "pet_category",
        "product_weight",
        "product_color",
        "product_size",
        "product_brand",
        "product_material",
        "product_description",
        "product_rating",
        "product_reviews",
        "product_release_date",
        "product_expiry_date",
    ),
    "sale_product_id",
)
STORE = Dimension(
    "store",
    (
        "store_name",
        "store_location",
        "store_city",
        "store_state",
        "store_country",
        "store_phone",
        "store_email",
    ),
)
SUPPLIER = Dimension(
    "supplier",
    (
        "supplier_name",
        "supplier_contact",
        "supplier_email",
        "supplier_phone",
        "supplier_address",
        "supplier_city",
        "supplier_country",
    ),
)

DIMENSIONS: tuple[Dimension, ...] = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)

STAR_TABLES: tuple[str, ...] = (
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "dim_date",
    "fact_sales",
)

MART_TABLES: tuple[str, ...] = (
    "report_product_sales",
    "report_customer_sales",
    "report_time_sales",
    "report_store_sales",
    "report_supplier_sales",
    "report_product_quality",
)


_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def struct_from_text(spec: str) -> T.StructType:
    """Build an all-nullable schema from 'name type, name type' text."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Declared schemas of the six marts, in column order; every column nullable.
MART_SCHEMAS: dict[str, T.StructType] = {
    "report_product_sales": struct_from_text(
        "product_key long, product_name string, product_category string, "
        "total_units_sold long, total_revenue double, order_count long, sales_rank long, "
        "category_revenue double, avg_rating double, total_reviews long"
    ),
    "report_customer_sales": struct_from_text(
        "customer_key long, customer_full_name string, customer_email string, "
        "customer_country string, total_spent double, order_count long, avg_check double, "
        "spending_rank long, country_customer_count long, country_total_spent double"
    ),
    "report_time_sales": struct_from_text(
        "year_number long, month_number long, month_start date, monthly_revenue double, "
        "yearly_revenue double, previous_month_revenue double, "
        "previous_year_same_month_revenue double, avg_order_size double, order_count long"
    ),
    "report_store_sales": struct_from_text(
        "store_key long, store_name string, store_city string, store_country string, "
        "total_revenue double, order_count long, avg_check double, revenue_rank long, "
        "city_revenue double, country_revenue double"
    ),
    "report_supplier_sales": struct_from_text(
        "supplier_key long, supplier_name string, supplier_country string, "
        "total_revenue double, total_units_sold long, avg_product_price double, "
        "order_count long, revenue_rank long, supplier_country_revenue double"
    ),
    "report_product_quality": struct_from_text(
        "product_key long, product_name string, product_category string, avg_rating double, "
        "review_count long, total_units_sold long, highest_rating_rank long, "
        "lowest_rating_rank long, rating_sales_correlation double"
    ),
}

# Sort key each mart is stored in.
MART_SORT_KEYS: dict[str, tuple[str, ...]] = {
    "report_product_sales": ("sales_rank", "product_key"),
    "report_customer_sales": ("spending_rank", "customer_key"),
    "report_time_sales": ("month_start",),
    "report_store_sales": ("revenue_rank", "store_key"),
    "report_supplier_sales": ("revenue_rank", "supplier_key"),
    "report_product_quality": ("highest_rating_rank", "product_key"),
}
