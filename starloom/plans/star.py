"""First job: landed sale records -> raw table -> typed records -> star schema.

The plan, per table:

* raw_landing: CSV lines once each, every field trimmed (spaces only) with
  empty text as NULL, numbered 1..N by (source_file, source_line).
* typed records: 8 integer, 4 double and 3 date fields parsed leniently.
* business keys: SHA-256 of each entity's typed attribute tuple.
* five entity dimensions: one row per business key, numbered in key order.
* dim_date: one row per distinct sale date.
* fact_sales: one row per raw record with six dimension keys.

`Star` builds these lazily and materializes each shared intermediate once
with a reliable checkpoint, so a query that needs the fact does not rescan
and re-deduplicate the landed records for every dimension it joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import (
    business_key,
    clean_text,
    date_key,
    lenient_double,
    lenient_int,
    strict_mdy_date,
)
from starloom.operators.lines import distinct_lines
from starloom.operators.numbering import number_in_buckets
from starloom.session import materialize
from starloom.schema import (
    DATE_FIELDS,
    DIMENSIONS,
    DOUBLE_FIELDS,
    INTEGER_FIELDS,
    LINEAGE_FIELDS,
    SOURCE_FIELDS,
    Dimension,
)
from starloom.sources.landing import csv_records

# Hex digits of the business key that pick its numbering bucket (16^3 buckets).
KEY_PREFIX_DIGITS = 3


def clean_records(records: DataFrame) -> DataFrame:
    """Trim the source fields (spaces only) and turn empty text into NULL; other columns pass through."""
    return records.select(*[clean_text(c).alias(c) if c in SOURCE_FIELDS else F.col(c) for c in records.columns])


def number_lines(lines: DataFrame, name: str = "raw_sale_key") -> DataFrame:
    """Keep one copy of each (source_file, source_line) and number lines 1..N in that order."""
    return distinct_lines(lines, name)


def ingest_sequence(sale_records: DataFrame) -> DataFrame:
    """source_file, source_line and raw_sale_key for every CSV line."""
    lines = csv_records(sale_records).select(*LINEAGE_FIELDS)
    return number_lines(lines).select(*LINEAGE_FIELDS, "raw_sale_key")


def raw_landing(sale_records: DataFrame, with_lineage: bool = False) -> DataFrame:
    """The raw table: raw_sale_key then the 50 cleaned, still untyped fields.

    Repeated reads of a line are identical, so they are dropped before cleaning.
    """
    numbered = clean_records(number_lines(csv_records(sale_records)))
    lineage = LINEAGE_FIELDS if with_lineage else []
    return numbered.select("raw_sale_key", *lineage, *SOURCE_FIELDS)


def typed(field: str) -> Column:
    """A cleaned source field as its type; other columns as they are."""
    if field in INTEGER_FIELDS:
        return lenient_int(field).alias(field)
    if field in DOUBLE_FIELDS:
        return lenient_double(field).alias(field)
    if field in DATE_FIELDS:
        return strict_mdy_date(field).alias(field)
    return F.col(field)


def typed_records(cleaned: DataFrame) -> DataFrame:
    """The same columns, source fields typed; no row is dropped."""
    return cleaned.select(*[typed(c) for c in cleaned.columns])


def with_business_keys(typed: DataFrame) -> DataFrame:
    """Add `<entity>_bk` for the five entities."""
    return typed.withColumns({d.business_key: business_key(d.attributes) for d in DIMENSIONS})


def keyed_lines(sale_records: DataFrame) -> DataFrame:
    """Typed CSV lines with their business keys, repeated reads included.

    A dimension is the set of distinct attribute tuples, which repeated
    reads do not change, so dimensions skip de-duplicating the lines.
    """
    return with_business_keys(typed_records(clean_records(csv_records(sale_records))))


def sales(sale_records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of every sale, each line once: business keys, date key, measures.

    Only the fields that these columns need are read, and only the columns
    themselves are shuffled.
    """
    lines = keyed_lines(sale_records).withColumn("date_key", date_key("sale_date"))
    return lines.select(*LINEAGE_FIELDS, *columns).distinct().select(*columns)


def business_keys(keyed: DataFrame) -> DataFrame:
    return keyed.select("raw_sale_key", *[d.business_key for d in DIMENSIONS])


def build_dimension(keyed: DataFrame, dim: Dimension) -> DataFrame:
    """One row per business key, numbered 1..N in ascending key order.

    Distinct tuples are found first with a hash aggregate that combines
    map-side, so repeated entities (a popular product) shrink before the
    shuffle. Different tuples can share a key only through unescaped
    separators; the smallest tuple (attributes in order, NULL first) is kept.
    """
    bk, attrs = dim.business_key, list(dim.attributes)
    # Hex digits, since every bucket has to hold consecutive keys.
    tuples = distinct_tuples(keyed, dim).withColumn("_bucket", F.substring(F.hex(bk), 1, KEY_PREFIX_DIGITS))
    survivors = (
        tuples.repartition("_bucket")
        .groupBy("_bucket", bk)
        .agg(F.min(F.struct(*attrs)).alias("_tuple"))
        .select("_bucket", bk, *[F.col(f"_tuple.{a}").alias(a) for a in attrs])
    )
    numbered = number_in_buckets(survivors, ["_bucket"], [F.col(bk).asc()], dim.surrogate_key, bounded_buckets=True)
    return numbered.select(dim.surrogate_key, *attrs, F.lower(F.hex(bk)).alias(bk))


def distinct_tuples(typed: DataFrame, dim: Dimension) -> DataFrame:
    """The different attribute tuples of an entity with their business keys as 32 bytes, written once.

    Keys follow from the attributes, so they are computed for what is left, and
    never shuffled with every sale. The numbering joins the tuples with
    their bucket counts; planning that over the typing of fifty fields would be slow.
    """
    bk, attrs = dim.business_key, list(dim.attributes)
    # Spark groups -0.0 with 0.0, but their texts differ, and so do the keys.
    signs = {a: f"_negative_{a}" for a in attrs if a in DOUBLE_FIELDS}
    distinct = typed.select(*attrs, *[(F.col(a).cast("string") == "-0.0").alias(sign) for a, sign in signs.items()]).distinct()
    signed = distinct.select(*[F.when(F.col(signs[a]), F.lit(-0.0)).otherwise(F.col(a)).alias(a) if a in signs else a for a in attrs])
    unsigned = [F.when(F.col(a) == 0, F.lit(0.0)).otherwise(F.col(a)).alias(a) if a in signs else a for a in attrs]
    return materialize(signed.select(F.unhex(business_key(attrs)).alias(bk), *unsigned), dim.table)


def entities(keyed: DataFrame, dim: Dimension) -> DataFrame:
    """As `build_dimension`, with the business key itself as surrogate key, for reads that number only a few rows."""
    bk, attrs = dim.business_key, list(dim.attributes)
    survivors = distinct_tuples(keyed, dim).groupBy(bk).agg(F.min(F.struct(*attrs)).alias("_tuple"))
    text = F.lower(F.hex(bk))
    return survivors.select(text.alias(dim.surrogate_key), "_tuple.*", text.alias(bk))


def short_key(table: DataFrame, dim: Dimension) -> Column:
    """The first 128 bits of a business key, to join by: a quarter of its text, and no less one entity's own."""
    if table.schema[dim.business_key].dataType == T.BinaryType():
        return F.col(dim.business_key)
    return F.unhex(F.substring(dim.business_key, 1, 32))


def date_dimension(typed: DataFrame) -> DataFrame:
    """One row per distinct non-NULL sale date with calendar attributes; gaps are not filled."""
    dates = typed.select("sale_date").where(F.col("sale_date").isNotNull()).distinct()
    d = F.col("sale_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("sale_date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        F.weekofyear(d).alias("week_of_year"),
    )


# What the fact and the joined sales need of a record besides the attributes of its entities.
SALE_COLUMNS = [
    "raw_sale_key",
    "source_row_id",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_date",
    "sale_quantity",
    "sale_total_price",
    *[d.business_key for d in DIMENSIONS],
]

FACT_COLUMNS = [
    "fact_sale_key",
    "raw_sale_key",
    "source_row_id",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "customer_key",
    "seller_key",
    "product_key",
    "store_key",
    "supplier_key",
    "date_key",
    "sale_quantity",
    "sale_total_price",
    "loaded_at",
]


def narrow_sales(keyed: DataFrame) -> DataFrame:
    """Copy of the records for dates, fact and joined sales, written once: no attributes, and business keys in their short form."""
    short = {d.business_key: short_key(keyed, d) for d in DIMENSIONS}
    return materialize(keyed.select(*[short[c].alias(c) if c in short else c for c in SALE_COLUMNS]), "keyed-sales")


def fact_sales(keyed: DataFrame, dims: dict[str, DataFrame], loaded_at: Column | None = None) -> DataFrame:
    """One row per raw record: source ids, six dimension keys, the two measures.

    Surrogate keys come from left joins on the business keys; the date key is
    computed from the date itself, which is what the date dimension's join
    would return. Each join sees only the sale's key and one business key, in
    its short form; sales are put together from the results at the end.
    Otherwise every join would shuffle the business keys of all later ones.
    """
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    fact = keyed.drop(*[d.business_key for d in DIMENSIONS])
    for d in DIMENSIONS:
        lookup = dims[d.entity].select(short_key(dims[d.entity], d).alias("_bk"), d.surrogate_key)
        sales_of = keyed.select("raw_sale_key", short_key(keyed, d).alias("_bk"))
        fact = fact.join(sales_of.join(lookup, "_bk").select("raw_sale_key", d.surrogate_key), "raw_sale_key", "left")
    return fact.select(
        F.col("raw_sale_key").alias("fact_sale_key"),
        "raw_sale_key",
        "source_row_id",
        "sale_customer_id",
        "sale_seller_id",
        "sale_product_id",
        *[d.surrogate_key for d in DIMENSIONS],
        date_key("sale_date").alias("date_key"),
        "sale_quantity",
        "sale_total_price",
        stamp.cast("timestamp").alias("loaded_at"),
    )


STAR_JOIN_COLUMNS = [
    "fact_sale_key",
    "sale_date",
    "year_number",
    "month_number",
    "customer_key",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_country",
    "product_key",
    "product_name",
    "product_category",
    "product_price",
    "product_rating",
    "product_reviews",
    "store_key",
    "store_name",
    "store_city",
    "store_country",
    "supplier_key",
    "supplier_name",
    "supplier_country",
    "sale_quantity",
    "sale_total_price",
]


def star_join(keyed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every sale widened with its date, customer, product, store and supplier.

    One fact row belongs to each record, so the records are joined with each
    dimension once, by business key in its short form, as each join shuffles
    the keys of all later ones; calendar values follow from the date.
    """
    joined = [d for d in DIMENSIONS if d.entity != "seller"]
    wide = keyed.select(
        F.col("raw_sale_key").alias("fact_sale_key"),
        "sale_date",
        F.year("sale_date").alias("year_number"),
        F.month("sale_date").alias("month_number"),
        "sale_quantity",
        "sale_total_price",
        *[short_key(keyed, d).alias(d.business_key) for d in joined],
    )
    for d in joined:
        wanted = [c for c in STAR_JOIN_COLUMNS if c.startswith(f"{d.entity}_")]
        wide = wide.join(dims[d.entity].select(short_key(dims[d.entity], d).alias(d.business_key), *wanted), on=d.business_key, how="left")
    return wide.select(*STAR_JOIN_COLUMNS)


class Star:
    """The star schema of one load, built lazily from the landed sale records.

    The keyed sales (ids, date, measures and the five business keys, but no
    attributes) are written once to the checkpoint folder for the fact and the
    dates. Each dimension reads its own columns of the landed records.
    """

    def __init__(self, sale_records: DataFrame, loaded_at: Column | None = None):
        self._sale_records = sale_records
        self._loaded_at = loaded_at

    @cached_property
    def raw(self) -> DataFrame:
        return raw_landing(self._sale_records)

    @cached_property
    def keyed(self) -> DataFrame:
        return narrow_sales(with_business_keys(typed_records(self.raw)))

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        """The five dimensions, numbered and written by parallel driver threads."""
        lines = keyed_lines(self._sale_records)
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            built = pool.map(lambda d: materialize(build_dimension(lines, d), d.table), DIMENSIONS)
            return {d.entity: df for d, df in zip(DIMENSIONS, built)}

    def dimension(self, dim: Dimension) -> DataFrame:
        return self.dims[dim.entity]

    @cached_property
    def dim_date(self) -> DataFrame:
        return date_dimension(self.keyed)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_sales(self.keyed, self.dims, self._loaded_at)

    def sales(self) -> DataFrame:
        return star_join(self.keyed, self.dims)

    def tables(self) -> dict[str, DataFrame]:
        dims = self.dims
        out = {d.table: dims[d.entity] for d in DIMENSIONS}
        out["dim_date"] = self.dim_date
        out["fact_sales"] = self.fact
        return out
