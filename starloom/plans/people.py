"""One record for each person behind the customers' changing ids, e-mails and addresses."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import add_money, money, round_money, to_double
from starloom.operators.components import connected_components
from starloom.plans.star import raw_landing, typed_records
from starloom.schema import CUSTOMER
from starloom.session import materialize


def _node(kind: str, value: str) -> Column:
    return F.concat(F.lit(kind), F.col(value).cast("string"))


def customer_master(sale_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The master record of every person, and the person_key of every raw_sale_key.

    Records belong together if they share a customer id or an e-mail (A to Z in
    either case), directly or over other records; one with neither stands alone.
    Each attribute comes from the latest record that has it. Records are first
    combined by id and e-mail, so that people with many sales cost no more than
    others when the groups are joined.
    """
    attributes = list(CUSTOMER.attributes)
    records = typed_records(raw_landing(sale_records).select("raw_sale_key", "sale_customer_id", "sale_date", "sale_total_price", *attributes))
    email = F.translate("customer_email", string.ascii_uppercase, string.ascii_lowercase)
    alone = F.when(F.col("sale_customer_id").isNull() & email.isNull(), F.col("raw_sale_key"))
    records = materialize(records.select("*", email.alias("email"), alone.alias("alone")), "customer-records")

    latest = lambda a: F.max(F.when(F.col(a).isNotNull(), F.struct("sale_date", "raw_sale_key", a))).alias(a)
    pairs = records.groupBy("sale_customer_id", "email", "alone").agg(
        F.min("raw_sale_key").alias("person_key"), F.count(F.lit(1)).alias("records"), add_money(money("sale_total_price")).alias("spent"), *map(latest, attributes)
    )
    pairs = materialize(pairs.withColumn("node", F.coalesce(_node("i", "sale_customer_id"), _node("e", "email"), _node("r", "alone"))), "customer-pairs")
    components = connected_components(pairs.select(F.col("node").alias("a"), _node("e", "email").alias("b")).where("b IS NOT NULL"))
    # Nodes without a link to another one are their own component.
    grouped = materialize(pairs.join(components, "node", "left").withColumn("person", F.coalesce("component", "node")), "customer-groups")

    people = grouped.groupBy("person").agg(
        F.min("person_key").alias("person_key"), F.sum("records").alias("records"), add_money("spent").alias("spent"), *[F.max(a).alias(a) for a in attributes]
    )
    names = grouped.groupBy(F.col("person").alias("named")).agg(F.count_distinct("sale_customer_id").alias("source_ids"), F.count_distinct("email").alias("emails"))
    people = materialize(people.join(names, F.col("person") == F.col("named")), "people")
    master = people.select(
        "person_key", "records", "source_ids", "emails", to_double(round_money("spent")).alias("total_spent"), *[F.col(f"{a}.{a}").alias(a) for a in attributes]
    )
    keys = grouped.select(F.col("sale_customer_id").alias("id"), F.col("email").alias("mail"), F.col("alone").alias("single"), "person").join(
        people.select("person", "person_key"), "person"
    )
    same = F.col("sale_customer_id").eqNullSafe(F.col("id")) & F.col("email").eqNullSafe(F.col("mail")) & F.col("alone").eqNullSafe(F.col("single"))
    return master, records.join(keys, same).select("raw_sale_key", "person_key")
