"""Relational databases over JDBC: parallel range reads and batched writes.

Reads split a numeric key range over `partitions` concurrent queries
(`partitionColumn`, `lowerBound`, `upperBound`, `numPartitions`); the bounds
come from one MIN/MAX query on the table, so every row lands in exactly one
split and rows outside the bounds still fall into the first or last split.
Writes insert in batches from every partition of the frame, with a cap on
concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = 1000,
    max_connections: int = 8,
) -> None:
    """Write `df` to `table`: `overwrite` replaces it, `append` adds rows to it."""
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str] | None = None) -> tuple[int, int]:
    """MIN and MAX of `key`, computed by the database."""
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    row = reader.load().first()
    return int(row[0] or 0), int(row[1] or 0)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read `table` split into `partitions` ranges of the numeric column `key`."""
    lo, hi = key_bounds(spark, url, table, key, properties)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", lo)
        .option("upperBound", hi + 1)
        .option("numPartitions", max(1, partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
