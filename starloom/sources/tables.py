"""Reading the landed tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table `name` stored as `<root>/<name>.parquet`."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))
