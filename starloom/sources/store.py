"""Publishing tables as versioned Parquet folders.

A table lives at `<root>/<name>/` and each publish writes a new version
folder `<root>/<name>/v<time>-<id>/`. Spark's file committer writes
`_SUCCESS` only when the whole job has committed, and readers take the
newest version that has it. A failed or interrupted publish therefore leaves
the previous version readable, and a reader never sees half a table.

Tables that belong together are written under one set version. They become
current together, when a small table that names them all is committed.
Old versions are kept; pruning them is left to the operator's retention
policy, since the library only removes what it wrote in the same run (see
`drop_earlier_versions`).

Paths go through Hadoop's FileSystem API, so the same code works on a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.session import checkpoint_dir, remove_folder

SETS, SET_MARK = "published_sets", "-set"
# Version folders that this process has written.
_written: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder name inside the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def new_version() -> str:
    """A folder name that sorts after those of earlier versions."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def new_set_version() -> str:
    """As `new_version`, for tables that are current only once `commit_set` has named them."""
    return new_version() + SET_MARK


def commit_set(spark: SparkSession, root: str, names: Sequence[str], version: str) -> None:
    """Make this version of all named tables the current one, in a single step."""
    rows = spark.createDataFrame([(name, version) for name in names], "table_name string, version string")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{SETS}/{version}")


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Newest committed version folder of a table, or None."""
    return next(_committed_versions(spark, root, name), None)


def _committed_versions(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Folders of the committed versions of a table, newest first."""
    root = root.rstrip("/")
    fs, base = _fs(spark, f"{root}/{name}")
    jvm = spark.sparkContext._jvm
    for v in _versions(spark, root, name):
        marker = f"{root}/{SETS}/{v}" if v.endswith(SET_MARK) else f"{base}/{v}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{marker}/_SUCCESS")):
            yield f"{root}/{name}/{v}"


def _versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Names of all version folders of a table, newest first, those of stopped writes included."""
    fs, base = _fs(spark, f"{root}/{name}")
    if not fs.exists(base):
        return []
    folders = (s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory())
    return sorted((f for f in folders if f.startswith("v")), reverse=True)


def drop_earlier_versions(spark: SparkSession, root: str, names: Sequence[str]) -> list[str]:
    """Remove every version of the tables but the current one, as far as this process wrote it; returns the folders left.

    No other job may be writing these tables.
    """
    root, left = root.rstrip("/"), []
    for name in names:
        current = current_version(spark, root, name)
        for path in (f"{root}/{name}/{v}" for v in _versions(spark, root, name)):
            if path in _written and path != current:
                remove_folder(spark, path)
                _written.discard(path)
            elif path != current:
                left.append(path)
    return left


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has no committed version under {root}")
    return spark.read.parquet(path)


def read_set(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The tables as one set left them, the newest that holds them; later sets cannot mix in while they are opened."""
    path = current_version(spark, root, names[0])
    if path is None:
        raise FileNotFoundError(f"table {names[0]} has no committed version under {root}")
    version = path.rsplit("/", 1)[1]
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}/{version}") for name in names}


def publish(
    df: DataFrame,
    root: str,
    name: str,
    sort_by: Sequence[Column | str] | None = None,
    version: str | None = None,
) -> DataFrame:
    """Write `df` as the new current version of table `name`; returns the table read back.

    With `sort_by`, rows are range-partitioned and sorted on it, so the
    write stays parallel and the part files hold consecutive key ranges.
    Tables that belong together share a `version`; see `new_set_version`.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/{version or new_version()}"
    out = df
    if sort_by:
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    _written.add(path)
    out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
