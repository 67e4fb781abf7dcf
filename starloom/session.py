"""Session helpers: where reliable checkpoints go, and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Copies written inside the innermost `removing_copies` block; None outside of any.
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext (set by `spark.checkpoint.dir` or
    `setCheckpointDir`). On a cluster it must be set to a shared, reliable
    path: a folder on one machine does not survive the loss of that machine.
    Only a local-mode session without one gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-checkpoints-"))
    else:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared, reliable path "
            "(or call sparkContext.setCheckpointDir) before running the job"
        )
    return sc.getCheckpointDir()


def local_session(
    app_name: str = "starloom", cores: int | str = "*", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A single-machine session with adaptive execution, UTC time and no web UI.

    The plans of the 50-field records are wide; the driver gets enough heap
    to optimize them (this only takes effect if no JVM is running yet).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as Parquet in the checkpoint folder and return it read back.

    This cuts the lineage like `checkpoint()`, but computes the frame once
    (an eager RDD checkpoint computes it twice unless cached), stores it
    columnar and compressed, and lets later reads prune columns and push
    filters into the scan. Copies are large and short-lived, so they are
    compressed more than tables usually are.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    copies = _copies.get()
    if copies is not None:
        copies.append(path)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def removing_copies(spark: SparkSession) -> Iterator[None]:
    """Remove all that `materialize` writes inside the block when it ends; by then, results must be stored elsewhere.

    Threads started inside take part if they run in a copy of the context.
    """
    copies: list[str] = []
    outer = _copies.set(copies)
    try:
        yield
    finally:
        _copies.reset(outer)
        for path in copies:
            remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
