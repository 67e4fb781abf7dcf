"""Gap-free numbering (1..N) without moving all rows into one task.

A global `row_number()` over an unpartitioned window sorts every row in a
single task. Both operators here split the work:

* `number_in_buckets` — the caller supplies bucket columns whose ascending
  order is a prefix of the numbering order (the first hex digits of a hash,
  or a file and a block of its lines). Rows are counted per bucket, the
  counts become offsets by a running sum over the (small) count table, and
  each bucket is numbered on its own: key = offset + row_number in bucket.
* `rank_rows` — for an arbitrary total order (measures descending, key
  ascending). Rows are range-partitioned by the order itself (Spark samples
  the full sort key, so a popular leading value is split by the tie
  breakers), sorted within partitions and saved with a reliable checkpoint,
  so the partition layout is fixed. Counts per partition give the offsets.

Both are deterministic: the result does not depend on input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

# Bits of monotonically_increasing_id() that hold the row position.
_POSITION_BITS = 33


def bucket_offsets(counts: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Per bucket, the total `_rows` of all earlier buckets (`_offset`).

    A running sum over the count table, which has one row per bucket. With
    several bucket columns it runs within each value of the first ones, and
    over their totals, so that no task needs the counts of all buckets.
    """
    *outer, last = bucket_cols
    running = Window.partitionBy(*outer).orderBy(F.col(last).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = counts.select(*bucket_cols, (F.sum("_rows").over(running) - F.col("_rows")).alias("_offset"))
    if not outer:
        return within
    before = bucket_offsets(counts.groupBy(*outer).agg(F.sum("_rows").alias("_rows")), outer).withColumnRenamed("_offset", "_before")
    return within.join(before, on=outer).select(*bucket_cols, (F.col("_offset") + F.col("_before")).alias("_offset"))


def number_in_buckets(
    df: DataFrame,
    bucket_cols: Sequence[str],
    order: Sequence[Column],
    name: str,
    bounded_buckets: bool = False,
) -> DataFrame:
    """Add `name` = 1..N in the order (bucket_cols ascending, then `order`).

    `bucket_cols` must be non-NULL. When `bounded_buckets` is true the caller
    guarantees a small fixed number of buckets (for example 4,096 hash
    prefixes), and the offset table is broadcast; otherwise Spark picks the
    join from the measured size.
    """
    # Rows of a NULL bucket would be counted but not joined.
    not_null = None
    for c in bucket_cols:
        cond = F.col(c).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    df = df.where(not_null)
    counts = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = bucket_offsets(counts, bucket_cols)
    if bounded_buckets:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(*bucket_cols).orderBy(*order)
    return (
        df.join(offsets, on=list(bucket_cols), how="inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_offset")
    )


def rank_rows(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add `name` = 1..N following `order`, which must be a total order (end on a unique key).

    Rows are range-partitioned on the order and sorted within partitions;
    each row's partition and position are recorded in that same pass and the
    result is written once to the checkpoint folder, so the later count and
    offset steps read fixed values rather than a recomputed layout.
    """
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small frame; merged ranges are still in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    pos = F.col("_pos")
    staged = materialize(
        ranged.sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .select(
            *df.columns,
            F.shiftright(pos, _POSITION_BITS).alias("_part"),
            pos.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_idx"),
        ),
        "ranked",
    )
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the staged frame: bounded by the shuffle width.
    offsets = F.broadcast(bucket_offsets(counts, ["_part"]))
    return staged.join(offsets, on="_part", how="inner").select(
        *df.columns,
        (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("long").alias(name),
    )
