"""Embedding vectors in DataFrames: which are usable, how they get into numpy, and comparing them in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of either side that one task compares at once.
MEMBERS_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 4096


def usable_vectors(embeddings: DataFrame, key: str, column: str) -> DataFrame:
    """id and vector (doubles) of the rows whose vector can be compared.

    Left out are vectors that are null, zero or hold null or non-finite components.
    """
    value = F.col("vector")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall(value, finite) & F.exists(value, lambda x: x != 0)
    )


def by_length(vectors: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """The vectors of each length and their number. Only vectors of equal length can be compared; a table holds few lengths."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()
    for length, rows in lengths:
        yield (vectors.where(F.size("vector") == length) if len(lengths) > 1 else vectors), rows


def to_matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """A column of equally long vectors without nulls as a matrix of `rows` rows."""
    if not rows:
        return np.zeros((0, 0))
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of vectors."""
    edges = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(matrix.ravel()))


def sample_vectors(vectors: DataFrame, total: int, rows: int) -> np.ndarray:
    """About `rows` vectors, chosen by a hash of their content, in a fixed order."""
    slots = 1 << 30
    slot = F.pmod(F.xxhash64("vector"), F.lit(slots))
    table = vectors.where(slot < int(slots * min(1.0, rows / max(1, total)))).select("vector").toArrow()
    matrix = to_matrix(table["vector"], table.num_rows)
    return matrix[np.lexsort(matrix.T)] if len(matrix) else matrix


def in_blocks(members: DataFrame, queries: DataFrame, group: str):
    """Both sides cogrouped so that every query meets every member of its group in exactly one block.

    Large groups are cut by a hash of `id` on both sides, so no block holds much more
    than `MEMBERS_PER_BLOCK` members and `QUERIES_PER_BLOCK` queries, however many rows share a group.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("members")).join(
        queries.groupBy(group).agg(F.count(F.lit(1)).alias("queries")), group
    )
    parts = F.broadcast(  # one row for each group; callers bound their number
        sizes.select(
            group,
            F.ceil(F.col("members") / MEMBERS_PER_BLOCK).alias("member_parts"),
            F.ceil(F.col("queries") / QUERIES_PER_BLOCK).alias("query_parts"),
        )
    )
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    block = [group, "member_part", "query_part"]
    left = members.join(parts, group).withColumn("member_part", own("member_parts")).withColumn("query_part", every("query_parts"))
    right = queries.join(parts, group).withColumn("query_part", own("query_parts")).withColumn("member_part", every("member_parts"))
    drop = ["member_parts", "query_parts"]
    return left.drop(*drop).groupBy(*block).cogroup(right.drop(*drop).groupBy(*block))


def fit_centres(points: np.ndarray, count: int, steps: int = 12, seed: int = 0) -> np.ndarray:
    """k-means centres. A centre that loses all its points restarts at the point worst served."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(steps):
        distance = (centres**2).sum(1) - 2 * points @ centres.T
        nearest = distance.argmin(1)
        served = distance[np.arange(len(points)), nearest] + (points**2).sum(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        full = sizes > 0
        centres[full] = sums[full] / sizes[full, None]
        centres[~full] = points[np.argsort(-served, kind="stable")[: (~full).sum()]]
    return centres
