"""Mixing the sources of a corpus to target weights by systematic sampling.

Every document of a source is expected to appear `target / source size`
times. The expected copies are summed up along the documents of the source,
shifted by one random offset, and a document appears once for every integer
that the running sum passes on it. Documents are lined up by size, so the
words taken come close to the target even when few documents hold most of
the words.

The running sum is a rank times a constant. Ranks are counted inside small
groups (source, size class, hash bucket) and shifted by the number of
documents in earlier groups, so no source, however large, is sorted in one
task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Size classes per doubling of the size: neighbours in rank differ by at most 9 percent.
_CLASSES_PER_DOUBLING = 8
_LEAST_BUCKETS = 64
_ROWS_PER_BUCKET = 2_000_000


def word_count(text: str = "text"):
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split `total` by weight, no part above `most` times its size.

    What a full part cannot take goes to the others by their weights, until
    no part is above its limit. If all parts are full, the rest is not shared.
    """
    targets = [0.0] * len(sizes)
    open_parts = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    left = float(total)
    while open_parts:
        weight = sum(weights[i] for i in open_parts)
        full = [i for i in open_parts if left * weights[i] / weight >= most * sizes[i]]
        if not full:
            for i in open_parts:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_parts = [i for i in open_parts if i not in full]
    return targets


def plan_copies(
    documents: DataFrame,
    keep: Sequence[str],
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Per document: `document` (a struct of the columns `keep`) and how often the mix takes it.

    `documents` needs the columns text and source. Sources in code point
    order, null last, get `weights` in turn; together they take `share` times
    the words of the corpus, none more than `most` times its own. Adds size,
    source_size, target and copies. A document without words is taken like any other
    and adds no words; a source without words has the target 0. Equal rows
    count as separate documents. The result is the same on every run.
    """
    # Columns that are never null spare the joins a filter, which would count all words again.
    level = F.coalesce(F.floor(F.log2("size") * _CLASSES_PER_DOUBLING).cast("int"), F.lit(-1))
    sized = documents.select(
        F.struct(*keep).alias("document"), F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("name"), word_count().alias("size")
    )
    buckets = max(_LEAST_BUCKETS, math.ceil(documents.count() / _ROWS_PER_BUCKET))
    # Without nulls, numbering and joining the groups need the same partitioning, so whole documents are shuffled once.
    source, group = ["named", "name"], ["named", "name", "level", "bucket"]
    bucket = F.coalesce(F.pmod(F.xxhash64("document"), F.lit(buckets)).cast("int"), F.lit(0))
    grouped = sized.select("*", level.alias("level"), bucket.alias("bucket"))
    counts = materialize(grouped.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")), "mix-groups")

    # Sources are few by nature: each has a weight in the mix.
    sources = counts.groupBy(*source).agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (not r["named"], r["name"]))
    sizes = [r["size"] for r in sources]
    turn = [float(weights[i % len(weights)]) for i in range(len(sources))]
    targets = share_out(sizes, turn, share * sum(sizes), most)
    rates = documents.sparkSession.createDataFrame(
        [(r["named"], r["name"], s, t, t / s if s else 0.0) for r, s, t in zip(sources, sizes, targets, strict=True)],
        "named boolean, name string, source_size long, target double, rate double",
    )

    earlier = Window.partitionBy(*source).orderBy("level", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))

    in_group = Window.partitionBy(*group).orderBy("size", "document")
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    passed = lambda rank: F.floor(offset + rank * F.col("rate"))
    return (
        grouped.withColumn("place", F.row_number().over(in_group))
        .join(starts, group)
        .join(F.broadcast(rates), source)
        .withColumn("rank", F.col("start") + F.col("place"))
        # Rounding of the running sum must not add a copy beyond the expected number rounded up.
        .withColumn("copies", F.least(passed(F.col("rank")) - passed(F.col("rank") - 1), F.ceil("rate")).cast("long"))
        .select("document", "size", "source_size", "target", "copies")
    )


def mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns.

    Options and the treatment of nulls and repeated rows are those of `plan_copies`.
    """
    planned = plan_copies(documents, documents.columns, **options).where(F.col("copies") > 0)
    return planned.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
