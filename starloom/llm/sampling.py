"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def sample_per_class(labelled: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About `rows` rows of each value of `label`, or all rows of a smaller class.

    Rows are chosen by a hash of `key`, so the choice depends neither on the
    partitioning nor on the run. The class counts that reach the driver are
    one number per label value. Rows without a label or key are left out.
    """
    labelled = labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(_SLOTS))
    chosen: Column = F.lit(False)
    for value, count in sorted(counts.items()):
        share = int(_SLOTS * min(1.0, rows / count))
        chosen = chosen | ((F.col(label) == F.lit(value)) & (slot < F.lit(share)))
    return labelled.where(chosen)
