"""Group subtotals attached back to detail rows.

A window partitioned by a low-cardinality column (category, country) runs
in as many tasks as there are groups, and one popular group lands in one
task. Instead the subtotal is aggregated (partial sums combine map-side)
and joined back with a NULL-safe equality, so NULL forms its own group as
it does in a window. The subtotal table has one row per group; Spark
broadcasts it when it is small and falls back to a sort-merge join with
adaptive skew splitting when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_subtotal(df: DataFrame, group_cols: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add `name` = aggregate `value` over rows sharing `group_cols` (NULL equals NULL)."""
    renamed = {c: f"_g_{c}" for c in group_cols}
    totals = df.groupBy(*group_cols).agg(value.alias(name))
    totals = totals.select(*[F.col(c).alias(renamed[c]) for c in group_cols], name)
    cond = None
    for c in group_cols:
        clause = df[c].eqNullSafe(totals[renamed[c]])
        cond = clause if cond is None else cond & clause
    return df.join(totals, on=cond, how="left").drop(*renamed.values())
