"""Rank of a value among its segment: the share of the segment's values at or below it.

Null values get a null rank and are left out of the other values' denominators;
equal values share the higher rank (``cume_dist`` semantics).

``exact`` (default)
    Counts the totals in ranges of a segment and adds the counts of the ranges before
    (see ``segments``), so a segment of any size is ranked by many tasks.

``approx``
    The rank read from a per-segment sketch: within ``1 / accuracy`` of the exact
    rank, order-preserving and equal for equal values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.operators.segments import join_on_keys, with_running_total


def cume_dist_within(df: DataFrame, keys: Sequence[str], value: str, out_col: str = "cumedist_pct",
                     method: str = "exact", accuracy: int = 10000) -> DataFrame:
    """Add ``out_col``: the share of the segment's non-null values that are <= this value."""
    keys = list(keys)
    if method == "exact":
        counted = df.withColumn("__one", col_ref(value).isNotNull().cast("long"))
        return with_running_total(counted, keys, value, "__one", "__at_most", "__valued") \
            .withColumn(out_col, F.when(col_ref(value).isNotNull(), F.col("__at_most") / F.col("__valued"))) \
            .drop("__one", "__at_most", "__valued")
    if method == "approx":
        return _approx_cume_dist(df, keys, value, out_col, accuracy)
    raise ValueError(f"unknown rank method {method!r}")


def _approx_cume_dist(df: DataFrame, keys: list[str], value: str, out_col: str,
                      accuracy: int) -> DataFrame:
    """Rank from a per-segment grid of sketch quantiles (error within about 1 / accuracy + grid step)."""
    grid = 1000
    probs = [i / grid for i in range(1, grid + 1)]
    v = col_ref(value)
    sketch = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.array_sort(F.percentile_approx(v.cast("double"), probs, accuracy)).alias("__grid"))
    joined = join_on_keys(df, sketch, keys, "left")
    depth = (grid - 1).bit_length()
    padded = F.concat(F.col("__grid"), F.array_repeat(F.lit(float("inf")), (1 << depth) - 1 - grid))
    # Equal values get equal ranks: the rank is the grid share at or below the value.
    at_or_below = F.aggregate(
        F.array(*[F.lit(1 << j) for j in range(depth - 1, -1, -1)]), F.lit(0),
        lambda acc, step: acc + F.when(v.cast("double") >= F.element_at(padded, acc + step), step)
        .otherwise(0))
    rank = F.greatest(F.least(at_or_below, F.lit(grid)), F.lit(1)) / F.lit(float(grid))
    return joined.withColumn(out_col, F.when(v.isNotNull(), rank)).drop("__grid")
