"""Exact and approximate quantiles per segment, computed without gathering a segment in one place.

Exact quantiles are of type 7: linear interpolation at the zero-based position ``(n - 1) * p``. They
come from a histogram with one row per (segment, value), whatever the size of the input, so a value
that half the rows share is one row with a count:

1. Values are placed in ranges (see ``segments``) and counted per range, which tells the few ranges
   that hold a needed position.
2. Only the values of those ranges are sorted, each range by itself.

Null and NaN are skipped and infinities take part. A segment with no value gets a null array.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref, nan_to_null
from pricelens.operators.segments import join_on_keys, range_of, range_totals


def value_counts(df: DataFrame, keys: Sequence[str], value: str | Column) -> DataFrame:
    """The histogram of a measure: keys, ``__v`` and its number of rows ``__w``; NaN counts as null."""
    v = nan_to_null((col_ref(value) if isinstance(value, str) else value).cast("double"))
    # Adding 0.0 makes -0.0 and 0.0 one value.
    return df.select(*[col_ref(k) for k in keys], (v + F.lit(0.0)).alias("__v")) \
        .groupBy(*[col_ref(k) for k in keys], "__v").agg(F.count(F.lit(1)).alias("__w"))


def segment_quantiles(df: DataFrame, keys: Sequence[str], value: str | Column, probs: Sequence[float],
                      out_col: str = "quantiles", count_col: str = "n") -> DataFrame:
    """One row per segment: the keys, ``n`` valid values and an array of exact quantiles.

    ``value`` is cleaned here (NaN becomes null); null values are skipped but the
    segment still appears, with ``n = 0`` and a null array.
    """
    return weighted_segment_quantiles(value_counts(df, keys, value), keys, "__v", "__w", probs, out_col, count_col)


def weighted_segment_quantiles(counts: DataFrame, keys: Sequence[str], value: str, weight: str,
                               probs: Sequence[float], out_col: str = "quantiles",
                               count_col: str = "n") -> DataFrame:
    """Exact quantiles from (keys, value, count) rows, as if each value were repeated.

    Null and NaN values are skipped; a segment with none gets ``n = 0`` and a null array.
    """
    kc = [col_ref(k) for k in keys]
    v = nan_to_null(col_ref(value).cast("double"))
    placed = counts.select(*kc, v.alias("__v"), F.when(v.isNotNull(), col_ref(weight).cast("long")).otherwise(0).alias("__w")) \
        .withColumn("__range", range_of(F.col("__v")))

    # The zero-based positions on both sides of each quantile, and the ranges that hold them.
    position = lambda p: (F.col("__all") - 1).cast("double") * p
    targets = F.array(*[F.lit(float(p)) for p in probs])
    positions = F.array_distinct(F.flatten(F.transform(targets, lambda p: F.array(F.floor(position(p)), F.ceil(position(p))))))
    end = F.col("__before") + F.col("__held")
    # A cheap test first, as most ranges hold no position.
    holds_one = functools.reduce(Column.__or__, [(F.ceil(x) >= F.col("__before")) & (F.floor(x) < end)
                                                 for x in (position(F.lit(float(p))) for p in probs)])
    wanted = range_totals(placed, keys, "__w").where(holds_one | (F.col("__all") == 0)).select(
        *kc, "__range", "__before", "__all", F.filter(positions, lambda i: (i >= F.col("__before")) & (i < end)).alias("__need"))

    # A row covers the positions from its running count less its own count on.
    run = Window.partitionBy(*kc, F.col("__range")).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = join_on_keys(placed, wanted, [*keys, "__range"]) \
        .withColumn("__end", F.col("__before") + F.sum("__w").over(run)) \
        .withColumn("__hits", F.filter("__need", lambda i: (i >= F.col("__end") - F.col("__w")) & (i < F.col("__end"))))
    hits = F.flatten(F.collect_list(F.transform("__hits", lambda i: F.struct(i.alias("i"), F.col("__v").alias("v")))))
    solved = found.where((F.size("__hits") > 0) | (F.col("__all") == 0)).groupBy(*kc).agg(
        F.max("__all").alias("__all"), F.map_from_entries(hits).alias("__at"))

    def interpolated(p: Column) -> Column:
        at = position(p)
        low, high = F.floor(at), F.ceil(at)
        a, b = F.try_element_at("__at", low), F.try_element_at("__at", high)
        return F.when((low == high) | (a == b), a).otherwise((high.cast("double") - at) * a + (at - low.cast("double")) * b)

    return solved.select(*kc, F.col("__all").alias(count_col),
                         F.when(F.col("__all") > 0, F.transform(targets, interpolated)).alias(out_col))


def approx_segment_quantiles(df: DataFrame, keys: Sequence[str], value: str | Column,
                             probs: Sequence[float], accuracy: int = 1000,
                             out_col: str = "quantiles", count_col: str = "n") -> DataFrame:
    """Sketch quantiles per segment: each result is a value of the segment whose rank is
    within ``n / accuracy`` of the target. One pass, mergeable buffers of bounded size."""
    v = nan_to_null(col_ref(value) if isinstance(value, str) else value).cast("double")
    return df.select(*[col_ref(k) for k in keys], v.alias("__v")).groupBy(*keys).agg(
        F.count("__v").alias(count_col),
        F.when(F.count("__v") > 0,
               F.percentile_approx("__v", [float(p) for p in probs], accuracy)).alias(out_col))
