"""Box-plot statistics per category: quartiles, whiskers, outliers and width weight.

Everything but the outlier rows comes from a histogram with one row per (dims, x, value): first
the type-7 quartiles, then, as the whiskers depend on them, outliers and extreme inliers in a
second aggregate. Null, NaN and infinite values are dropped, and a group left with no value gives
no row. Null dimension and category values are groups of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref, finite_or_null, names_of
from pricelens.operators.quantiles import (
    approx_segment_quantiles,
    segment_quantiles,
    value_counts,
    weighted_segment_quantiles,
)
from pricelens.operators.segments import join_on_keys

QUARTILES = [0.25, 0.5, 0.75]
BOX_COLUMNS = ["n", "whisker_low", "q1", "median", "q3", "whisker_high", "n_outliers", "width_weight"]


def _with_fences(quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Name the quartiles and add ``fence_low`` and ``fence_high``; groups without a value are dropped."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.where(F.col("n") > 0).select(
        *[col_ref(k) for k in keys], F.col("n").cast("long").alias("n"), F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3")) \
        .withColumn("fence_low", F.col("q1") - F.lit(1.5) * iqr) \
        .withColumn("fence_high", F.col("q3") + F.lit(1.5) * iqr)


def box_fences(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: n, q1, median, q3 and the fences ``q1 - 1.5 IQR`` and ``q3 + 1.5 IQR``."""
    return _with_fences(segment_quantiles(df, keys, finite_or_null(col_ref(value).cast("double")), QUARTILES), keys)


def grouped_box_stats(df: DataFrame, dims: Sequence[str] | str | None, x: str, value: str) -> DataFrame:
    """Box statistics of ``value`` for each category ``x`` within every combination of ``dims``."""
    keys = names_of(dims) + [x]
    return box_stats_from_counts(value_counts(df, keys, finite_or_null(col_ref(value).cast("double"))), keys, "__v", "__w")


def approx_grouped_box_stats(df: DataFrame, dims: Sequence[str] | str | None, x: str, value: str,
                             accuracy: int = 10000) -> DataFrame:
    """As ``grouped_box_stats`` with quartiles from a sketch, each within ``n / accuracy`` ranks."""
    keys = names_of(dims) + [x]
    y = finite_or_null(col_ref(value).cast("double"))
    values = df.select(*[col_ref(k) for k in keys], y.alias("__v"), F.lit(1).alias("__w"))
    quartiles = approx_segment_quantiles(values, keys, "__v", QUARTILES, accuracy=accuracy)
    return _boxes(values, quartiles.withColumn("quantiles", F.array_sort("quantiles")), keys)


def box_stats(df: DataFrame, x: str, value: str) -> DataFrame:
    """Box statistics of ``value`` per category ``x`` (null is a category)."""
    return grouped_box_stats(df, [], x, value)


def box_outliers(df: DataFrame, dims: Sequence[str] | str | None, x: str, value: str) -> DataFrame:
    """The input rows whose finite value lies strictly outside their group's fences.

    Every input column is kept, plus ``fence_low`` and ``fence_high``; repeated rows
    stay repeated. The fences table has one row per group.
    """
    keys = names_of(dims) + [x]
    fences = box_fences(df, keys, value).select(*[col_ref(k) for k in keys], "fence_low", "fence_high")
    y = finite_or_null(col_ref(value).cast("double"))
    joined = join_on_keys(df.where(y.isNotNull()), fences, keys)
    return joined.where((y < F.col("fence_low")) | (y > F.col("fence_high")))


def box_stats_from_counts(counts: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Box statistics from (keys, value, count) rows, as if each value were repeated ``count`` times."""
    y = finite_or_null(col_ref(value).cast("double"))
    finite = counts.select(*[col_ref(k) for k in keys], y.alias("__v"), col_ref(weight).cast("long").alias("__w"))
    return _boxes(finite, weighted_segment_quantiles(finite, keys, "__v", "__w", QUARTILES), keys)


def _boxes(values: DataFrame, quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Finish boxes from (keys, ``__v``, ``__w``) rows and their quartiles."""
    kc = [col_ref(k) for k in keys]
    joined = join_on_keys(values.where(F.col("__v").isNotNull()), _with_fences(quartiles, keys), keys)
    outside = (F.col("__v") < F.col("fence_low")) | (F.col("__v") > F.col("fence_high"))
    same = ["n", "q1", "median", "q3"]  # one value for all rows of a group
    stats = joined.groupBy(*kc).agg(
        *[F.first(c).alias(c) for c in same],
        F.sum(F.when(outside, F.col("__w")).otherwise(0)).cast("long").alias("n_outliers"),
        F.min(F.when(~outside, F.col("__v"))).alias("__min_in"),
        F.max(F.when(~outside, F.col("__v"))).alias("__max_in"))
    return stats.select(
        *kc, F.col("n"),
        F.least(F.col("q1"), F.col("__min_in")).alias("whisker_low"),
        "q1", "median", "q3",
        F.greatest(F.col("q3"), F.col("__max_in")).alias("whisker_high"),
        "n_outliers",
        F.sqrt(F.col("n").cast("double")).alias("width_weight"))
