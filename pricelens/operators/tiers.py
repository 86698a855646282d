"""ABCD tiering: total a value per object within its segment, rank it, and look up its tier.

Plan: one partial + final hash aggregate per (segment, object), one rank (see
``ranking``), then literal expressions for the tier. The threshold set is a
few rows read to the driver, so the tier lookup needs no join.

Rules kept on purpose:

* a total is null as soon as one summand is null; a null total gets a null rank,
  ``PNA`` and no tier, and is left out of the other ranks' denominators;
* the rank is the share of the segment's totals at or below this one, with ties
  sharing the higher figure;
* ``interval_id`` counts thresholds at or below the rank, except that a rank equal
  to the highest threshold falls into the tier below it; a rank under the first
  threshold gives 0, which matches no tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref, names_of, percent_label, strict_sum
from pricelens.operators.cutoffs import CutoffSet
from pricelens.operators.ranking import cume_dist_within


def interval_of(rank: Column, thresholds: Sequence[float]) -> Column:
    """Number of thresholds at or below ``rank``; a rank equal to the last one counts one less."""
    if not thresholds:
        return F.lit(0)
    count = None
    for t in thresholds:
        term = F.when(rank >= F.lit(float(t)), 1).otherwise(0)
        count = term if count is None else count + term
    last = max(thresholds)
    return F.when(rank.isNull(), F.lit(None).cast("int")) \
        .otherwise((count - F.when(rank == F.lit(float(last)), 1).otherwise(0)).cast("int"))


def _tier_field(interval: Column, cutoffs: CutoffSet, field: str, dtype: str) -> Column:
    expr = None
    for t in cutoffs.tiers:
        val = F.lit(getattr(t, field)).cast(dtype)
        expr = F.when(interval == F.lit(t.interval_id), val) if expr is None \
            else expr.when(interval == F.lit(t.interval_id), val)
    return expr if expr is not None else F.lit(None).cast(dtype)


def tier_label(interval: Column, cutoffs: CutoffSet) -> Column:
    return _tier_field(interval, cutoffs, "label", "string")


def tier_floor(interval: Column, cutoffs: CutoffSet) -> Column:
    return _tier_field(interval, cutoffs, "min_pct_lower_values", "double")


def object_totals(df: DataFrame, value: str, obj: str, dims: Sequence[str] | str | None,
                  total_col: str, sum_scale: int | None = 6) -> DataFrame:
    """One row per (dims, object) with the strict sum of ``value``."""
    dims = names_of(dims)
    return df.groupBy(*[col_ref(d) for d in dims], col_ref(obj)).agg(
        strict_sum(col_ref(value), sum_scale).alias(total_col))


def rank_and_tier(totals: DataFrame, cutoffs: CutoffSet, dims: Sequence[str], total_col: str,
                  rank_col: str = "cumedist_pct", label_col: str = "label",
                  rank_method: str = "exact") -> DataFrame:
    """Add rank, percent name, interval and tier columns to a table of totals."""
    ranked = cume_dist_within(totals, dims, total_col, rank_col, method=rank_method)
    rank = F.col(rank_col)
    interval = interval_of(rank, cutoffs.thresholds)
    return ranked.withColumn("percentile_name", percent_label(rank)) \
        .withColumn("interval_id", interval) \
        .withColumn(label_col, tier_label(F.col("interval_id"), cutoffs)) \
        .withColumn("min_pct_lower_values", tier_floor(F.col("interval_id"), cutoffs))


def _dims_text(dims: Sequence[str]) -> str:
    return "_".join(dims)


def abcd_classify(df: DataFrame, cutoffs: CutoffSet, value: str, obj: str,
                  dims: Sequence[str] | str | None, sum_scale: int | None = 6) -> DataFrame:
    """Tier each object within its segment; the total is named ``abcd_for_<obj>_on_<dims>``.

    Columns: dims, object, total, cumedist_pct, percentile_name, interval_id, label,
    min_pct_lower_values.
    """
    dims = names_of(dims)
    total = f"abcd_for_{obj}_on_{_dims_text(dims)}"
    out = rank_and_tier(object_totals(df, value, obj, dims, total, sum_scale), cutoffs, dims, total)
    return out.select(*[col_ref(d) for d in dims], col_ref(obj), col_ref(total), "cumedist_pct",
                      "percentile_name", "interval_id", "label", "min_pct_lower_values")


def abcd_classify_named(df: DataFrame, cutoffs: CutoffSet, value: str, obj: str,
                        dims: Sequence[str] | str | None, sum_scale: int | None = 6) -> DataFrame:
    """As ``abcd_classify`` with the total and the label named after object and dimensions:
    ``abcd_aggregated_value_for_<obj>_by_<dims>`` and ``abcd_label_for_<obj>_by_<dims>``."""
    dims = names_of(dims)
    text = _dims_text(dims)
    total = f"abcd_aggregated_value_for_{obj}_by_{text}"
    label = f"abcd_label_for_{obj}_by_{text}"
    out = rank_and_tier(object_totals(df, value, obj, dims, total, sum_scale), cutoffs, dims, total,
                        label_col=label)
    return out.select(*[col_ref(d) for d in dims], col_ref(obj), col_ref(total), "cumedist_pct",
                      "percentile_name", "interval_id", col_ref(label), "min_pct_lower_values")


def abcd_classify_long(df: DataFrame, cutoffs: CutoffSet, value: str, obj: str,
                       dims: Sequence[str] | str | None, sum_scale: int | None = 6) -> DataFrame:
    """Tiers in a fixed six-column shape so runs over different objects stack by name.

    The segment values are dropped; ``dimension`` holds the dimension names.
    """
    dims = names_of(dims)
    out = rank_and_tier(object_totals(df, value, obj, dims, "aggregated_value", sum_scale), cutoffs,
                        dims, "aggregated_value")
    return out.select(
        col_ref(obj).cast("string").alias("identifier_value"),
        F.lit(obj).alias("identifier_variable"),
        F.col("aggregated_value"),
        F.lit(value).alias("value_variable"),
        F.lit(_dims_text(dims)).alias("dimension"),
        F.col("label"))


def stack_long_tiers(runs: Sequence[DataFrame]) -> DataFrame:
    """Stack long-form tier runs by column name."""
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out
