"""Margin by volume: how a segment's sales volume spreads over its margin levels.

Plan: one hash aggregate per (segment, rounded margin level) builds a histogram,
which holds at most one row per level of a segment however many lines feed it.
Totals and running shares come from that histogram, and the decile rows from a
partial aggregate of the curve. Volumes are added as exact decimals,
so a cumulative share that lands exactly on a tenth is counted the same way on
any number of partitions.

Level order: -inf, numbers, +inf, NaN, null. Missing volumes are not skipped:
one null volume makes its level's sum and the segment's total null, and then
every share and decile of that segment is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref, ieee_divide, names_of, nan_to_null, round_half_even_2
from pricelens.operators.segments import join_on_keys, with_running_total
from pricelens.session import new_work_dir
from pricelens.sources.tables import write_table

CURVE_COLUMNS = ["margin_col_rounded", "volume_at_pct_margin", "total_volume_for_dimension",
                 "pct_volume_of_dimension", "cum_pct_volume_of_dimension", "volume_quantile"]


def prep_margin_volume(df: DataFrame, dims: Sequence[str] | str | None, margin: str,
                       volume: str) -> DataFrame:
    """Keep dimensions, margin and volume; add ``margin_pct`` and ``margin_col_rounded``.

    ``margin_pct = margin / volume`` as a double: x/0 is +-inf by the sign of x and
    0/0 is NaN. The rounded level is half-to-even on ``margin_pct * 100``, -0 as 0.
    """
    dims = names_of(dims)
    out = df.select(*[col_ref(d) for d in dims], col_ref(margin).cast("double").alias("margin_col"),
                    col_ref(volume).cast("double").alias("volume_col"))
    pct = ieee_divide(F.col("margin_col"), F.col("volume_col"))
    return out.withColumn("margin_pct", pct) \
        .withColumn("margin_col_rounded", round_half_even_2(F.col("margin_pct")))


def _deciles_reached(total: Column, running: Column) -> Column:
    """How many k in 0..10 satisfy k/10 <= running/total, decided without division.

    Both sides are negated for a negative total; a null or zero total gives null.
    """
    sign = F.when(total < 0, F.lit(-1)).otherwise(F.lit(1))
    t = total * sign
    r = running * sign
    count = None
    for k in range(11):
        term = F.when(F.lit(k) * t <= F.lit(10) * r, 1).otherwise(0)
        count = term if count is None else count + term
    return F.when(total.isNull() | (total == 0), F.lit(None).cast("int")).otherwise(count.cast("int"))


def level_histogram(prepped: DataFrame, dims: Sequence[str] | str | None,
                    volume_scale: int | None = 6) -> DataFrame:
    """Volume per (segment, margin level) as ``level_volume``: null when any summand is null.

    One partial + final hash aggregate; the result has one row per level of a segment.
    """
    dims = names_of(dims)
    vol = F.col("volume_col")
    exact = vol.cast(f"decimal(38,{volume_scale})") if volume_scale is not None else vol
    return prepped.groupBy(*[col_ref(d) for d in dims], F.col("margin_col_rounded")).agg(
        F.when(F.count(nan_to_null(vol)) == F.count(F.lit(1)), F.sum(exact)).alias("level_volume"))


def curve_from_histogram(hist: DataFrame, dims: Sequence[str] | str | None) -> DataFrame:
    """Totals, shares, running shares and deciles from a (segment, level) volume histogram.

    The histogram's size is bounded by the number of distinct margin levels, not by
    the number of lines, and a segment with very many levels is spread over many tasks.
    """
    dims = names_of(dims)
    gaps = hist.withColumn("__gap", F.col("level_volume").isNull().cast("int"))
    curve = with_running_total(gaps, dims, "margin_col_rounded", "level_volume", "__running", "__sum")
    # One null volume makes the segment's total null.
    missing = gaps.groupBy(*[col_ref(d) for d in dims]).agg(F.max("__gap").alias("__missing"))
    curve = join_on_keys(curve, missing, dims).withColumn("__total", F.when(F.col("__missing") == 0, F.col("__sum")))
    level = F.col("level_volume")
    share = lambda x: F.when(F.col("__total") != 0, x.cast("double") / F.col("__total").cast("double"))
    return curve.select(
        *[col_ref(d) for d in dims],
        F.col("margin_col_rounded"),
        level.cast("double").alias("volume_at_pct_margin"),
        F.col("__total").cast("double").alias("total_volume_for_dimension"),
        share(level).alias("pct_volume_of_dimension"),
        F.when(F.col("__total").isNotNull(), share(F.col("__running"))).alias("cum_pct_volume_of_dimension"),
        _deciles_reached(F.col("__total"), F.col("__running")).alias("volume_quantile"))


def volume_curve(prepped: DataFrame, dims: Sequence[str] | str | None, volume_scale: int | None = 6) -> DataFrame:
    """One row per (segment, margin level): volume, segment total, share, cumulative share, decile.

    ``volume_scale`` sets the exact decimal scale used to add volumes (None adds doubles). The
    histogram (one row per segment and level) is written to the work folder first, so that the
    lines are scanned once.
    """
    hist = write_table(level_histogram(prepped, dims, volume_scale), new_work_dir(prepped.sparkSession, "margin_level_histogram"))
    return curve_from_histogram(hist, dims)


def volume_deciles(curve: DataFrame, dims: Sequence[str] | str | None) -> DataFrame:
    """For each (segment, volume_quantile), null included, the row with the lowest margin level.

    Levels are unique within a segment, so the row is the minimum of a struct led by
    the level (null last, NaN after +inf): a partial aggregate, however many levels
    one decile spans.
    """
    dims = names_of(dims)
    lvl = F.col("margin_col_rounded")
    rest = [c for c in curve.columns if c not in dims and c != "volume_quantile"]
    first = F.min(F.struct(lvl.isNull().alias("__null_level"), *[col_ref(c) for c in rest]))
    picked = curve.groupBy(*[col_ref(d) for d in dims], F.col("volume_quantile")).agg(first.alias("__first"))
    return picked.select(*[col_ref(d) for d in dims], *[F.col("__first")[c].alias(c) for c in rest],
                         "volume_quantile").select(*[col_ref(c) for c in curve.columns])


def approx_volume_deciles(prepped: DataFrame, dims: Sequence[str] | str | None) -> DataFrame:
    """Margin level reaching each tenth of volume, from running shares.

    Only segments with no null volume and a positive total give rows: ten per
    segment, ``volume_quantile`` k = 1..10 for the target share (k-1)/10. The level
    returned is the lowest whose running share reaches the target, so its share
    before lies under the target and its share through it reaches the target,
    up to floating-point error.
    """
    dims = names_of(dims)
    curve = volume_curve(prepped, dims).where(F.col("total_volume_for_dimension") > 0)
    lvl = F.col("margin_col_rounded")
    targets = F.array(*[F.lit(k) for k in range(1, 11)])
    reached = curve.select(
        *[col_ref(d) for d in dims], lvl,
        F.explode(F.filter(targets, lambda k: F.col("cum_pct_volume_of_dimension")
                           >= (k - 1).cast("double") / 10.0 - F.lit(1e-12))).alias("volume_quantile"))
    # The lowest level (null last) reaching each target: a partial aggregate per (segment, k).
    first = reached.groupBy(*[col_ref(d) for d in dims], F.col("volume_quantile")).agg(
        F.min(F.struct(lvl.isNull().alias("__null_level"), lvl.alias("__level"))).alias("__first"))
    return first.select(*[col_ref(d) for d in dims], F.col("volume_quantile").cast("int"),
                        F.col("__first")["__level"].alias("margin_col_rounded"))
