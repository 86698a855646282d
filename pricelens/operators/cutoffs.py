"""Tier threshold sets: validation and loading.

A threshold set is a handful of rows (label, lowest rank that enters the tier,
interval number). It is checked and read to the driver once, then applied as
literal expressions, so tiering needs no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A threshold set larger than this is not a tier table; refuse to collect it.
MAX_TIERS = 1000


@dataclass(frozen=True)
class Tier:
    interval_id: int
    label: str | None
    min_pct_lower_values: float


@dataclass(frozen=True)
class CutoffSet:
    name: str | None
    tiers: tuple[Tier, ...]

    @property
    def thresholds(self) -> list[float]:
        return [t.min_pct_lower_values for t in self.tiers]

    @property
    def labels(self) -> list[str | None]:
        return [t.label for t in self.tiers]


def check_cutoff_sets(cutoffs: DataFrame, set_col: str = "cutoff_set") -> DataFrame:
    """One row per threshold set saying whether it can be used for tiering, and why not.

    Usable means: no missing and no repeated threshold, and interval numbers that are
    either all absent (they are then given 1..n by ascending threshold) or exactly
    1..n, each once, rising with the thresholds.
    """
    t = F.col("min_pct_lower_values")
    i = F.col("interval_id")
    w = Window.partitionBy(set_col).orderBy(i.asc_nulls_last(), t.asc_nulls_last())
    ordered = cutoffs.withColumn("__prev_t", F.lag(t).over(w))
    s = ordered.groupBy(set_col).agg(
        F.count(F.lit(1)).alias("tiers"),
        F.count(t).alias("__t_n"),
        F.countDistinct(t).alias("__t_distinct"),
        F.count(i).alias("__i_n"),
        F.countDistinct(i).alias("__i_distinct"),
        F.min(i).alias("__i_min"),
        F.max(i).alias("__i_max"),
        F.min(t).alias("first_threshold"),
        F.sum(F.when(F.col("__prev_t").isNotNull() & (t <= F.col("__prev_t")), 1).otherwise(0))
        .alias("__not_rising"))
    problem = (
        F.when(F.col("__t_n") < F.col("tiers"), F.lit("missing threshold"))
        .when(F.col("__t_distinct") < F.col("__t_n"), F.lit("repeated threshold"))
        .when(F.col("__i_n") == 0, F.lit(None).cast("string"))
        .when(F.col("__i_n") < F.col("tiers"), F.lit("some interval numbers missing"))
        .when((F.col("__i_distinct") < F.col("tiers")) | (F.col("__i_min") != 1)
              | (F.col("__i_max") != F.col("tiers")),
              F.lit("interval numbers are not 1..n"))
        .when(F.col("__not_rising") > 0, F.lit("thresholds do not rise with interval numbers")))
    return s.select(
        F.col(set_col).alias("cutoff_set"),
        F.col("tiers").cast("long").alias("tiers"),
        (F.col("__i_n") == F.col("tiers")).alias("has_interval_ids"),
        F.col("first_threshold").cast("double").alias("first_threshold"),
        (F.col("first_threshold") == F.lit(0.0)).alias("starts_at_zero"),
        problem.isNull().alias("usable"),
        problem.alias("problem"))


def load_cutoff_set(cutoffs: DataFrame, name: str | None = None,
                    set_col: str = "cutoff_set") -> CutoffSet:
    """Validate one threshold set and read it to the driver, ordered by interval number.

    Unusable sets raise ``ValueError`` before any tiering is planned.
    """
    rows_df = cutoffs
    if name is not None and set_col in cutoffs.columns:
        rows_df = cutoffs.where(F.col(set_col) == F.lit(name))
    if set_col not in rows_df.columns:
        rows_df = rows_df.withColumn(set_col, F.lit(name))
    if "interval_id" not in rows_df.columns:
        rows_df = rows_df.withColumn("interval_id", F.lit(None).cast("int"))
    check = check_cutoff_sets(rows_df, set_col).collect()
    if not check:
        raise ValueError(f"threshold set {name!r} has no rows")
    if len(check) > 1:
        raise ValueError("pick one threshold set by name")
    if not check[0]["usable"]:
        raise ValueError(f"threshold set {name!r} is unusable: {check[0]['problem']}")
    rows = rows_df.select("label", "min_pct_lower_values", "interval_id").limit(MAX_TIERS + 1).collect()
    if len(rows) > MAX_TIERS:
        raise ValueError(f"threshold set {name!r} has more than {MAX_TIERS} rows")
    if all(r["interval_id"] is None for r in rows):
        ordered = sorted(rows, key=lambda r: r["min_pct_lower_values"])
        tiers = tuple(Tier(i + 1, r["label"], float(r["min_pct_lower_values"]))
                      for i, r in enumerate(ordered))
    else:
        ordered = sorted(rows, key=lambda r: r["interval_id"])
        tiers = tuple(Tier(int(r["interval_id"]), r["label"], float(r["min_pct_lower_values"]))
                      for r in ordered)
    return CutoffSet(name, tiers)
