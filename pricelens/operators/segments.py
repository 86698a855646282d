"""Running totals within segments of any size, and joins of per-segment tables.

A segment's values are cut into ranges by a fixed rule that keeps their order, so no sizing pass or
sketch is needed. Weights are added up per range; each range then starts from the sum of the ranges
before it, and only the values of one range are sorted together. Equal values always share a range.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref

# Ranges are about 1/128 of a value wide, or 1e-8 for values near zero.
_STEPS, _NEAR_ZERO = 128.0, 1e6
_LAST = 1 << 40


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the segment keys with null matching null, keeping one copy of each key.

    ``right`` is a per-segment table. With no keys there is one global segment, so
    ``right`` holds one row (or one per probability) and is broadcast.
    """
    if not keys:
        one = F.lit(0).alias("__one")
        joined = left.select("*", one).join(F.broadcast(right.select("*", one)), "__one", how)
        return joined.drop("__one")
    renamed = right
    aliases = {}
    for i, k in enumerate(keys):
        alias = f"__rk{i}"
        aliases[k] = alias
        renamed = renamed.withColumnRenamed(k, alias)
    cond = None
    for k in keys:
        term = col_ref(k).eqNullSafe(F.col(aliases[k]))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*aliases.values())


def join_spread(rows: DataFrame, table: DataFrame, keys: Sequence[str], rows_per_part: int = 100_000) -> DataFrame:
    """Left join of a table with one row per key, null matching null, for keys that may hold very many rows.

    A key with more than ``rows_per_part`` rows is dealt over several parts by the content of its
    rows, and its row of ``table`` is repeated once per part, so no task has to take all of them.
    """
    busy = rows.groupBy(*[col_ref(k) for k in keys]).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > rows_per_part) \
        .select(*[col_ref(k) for k in keys], F.ceil(F.col("__n") / rows_per_part).alias("__parts"))
    part = F.pmod(F.xxhash64(*[col_ref(c) for c in rows.columns]), F.col("__parts"))
    dealt = join_on_keys(rows, F.broadcast(busy), keys, "left") \
        .withColumn("__part", F.when(F.col("__parts").isNull(), F.lit(0).cast("long")).otherwise(part)).drop("__parts")
    repeated = join_on_keys(table, F.broadcast(busy), keys, "left") \
        .withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("__parts", F.lit(1)) - 1))).drop("__parts")
    return join_on_keys(dealt, repeated, [*keys, "__part"], "left").drop("__part")


def range_of(value: Column) -> Column:
    """The number of the range that holds a value; larger values never have a smaller number.

    The order is -inf, numbers, +inf, NaN, null. A segment has some 300 ranges for each factor
    of ten that its values span.
    """
    v = value.cast("double")
    finite = F.floor(F.signum(v) * F.log1p(F.least(F.abs(v) * _NEAR_ZERO, F.lit(sys.float_info.max))) * _STEPS)
    return F.when(v.isNull(), F.lit(_LAST + 2)).when(F.isnan(v), F.lit(_LAST + 1)) \
        .when(v == F.lit(float("inf")), F.lit(_LAST)).when(v == F.lit(float("-inf")), F.lit(-_LAST)).otherwise(finite)


def range_totals(rows: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Per segment and ``__range`` of ``rows``: the weight ``__held``, ``__before`` it and of the whole segment (``__all``)."""
    kc = [col_ref(k) for k in keys]
    held = rows.groupBy(*kc, "__range").agg(F.sum(weight).alias("__held"))
    segment = Window.partitionBy(*kc)
    before = segment.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    return held.withColumn("__before", F.coalesce(F.sum("__held").over(before), F.lit(0))) \
        .withColumn("__all", F.sum("__held").over(segment))


def with_running_total(rows: DataFrame, keys: Sequence[str], value: str, weight: str,
                       running_col: str, total_col: str) -> DataFrame:
    """Add the weight of the segment's rows up to a row's value, ties included, and of all its rows.

    Null weights count as nothing; values are ordered as in ``range_of``.
    """
    placed = rows.withColumn("__range", range_of(col_ref(value)))
    totals = range_totals(placed, keys, weight).select(*[col_ref(k) for k in keys], "__range", "__before", F.col("__all").alias(total_col))
    inside = Window.partitionBy(*[col_ref(k) for k in keys], F.col("__range")).orderBy(col_ref(value).asc_nulls_last()) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.withColumn(running_col, F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return join_on_keys(local, totals, [*keys, "__range"]) \
        .withColumn(running_col, F.col("__before") + col_ref(running_col)).drop("__range", "__before")
