"""Validity periods from snapshots, and look-ups of the value that held on a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.operators.segments import join_on_keys


def validity_periods(snapshots: DataFrame, keys: Sequence[str], at: str, value: str) -> DataFrame:
    """Runs of equal values in consecutive snapshots: ``keys, value, valid_from, valid_to, months``.

    A period begins with its first snapshot and ends where the next one begins; the last one is
    open (``valid_to`` is null). ``months`` counts its snapshots. Nulls are values, in keys too. A
    value that is left and reached again gives separate periods. Needs one snapshot per key and date.
    """
    history = Window.partitionBy(*[col_ref(k) for k in keys]).orderBy(col_ref(at))
    whole = Window.partitionBy(*[col_ref(k) for k in keys])
    number = F.row_number().over(history)
    begins = (number == 1) | ~F.lag(col_ref(value)).over(history).eqNullSafe(col_ref(value))
    starts = snapshots.select(*[col_ref(k) for k in keys], col_ref(value), col_ref(at).alias("valid_from"), number.alias("__number"),
                              F.count(F.lit(1)).over(whole).alias("__all"), begins.alias("__begins")).where("__begins")
    following = Window.partitionBy(*[col_ref(k) for k in keys]).orderBy("valid_from")
    return starts.select(
        *[col_ref(k) for k in keys], col_ref(value), "valid_from", F.lead("valid_from").over(following).alias("valid_to"),
        (F.coalesce(F.lead("__number").over(following), F.col("__all") + 1) - F.col("__number")).cast("long").alias("months"))


def with_value_at(rows: DataFrame, periods: DataFrame, keys: Sequence[str], date: Column, value: str,
                  value_col: str, since_col: str, previous_col: str) -> DataFrame:
    """Add the value that held for a row's keys on a date, since when, and the value before it.

    The periods of a key are first folded into one sorted list, so a row meets one list and not
    every period, and a key with very many rows needs no common task. Null keys match null keys.
    Rows before the first period, or without any, get nulls.
    """
    fold = F.array_sort(F.collect_list(F.struct(F.col("valid_from").alias("since"), col_ref(value).alias("value"))))
    lists = periods.groupBy(*[col_ref(k) for k in keys]).agg(fold.alias("__periods"))
    joined = join_on_keys(rows, lists, keys, "left").withColumn(
        "__place", F.size(F.filter("__periods", lambda p: p["since"] <= date)))
    held, before = F.get("__periods", F.col("__place") - 1), F.get("__periods", F.col("__place") - 2)
    return joined.select(*[col_ref(c) for c in rows.columns], held["value"].alias(value_col), held["since"].alias(since_col),
                         before["value"].alias(previous_col))
