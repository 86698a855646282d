"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = str | Column

# Probabilities of the 19 peer percentiles: 5% to 95% in steps of 5%.
PERCENT_STEPS = list(range(5, 100, 5))
PERCENTILE_PROBS = [k / 100 for k in PERCENT_STEPS]
PERCENTILE_NAMES = [f"{k}%" for k in PERCENT_STEPS]


def col_ref(name: str) -> Column:
    """Reference a column by its literal name, even when it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def names_of(columns: Iterable[str] | str | None) -> list[str]:
    if columns is None:
        return []
    if isinstance(columns, str):
        return [columns]
    return list(columns)


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column | None:
    """Equality on every key where null matches null (a null key is a value of its own)."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def nan_to_null(value: Column) -> Column:
    """Treat NaN as missing, the way the peer statistics skip it."""
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Keep only finite values; null, NaN and infinities become null."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def exact_money(value: Column, scale: int | None) -> Column:
    """Cast a money amount to an exact decimal so sums do not depend on order."""
    if scale is None:
        return value.cast("double")
    return value.cast(f"decimal(38,{scale})")


def utc_date(timestamp: Column) -> Column:
    """Calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / F.lit(86400)).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """First day of the month in UTC, whatever the session's time zone."""
    return F.trunc(utc_date(timestamp), "month")


def exact_parts(value: Column, scale: int = 6) -> tuple[Column, Column]:
    """An amount as an exact decimal, and what that leaves of it as a double.

    The rest is 0 for amounts of up to ``scale`` decimals, so sums of the two parts do not depend
    on row order there, while finer amounts and infinities keep their effect.
    """
    exact = value.try_cast(f"decimal(38,{scale})")
    return exact, value.cast("double") - F.coalesce(exact.cast("double"), F.lit(0.0))


def exact_sum(value: Column, scale: int | None = 6) -> Column:
    """Sum as a double that does not depend on row order for amounts of up to ``scale`` decimals.

    Nulls are skipped; without a value the sum is null. ``scale=None`` adds doubles as they are.
    """
    if scale is None:
        return F.sum(value.cast("double"))
    exact, rest = exact_parts(value, scale)
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def strict_sum(value: Column, scale: int | None = 6) -> Column:
    """``exact_sum`` that is null as soon as one summand is null or NaN (missing values are not skipped)."""
    return F.when(F.count(nan_to_null(value.cast("double"))) == F.count(F.lit(1)), exact_sum(value, scale))


def round_half_even_2(value: Column) -> Column:
    """Round to two decimals, half to even on ``value * 100``; -0 becomes 0.

    Infinities and NaN pass through unchanged, null stays null.
    """
    return F.rint(value * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Floating-point division that gives +-inf for x/0 and NaN for 0/0 instead of failing."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    zero_den = (den == F.lit(0.0))
    signed_inf = F.when(num > 0, F.lit(float("inf"))).when(num < 0, F.lit(float("-inf"))) \
        .otherwise(F.lit(float("nan")))
    return F.when(num.isNull() | den.isNull(), F.lit(None).cast("double")) \
        .when(zero_den, signed_inf) \
        .otherwise(F.try_divide(num, den))


def percent_label(rank: Column) -> Column:
    """``P`` and the nearest whole percent of a rank (ties to even), or ``PNA``."""
    return F.when(rank.isNull(), F.lit("PNA")) \
        .otherwise(F.concat(F.lit("P"), F.rint(rank * F.lit(100.0)).cast("long").cast("string")))


def concat_keys(keys: Sequence[str], sep: str = " _ ", null_text: str = "NA") -> Column:
    """Join key values into one name, printing a missing key as ``NA``."""
    parts = [F.coalesce(col_ref(k).cast("string"), F.lit(null_text)) for k in keys]
    return F.concat_ws(sep, *parts)
