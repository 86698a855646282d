"""Peer percentiles: 19 percentiles (5% to 95%) of a measure per segment, in long form.

Output per segment: 19 rows ``(dims..., percentile_calculated, percentile_name)``
with names ``5%`` ... ``95%``. Null and NaN are skipped, infinities take part, a
null dimension value is a segment of its own, and a segment with no usable value
still gives 19 rows holding null. No dimensions means one global segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import (
    PERCENTILE_NAMES,
    PERCENTILE_PROBS,
    col_ref,
    names_of,
    nan_to_null,
)
from pricelens.operators.quantiles import approx_segment_quantiles, segment_quantiles
from pricelens.operators.segments import join_on_keys

VALUE_COL = "value_col"


def prep_values(df: DataFrame, dims: Sequence[str] | str | None, value: str) -> DataFrame:
    """Keep the dimensions and one measure, renamed ``value_col``; every row stays."""
    return df.select(*[col_ref(d) for d in names_of(dims)], col_ref(value).alias(VALUE_COL))


def _long_form(quantiles: DataFrame, dims: list[str], q_col: str = "quantiles") -> DataFrame:
    names = F.array(*[F.lit(n) for n in PERCENTILE_NAMES])
    exploded = quantiles.select(*[col_ref(d) for d in dims], q_col,
                                F.posexplode(names).alias("__i", "percentile_name"))
    return exploded.select(
        *[col_ref(d) for d in dims],
        F.when(F.col(q_col).isNotNull(), F.element_at(q_col, F.col("__i") + 1))
        .cast("double").alias("percentile_calculated"),
        F.col("percentile_name"))


def group_percentiles(df: DataFrame, dims: Sequence[str] | str | None, value: str = VALUE_COL) -> DataFrame:
    """Nineteen exact type-7 percentiles of ``value`` per segment (see ``quantiles``)."""
    dims = names_of(dims)
    q = segment_quantiles(df, dims, value, PERCENTILE_PROBS)
    return _long_form(q, dims)


def approx_group_percentiles(df: DataFrame, dims: Sequence[str] | str | None,
                             value: str = VALUE_COL, accuracy: int = 1000) -> DataFrame:
    """Nineteen sketch percentiles per segment; each is a value of the segment whose rank is
    within ``n / accuracy`` of the target, and they do not fall as p rises."""
    dims = names_of(dims)
    q = approx_segment_quantiles(df, dims, value, PERCENTILE_PROBS, accuracy=accuracy)
    q = q.withColumn("quantiles", F.when(F.col("quantiles").isNotNull(), F.array_sort("quantiles")))
    return _long_form(q, dims)


def peer_bracket(df: DataFrame, dims: Sequence[str] | str | None, value: str,
                 peers: DataFrame, out_col: str = "bracket") -> DataFrame:
    """Place each row's value among its segment's 19 percentiles: how many are <= the value.

    ``peers`` is a long-form percentile table; it is folded back to one array per
    segment (a small table) and joined to the rows with null keys matching null.
    """
    dims = names_of(dims)
    arrays = peers.groupBy(*[col_ref(d) for d in dims]).agg(
        F.array_sort(F.collect_list(F.struct(
            F.expr("cast(regexp_replace(percentile_name, '%', '') as int)").alias("__k"),
            F.col("percentile_calculated").alias("__q")))).alias("__pq"))
    arrays = arrays.select(*[col_ref(d) for d in dims],
                           F.transform("__pq", lambda s: s["__q"]).alias("__peer"))
    joined = join_on_keys(df, arrays, dims, "left")
    v = nan_to_null(col_ref(value))
    peers_known = F.col("__peer").isNotNull() & (F.size(F.filter("__peer", lambda q: q.isNull())) == 0)
    count_le = F.size(F.filter("__peer", lambda q: q <= v))
    return joined.withColumn(out_col, F.when(v.isNotNull() & peers_known, count_le).cast("int")) \
        .drop("__peer")
