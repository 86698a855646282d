from __future__ import annotations

import bisect

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_frame
from pricelens.operators.percentiles import group_percentiles, peer_bracket
from pricelens.operators.quantiles import segment_quantiles, value_counts, weighted_segment_quantiles
from pricelens.operators.segments import range_of
from pricelens.plans import percentile_jobs as pj


@pytest.mark.parametrize("query,sql", [
    ("region_channel_margin_percentiles", pj.REGION_CHANNEL_MARGIN_PERCENTILES_SQL),
    ("revenue_percentiles_overall", pj.REVENUE_PERCENTILES_OVERALL_SQL),
    ("discount_percentiles_by_band", pj.DISCOUNT_PERCENTILES_BY_BAND_SQL),
    ("monthly_margin_percentiles", pj.MONTHLY_MARGIN_PERCENTILES_SQL),
    ("prep_values_lines", pj.PREP_VALUES_SQL),
])
def test_percentile_jobs_match_sql(spark, query, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(pj, query)(spark, folder), duckdb_frame(folder, sql))


def plain_quantiles(df, dims, value, probs):
    """Spark's own percentile aggregate, which holds a segment's values in one task."""
    v = F.when(~F.isnan(value), F.col(value)).cast("double")
    return df.groupBy(*dims).agg(F.count(v).alias("n"), F.percentile(v, F.array(*map(F.lit, probs))).alias("q")) \
        .select(*dims, "n", *[F.col("q")[k].alias(f"q{k}") for k in range(len(probs))])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("dims", [["sales_region", "order_channel"], []])
@pytest.mark.parametrize("value", ["net_margin_pct", "quantity", "net_revenue"])
def test_quantiles_equal_the_plain_aggregate(spark, scale, dims, value):
    lines = spark.read.parquet(f"{data_dir(scale)}/txn_lines.parquet")
    probs = [0.0, *[k / 20 for k in range(1, 20)], 1.0]
    found = segment_quantiles(lines, dims, value, probs)
    assert_same_rows(found.select(*dims, "n", *[F.col("quantiles")[k].alias(f"q{k}") for k in range(len(probs))]),
                     plain_quantiles(lines, dims, value, probs))


def test_a_common_value_is_one_row_after_the_first_step(spark):
    """Half of all values are equal; no later task may get more than a small share of the rows."""
    df = spark.range(40_000).select(F.lit("a").alias("g"), F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.col("id") / 1000).alias("v"))
    counts = value_counts(df, ["g"], "v")
    assert counts.where("__v = 0").count() == 1
    per_range = counts.groupBy(range_of(F.col("__v"))).count().agg(F.max("count")).first()[0]
    assert per_range < 200
    quartiles = segment_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).first()["quantiles"]
    assert quartiles == df.agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0]


@given(st.lists(st.floats(allow_nan=False), min_size=2, max_size=2).map(sorted))
@settings(max_examples=60, deadline=None)
@example([float("-inf"), -1.797693134862316e+302])
def test_ranges_keep_the_order_of_values(spark, pair):
    low, high = spark.createDataFrame([tuple(pair)], "a double, b double").select(range_of(F.col("a")), range_of(F.col("b"))).first()
    assert low <= high


def test_hand_worked_percentiles(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("a", None), ("a", float("nan")),
            ("b", 7.0), ("c", None), (None, 10.0), (None, 20.0)]
    df = spark.createDataFrame(rows, "g string, value_col double")
    out = {(r["g"], r["percentile_name"]): r["percentile_calculated"] for r in group_percentiles(df, ["g"]).collect()}
    assert len(out) == 76
    assert out[("a", "5%")] == pytest.approx(1.15) and out[("a", "50%")] == pytest.approx(2.5)
    assert out[("a", "95%")] == pytest.approx(3.85) and out[("b", "25%")] == 7.0
    assert out[("c", "50%")] is None and out[(None, "75%")] == pytest.approx(17.5)


def test_approx_percentiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    approx = pj.approx_region_channel_percentiles(spark, folder).collect()
    lines = spark.read.parquet(f"{folder}/txn_lines.parquet").select(
        "sales_region", "order_channel", "net_margin_pct").collect()
    values: dict = {}
    for r in lines:
        v = r["net_margin_pct"]
        if v is not None and v == v:
            values.setdefault((r[0], r[1]), []).append(v)
    for vs in values.values():
        vs.sort()
    for r in approx:
        vs = values.get((r["sales_region"], r["order_channel"]), [])
        if not vs:
            assert r["percentile_calculated"] is None
            continue
        n, p, v = len(vs), int(r["percentile_name"][:-1]) / 100, r["percentile_calculated"]
        below, at_or_below = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
        assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_bracket_matches_brute_force(spark):
    rows = [("x", float(i)) for i in range(40)] + [("x", None), ("x", float("nan")), ("x", float("inf")),
                                                     ("y", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    peers = group_percentiles(df, ["g"], "v")
    got = peer_bracket(df, ["g"], "v", peers).collect()
    qs = {}
    for r in peers.collect():
        qs.setdefault(r["g"], []).append(r["percentile_calculated"])
    for r in got:
        v, q = r["v"], qs[r["g"]]
        if v is None or v != v or any(x is None for x in q):
            assert r["bracket"] is None
        else:
            assert r["bracket"] == sum(1 for x in q if x <= v)


@pytest.mark.parametrize("query,sql", [
    ("margin_percentiles_by_tier", pj.MARGIN_PERCENTILES_BY_TIER_SQL),
    ("line_peer_bracket", pj.LINE_PEER_BRACKET_SQL),
])
def test_peer_jobs_match_sql(spark, query, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(pj, query)(spark, folder), duckdb_frame(folder, sql))


def test_counted_values_weigh_as_repeated_ones(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/txn_lines.parquet").withColumn("v", F.round("net_margin_pct", 2))
    counts = lines.groupBy("sales_region", "v").agg(F.count("*").alias("c"))
    probs = [k / 20 for k in range(1, 20)]
    for dims in (["sales_region"], []):
        found = weighted_segment_quantiles(counts, dims, "v", "c", probs)
        assert_same_rows(found.select(*dims, "n", *[F.col("quantiles")[k].alias(f"q{k}") for k in range(len(probs))]),
                         plain_quantiles(lines, dims, "v", probs))
