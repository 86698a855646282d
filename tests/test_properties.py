"""Properties on small generated tables (made-up values), checked against plain Python."""
from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.operators.boxes import box_outliers, grouped_box_stats
from pricelens.operators.cutoffs import CutoffSet, Tier
from pricelens.operators.percentiles import group_percentiles
from pricelens.operators.tiers import abcd_classify
from pricelens.operators.volume import prep_margin_volume, volume_curve, volume_deciles

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
values = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.just(float("nan")))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), values), min_size=1, max_size=40)
STANDARD = CutoffSet("std", (Tier(1, "D", 0.0), Tier(2, "C", 0.5), Tier(3, "B", 0.8), Tier(4, "A", 0.95)))


@SETTINGS
@given(rows)
def test_percentiles_match_numpy_and_rise(spark, data):
    df = spark.createDataFrame(data, "g string, value_col double")
    got: dict = {}
    for r in group_percentiles(df, ["g"]).collect():
        got.setdefault(r["g"], {})[int(r["percentile_name"][:-1])] = r["percentile_calculated"]
    for g, by_k in got.items():
        vals = [v for k, v in data if k == g and v is not None and v == v]
        assert len(by_k) == 19
        if not vals:
            assert all(v is None for v in by_k.values())
            continue
        expected = np.percentile(np.array(vals), [k for k in range(5, 100, 5)], method="linear")
        seq = [by_k[k] for k in range(5, 100, 5)]
        assert np.allclose(seq, expected, rtol=1e-9, atol=1e-9)
        assert all(x <= y + 1e-9 for x, y in zip(seq, seq[1:]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["n", "s"]), st.integers(0, 9), st.integers(-50, 500)),
                min_size=1, max_size=60))
def test_equal_totals_get_equal_tiers_and_repartitioning_changes_nothing(spark, data):
    df = spark.createDataFrame(data, "r string, o int, v int")
    a = {(x["r"], x["o"]): (x["abcd_for_o_on_r"], x["cumedist_pct"], x["label"])
         for x in abcd_classify(df, STANDARD, "v", "o", ["r"]).collect()}
    b = {(x["r"], x["o"]): (x["abcd_for_o_on_r"], x["cumedist_pct"], x["label"])
         for x in abcd_classify(df.repartition(5), STANDARD, "v", "o", ["r"]).collect()}
    assert a == b
    by_total: dict = {}
    for (r, _), (total, rank, label) in a.items():
        by_total.setdefault((r, total), set()).add((rank, label))
    assert all(len(s) == 1 for s in by_total.values())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-20, 20), st.integers(1, 50)),
                min_size=1, max_size=60))
def test_shares_add_up_and_deciles_come_from_the_curve(spark, data):
    df = spark.createDataFrame(data, "g string, m int, v int")
    curve = volume_curve(prep_margin_volume(df, ["g"], "m", "v"), ["g"])
    rows_ = curve.collect()
    for g in {r["g"] for r in rows_}:
        seg = [r for r in rows_ if r["g"] == g]
        assert abs(sum(r["pct_volume_of_dimension"] for r in seg) - 1.0) < 1e-9
        assert max(r["volume_quantile"] for r in seg) == 11
    deciles = volume_deciles(curve, ["g"])
    assert deciles.subtract(curve).count() == 0


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.floats(-100, 100, allow_nan=False)),
                min_size=1, max_size=50))
def test_outlier_rows_add_up_to_box_counts(spark, data):
    df = spark.createDataFrame(data, "x string, y double")
    stats = {r["x"]: r for r in grouped_box_stats(df, [], "x", "y").collect()}
    outs = box_outliers(df, [], "x", "y").groupBy("x").count().collect()
    counted = {r["x"]: r["count"] for r in outs}
    for x, r in stats.items():
        assert counted.get(x, 0) == r["n_outliers"]
        assert r["whisker_low"] <= r["q1"] <= r["median"] <= r["q3"] <= r["whisker_high"]
    assert df.where(F.col("y").isNotNull()).select("x").distinct().count() == len(stats)
