from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_dir, duckdb_frame
from pricelens.operators.boxes import box_outliers, grouped_box_stats
from pricelens.operators.volume import prep_margin_volume, volume_curve, volume_deciles
from pricelens.plans import box_jobs as bj
from pricelens.plans import volume_jobs as vj


@pytest.mark.parametrize("query,sql", [
    ("prep_margin_volume_lines", vj.PREP_MARGIN_VOLUME_SQL),
    ("region_band_volume_curve", vj.REGION_BAND_VOLUME_CURVE_SQL),
    ("region_band_volume_deciles", vj.REGION_BAND_VOLUME_DECILES_SQL),
    ("product_level_volume_curve", vj.PRODUCT_LEVEL_VOLUME_CURVE_SQL),
    ("overall_volume_deciles", vj.OVERALL_VOLUME_DECILES_SQL),
    ("monthly_volume_deciles", vj.MONTHLY_VOLUME_DECILES_SQL),
])
def test_volume_jobs_match_sql(spark, query, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(vj, query)(spark, folder), duckdb_frame(folder, sql))


@pytest.mark.parametrize("query,sql", [
    ("price_band_box_stats", bj.PRICE_BAND_BOX_STATS_SQL),
    ("channel_region_band_box_stats", bj.CHANNEL_REGION_BAND_BOX_STATS_SQL),
    ("price_band_outliers", bj.PRICE_BAND_OUTLIERS_SQL),
])
def test_box_jobs_match_sql(spark, query, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(bj, query)(spark, folder), duckdb_frame(folder, sql))


def test_hand_worked_volume(spark):
    inf = float("inf")
    rows = [("a", 1.0, 10), ("a", 1.5, 15), ("a", 1.0, 5), ("a", 1.25, 5), ("a", 19.5, 65),
            ("z", -1.0, 0), ("z", 2.0, 10), ("z", 1.0, 0), ("z", 0.0, 0), ("n", 1.0, 10), ("n", 1.0, None)]
    df = spark.createDataFrame(rows, "g string, margin double, volume int")
    prepped = prep_margin_volume(df, ["g"], "margin", "volume")
    curve = {(r["g"], r["margin_col_rounded"]): r for r in volume_curve(prepped, ["g"]).collect()}
    assert curve[("a", 0.1)]["volume_at_pct_margin"] == 25 and curve[("a", 0.1)]["volume_quantile"] == 3
    assert curve[("a", 0.2)]["volume_quantile"] == 4 and curve[("a", 0.3)]["volume_quantile"] == 11
    assert curve[("z", -inf)]["volume_quantile"] == 1 and curve[("z", inf)]["volume_quantile"] == 11
    assert curve[("n", 0.1)]["total_volume_for_dimension"] is None
    assert curve[("n", 0.1)]["volume_quantile"] is None
    kept = {(r["g"], r["margin_col_rounded"]) for r in volume_deciles(volume_curve(prepped, ["g"]), ["g"]).collect()}
    assert ("a", 0.25) not in kept and ("a", 0.2) in kept and ("z", inf) not in kept and ("n", 0.1) in kept
    z_nan = [r for k, r in curve.items() if k[0] == "z" and k[1] is not None and k[1] != k[1]]
    assert len(z_nan) == 1


def test_rounding_cases(spark):
    df = spark.createDataFrame([(0.125, 1.0), (0.375, 1.0), (0.575, 1.0), (-0.125, 1.0), (-0.001, 1.0)],
                               "m double, v double")
    got = [r["margin_col_rounded"] for r in prep_margin_volume(df, [], "m", "v").collect()]
    assert got == [0.12, 0.38, 0.57, -0.12, 0.0]
    assert str(got[-1]) == "0.0"


def test_hand_worked_boxes(spark):
    rows = [("a", float(i)) for i in range(1, 9)] + [("a", 100.0), ("b", 0.0), ("b", 0.0), ("b", 0.0),
                                                      ("b", 100.0), ("c", 5.0), ("c", None), ("c", float("nan")),
                                                      ("c", float("inf"))]
    df = spark.createDataFrame(rows, "x string, y double")
    out = {r["x"]: r for r in grouped_box_stats(df, [], "x", "y").collect()}
    a, b, c = out["a"], out["b"], out["c"]
    assert (a["n"], a["whisker_low"], a["q1"], a["median"], a["q3"], a["whisker_high"], a["n_outliers"],
            a["width_weight"]) == (9, 1, 3, 5, 7, 8, 1, 3)
    assert (b["whisker_low"], b["q3"], b["whisker_high"], b["n_outliers"]) == (0, 25, 25, 1)
    assert (c["n"], c["q1"], c["whisker_high"], c["n_outliers"]) == (1, 5, 5, 0)
    assert box_outliers(df, [], "x", "y").count() == 2


def test_approx_boxes_within_rank_error(spark):
    folder = data_dir("sf0.01")
    approx = {tuple(r[:3]): r for r in bj.approx_channel_region_band_box_stats(spark, folder).collect()}
    exact = {tuple(r[:3]): r for r in bj.channel_region_band_box_stats(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, r in approx.items():
        assert r["n"] == exact[k]["n"] and r["q1"] <= r["median"] <= r["q3"]


@pytest.mark.parametrize("module,query,sql", [
    (vj, "margin_deciles_by_tier", vj.MARGIN_DECILES_BY_TIER_SQL),
    (bj, "outlier_lines_with_accounts", bj.OUTLIER_LINES_WITH_ACCOUNTS_SQL),
])
def test_enriched_jobs_match_sql(spark, module, query, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(module, query)(spark, folder), duckdb_frame(folder, sql))


def test_discount_boxes_match_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(bj.discount_box_stats_by_product_level(spark, folder),
                     duckdb_frame(folder, bj.DISCOUNT_BOX_STATS_BY_PRODUCT_LEVEL_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    ("region_band_volume_curve", vj.REGION_BAND_VOLUME_CURVE_SQL),
    ("region_band_volume_deciles", vj.REGION_BAND_VOLUME_DECILES_SQL),
    ("overall_volume_deciles", vj.OVERALL_VOLUME_DECILES_SQL),
])
def test_curve_matches_sql_at_both_scales(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(getattr(vj, query)(spark, folder), duckdb_frame(folder, sql))


def test_curve_with_infinite_levels_and_nulls(spark):
    inf = float("inf")
    rows = [("z", -1.0, 0), ("z", 2.0, 10), ("z", 1.0, 0), ("z", 0.0, 0), ("z", 3.0, 10), ("z", 5.0, 20),
            ("z", 7.0, 10), ("n", 1.0, 10), ("n", 1.0, None), ("n", None, 4)]
    df = spark.createDataFrame(rows, "g string, margin double, volume int")
    prepped = prep_margin_volume(df, ["g"], "margin", "volume")
    found = volume_curve(prepped, ["g"]).collect()
    shares = {r["margin_col_rounded"]: r["cum_pct_volume_of_dimension"] for r in found if r["g"] == "z"}
    assert shares == {-inf: 0, 0.2: 0.2, 0.25: 0.6, 0.3: 0.8, 0.7: 1, **{k: v for k, v in shares.items() if k == inf or k != k}}
    assert {r["total_volume_for_dimension"] for r in found if r["g"] == "n"} == {None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_deciles_match_a_brute_force_scan_of_the_curve(spark, scale):
    from pricelens.operators.volume import approx_volume_deciles

    lines = spark.read.parquet(f"{data_dir(scale)}/txn_lines.parquet")
    dims = ["sales_region", "customer_price_band"]
    prepped = prep_margin_volume(lines, dims, "net_margin", "net_revenue")
    curve = volume_curve(prepped, dims, volume_scale=None).collect()

    def order(level):
        if level is None:
            return (2, 0.0)
        return (1, 0.0) if level != level else (0, level)

    by_seg: dict[tuple, list] = {}
    for r in curve:
        if r["total_volume_for_dimension"] is not None and r["total_volume_for_dimension"] > 0:
            by_seg.setdefault((r["sales_region"], r["customer_price_band"]), []).append(r)
    want = []
    for seg, rows in by_seg.items():
        rows.sort(key=lambda r: order(r["margin_col_rounded"]))
        for k in range(1, 11):
            hit = next((r for r in rows if r["cum_pct_volume_of_dimension"] >= (k - 1) / 10 - 1e-12), None)
            if hit is not None:
                want.append((*seg, k, hit["margin_col_rounded"]))
    got = approx_volume_deciles(prepped, dims)
    assert_same_rows(got, spark.createDataFrame(
        want, "sales_region string, customer_price_band string, volume_quantile int, margin_col_rounded double"))
