from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from pricelens.functions.columns import strict_sum
from pricelens.operators.cutoffs import load_cutoff_set
from pricelens.plans import percentile_jobs, tier_jobs, volume_jobs
from pricelens.streaming import line_stats

JOBS = {"monthly percentiles": percentile_jobs.monthly_margin_percentiles, "monthly deciles": volume_jobs.monthly_volume_deciles,
        "tier migration": tier_jobs.tier_migration_yoy, "late lines": tier_jobs.late_line_tier_changes}


@pytest.mark.parametrize("name", JOBS)
def test_periods_are_utc_in_any_session(spark, name):
    def rows():
        return sorted(map(str, JOBS[name](spark, data_dir("sf0.001")).collect()))

    expected = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strict_sums_keep_small_amounts_and_miss_nan(spark):
    rows = [("small", 0.004), ("small", 0.004), ("nan", float("nan")), ("nan", 5.0), ("null", None), ("null", 1.0),
            ("tiny", 0.0000004), ("tiny", 0.0000004), ("tiny", 0.0000004), ("infinite", float("inf")), ("infinite", 5.0)]
    sums = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(strict_sum(F.col("v"), 6).alias("s"))
    assert {r["k"]: r["s"] for r in sums.collect()} == {
        "small": 0.008, "nan": None, "null": None, "tiny": pytest.approx(0.0000012), "infinite": float("inf")}


def test_jobs_and_summaries_add_amounts_below_a_cent(spark):
    # Account 1 overtakes account 2 only by parts of a cent.
    lines = spark.sql("""
        SELECT 'north' AS sales_region, a AS account_id, v AS net_revenue, v AS net_margin, 'p' AS customer_price_band,
               timestamp '2024-01-05' AS invoice_ts, timestamp '2024-01-06' AS loaded_at
        FROM VALUES (1, 0.004D), (1, 0.004D), (2, 0.007D) AS t(a, v)""")
    cutoffs = load_cutoff_set(spark.read.parquet(f"{data_dir('sf0.001')}/tier_cutoffs.parquet"), tier_jobs.STANDARD_SET)
    assert tier_jobs.late_line_changes_job(lines, cutoffs, "2025-01-01 00:00:00").count() == 0
    snapshots = tier_jobs.monthly_snapshots_job(lines, cutoffs).collect()
    tiers = line_stats.account_tiers_from_summary(line_stats.account_totals_summary(lines), cutoffs).collect()
    assert {r["account_id"]: r["total"] for r in snapshots} == {1: 0.008, 2: 0.007}
    assert {r["account_id"]: r["abcd_aggregated_value_for_account_id_by_sales_region"] for r in tiers} == {1: 0.008, 2: 0.007}
    curve = line_stats.curve_from_summary(line_stats.level_volume_summary(lines)).collect()
    assert [r["total_volume_for_dimension"] for r in curve] == [0.015]
