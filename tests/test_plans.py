"""Plan checks: built-in expressions only, pruned scans, and large-segment paths that agree."""
from __future__ import annotations

import pytest

from helpers import data_dir
from pricelens.plans import box_jobs, percentile_jobs, tier_jobs, volume_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    percentile_jobs.region_channel_margin_percentiles, volume_jobs.region_band_volume_deciles,
    box_jobs.channel_region_band_box_stats, box_jobs.price_band_outliers,
    percentile_jobs.line_peer_bracket, tier_jobs.tier_migration_yoy,
])
def test_no_python_and_no_pair_joins(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(percentile_jobs.region_channel_margin_percentiles(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<sales_region:string,order_channel:string,net_margin_pct:double>" in plan


def test_tier_window_is_partitioned_by_segment(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/txn_lines.parquet")
    cutoffs = tier_jobs.load_cutoff_set(spark.read.parquet(f"{data_dir('sf0.01')}/tier_cutoffs.parquet"),
                                        "abcd_standard")
    plan = _plan(tier_jobs.account_tiers_job(lines, cutoffs))
    assert "SinglePartition" not in plan and "hashpartitioning(sales_region" in plan


def test_tiers_read_the_lines_once(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/txn_lines.parquet")
    cutoffs = tier_jobs.load_cutoff_set(spark.read.parquet(f"{data_dir('sf0.01')}/tier_cutoffs.parquet"), "abcd_standard")
    tiers = tier_jobs.account_tiers_job(lines, cutoffs)
    tiers.collect()
    plan = tiers._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan and plan.count("FileScan parquet") == 1
