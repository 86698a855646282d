from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_frame
from pricelens.operators.cutoffs import CutoffSet, Tier, load_cutoff_set
from pricelens.operators.ranking import cume_dist_within
from pricelens.operators.tiers import abcd_classify, abcd_classify_long, abcd_classify_named
from pricelens.plans import tier_jobs

STANDARD = CutoffSet("std", (Tier(1, "D", 0.0), Tier(2, "C", 0.5), Tier(3, "B", 0.8), Tier(4, "A", 0.95)))


@pytest.mark.parametrize("query,sql", [
    ("account_abcd_tiers", tier_jobs.ACCOUNT_REVENUE_TIERS_SQL),
    ("account_margin_tiers", tier_jobs.ACCOUNT_MARGIN_TIERS_SQL),
    ("tiers_unnumbered_cutoffs", tier_jobs.UNNUMBERED_TIERS_SQL),
    ("tiers_late_first_threshold", tier_jobs.LATE_START_TIERS_SQL),
])
def test_account_tiers_match_sql(spark, query, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(tier_jobs, query)(spark, folder), duckdb_frame(folder, sql))


def test_hand_worked_tiers(spark):
    rows = [("N", "c1", 60), ("N", "c1", 40), ("N", "c2", 50), ("N", "c3", 50), ("N", "c4", 20),
            ("N", "c5", 10), ("N", "c6", 5), ("N", "c6", None), ("S", "c1", 1), ("W", "c7", None)]
    df = spark.createDataFrame(rows, "region string, customer string, revenue int")
    out = {(r[0], r[1]): r for r in abcd_classify(df, STANDARD, "revenue", "customer", ["region"]).collect()}
    assert out[("N", "c1")]["abcd_for_customer_on_region"] == 100
    assert (out[("N", "c2")]["cumedist_pct"], out[("N", "c2")]["percentile_name"], out[("N", "c2")]["label"]) \
        == (0.8, "P80", "B")
    assert out[("N", "c4")]["label"] == "D" and out[("N", "c5")]["percentile_name"] == "P20"
    assert out[("N", "c6")]["abcd_for_customer_on_region"] is None
    assert out[("N", "c6")]["percentile_name"] == "PNA" and out[("N", "c6")]["interval_id"] is None
    assert out[("S", "c1")]["label"] == "A" and out[("W", "c7")]["label"] is None
    named = abcd_classify_named(df, STANDARD, "revenue", "customer", ["region"])
    assert "abcd_label_for_customer_by_region" in named.columns
    long = abcd_classify_long(df, STANDARD, "revenue", "customer", ["region"])
    first = long.where((F.col("identifier_value") == "c1") & (F.col("aggregated_value") == 100)).collect()
    assert [tuple(r) for r in first] == [("c1", "customer", 100.0, "revenue", "region", "A")]


def test_last_threshold_falls_below(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 21)], "v int").withColumn("o", F.col("v"))
    out = {r["o"]: r["label"] for r in abcd_classify(df, STANDARD, "v", "o", []).collect()}
    assert [out[i] for i in (9, 10, 15, 16, 19, 20)] == ["D", "C", "C", "B", "B", "A"]


def test_ranks_equal_the_plain_window(spark):
    totals = spark.read.parquet(f"{data_dir('sf0.01')}/txn_lines.parquet").groupBy("sales_region", "account_id") \
        .agg(F.when(F.count("*") != 3, F.round(F.sum("net_revenue"), -2)).alias("v"))  # with ties and nulls
    w = Window.partitionBy("sales_region", F.col("v").isNull()).orderBy("v")
    assert_same_rows(cume_dist_within(totals, ["sales_region"], "v", "rank"),
                     totals.withColumn("rank", F.when(F.col("v").isNotNull(), F.cume_dist().over(w))))


def test_unusable_sets_rejected(spark):
    bad = spark.createDataFrame([("s", "x", 0.0, 1), ("s", "y", 0.0, 2)],
                                "cutoff_set string, label string, min_pct_lower_values double, interval_id int")
    with pytest.raises(ValueError):
        load_cutoff_set(bad, "s")
    check = tier_jobs.check_cutoff_sets(bad).collect()[0]
    assert check["usable"] is False and check["problem"]


@pytest.mark.parametrize("query,sql", [
    ("abcd_classify_products", tier_jobs.PRODUCT_TIERS_SQL),
    ("abcd_classify_long_accounts", tier_jobs.ACCOUNT_TIERS_LONG_SQL),
    ("abcd_tiers_stacked", tier_jobs.STACKED_TIERS_LONG_SQL),
    ("product_tiers_with_master", tier_jobs.PRODUCT_TIERS_WITH_MASTER_SQL),
    ("tier_counts_by_region", tier_jobs.TIER_COUNTS_BY_REGION_SQL),
    ("tier_migration_yoy", tier_jobs.TIER_MIGRATION_SQL),
    ("late_line_tier_changes", tier_jobs.LATE_LINE_TIER_CHANGES_SQL),
    ("monthly_tier_snapshots", tier_jobs.MONTHLY_TIER_SNAPSHOTS_SQL),
    ("lines_with_account_tier", tier_jobs.LINES_WITH_ACCOUNT_TIER_SQL),
])
def test_tier_jobs_match_sql(spark, query, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(tier_jobs, query)(spark, folder), duckdb_frame(folder, sql))


@pytest.mark.parametrize("query", ["account_abcd_tiers", "tier_migration_yoy", "late_line_tier_changes",
                                   "monthly_tier_snapshots"])
def test_tier_jobs_on_odd_rows(spark, query):
    folder = data_dir("odd")
    sql = {"account_abcd_tiers": tier_jobs.ACCOUNT_REVENUE_TIERS_SQL,
           "tier_migration_yoy": tier_jobs.TIER_MIGRATION_SQL,
           "late_line_tier_changes": tier_jobs.LATE_LINE_TIER_CHANGES_SQL,
           "monthly_tier_snapshots": tier_jobs.MONTHLY_TIER_SNAPSHOTS_SQL}[query]
    assert_same_rows(getattr(tier_jobs, query)(spark, folder), duckdb_frame(folder, sql))


def test_lines_of_a_hot_account_meet_their_tier_in_many_tasks(spark):
    """Invented lines: one account, or none, holds nearly all of them."""
    lines = spark.range(450_000).select("id", F.lit("North").alias("sales_region"), F.when(F.col("id") < 150_000, None)
                                        .otherwise(F.when(F.col("id") < 449_990, 7).otherwise(F.col("id"))).alias("account_id"))
    tiers = spark.createDataFrame([("North", 7, "A", 0.5), ("North", None, "B", 0.2), ("North", 449_995, "C", 0.1)],
                                  "sales_region string, account_id long, label string, cumedist_pct double")
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}  # as with large tables
    before = {key: spark.conf.get(key) for key in large}
    for key, value in large.items():
        spark.conf.set(key, value)
    try:
        found = tier_jobs.lines_with_tier_job(lines, tiers, "label").withColumn("task", F.spark_partition_id()) \
            .groupBy("account_tier_label").agg(F.count("id").alias("n"), F.countDistinct("id").alias("ids"), F.countDistinct("task").alias("tasks"))
        found = {r["account_tier_label"]: r for r in found.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {label: (r["n"], r["ids"]) for label, r in found.items()} == {
        "A": (299_990, 299_990), "B": (150_000, 150_000), "C": (1, 1), None: (9, 9)}
    assert found["A"]["tasks"] > 1 and found["B"]["tasks"] > 1


def test_tier_stability_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(tier_jobs.tier_stability_by_account(spark, folder),
                     duckdb_frame(folder, tier_jobs.TIER_STABILITY_SQL))


@pytest.mark.parametrize("query", ["tier_migration_yoy", "late_line_tier_changes", "monthly_tier_snapshots"])
def test_multi_run_jobs_on_odd_rows(spark, query):
    folder = data_dir("odd")
    sql = {"tier_migration_yoy": tier_jobs.TIER_MIGRATION_SQL,
           "late_line_tier_changes": tier_jobs.LATE_LINE_TIER_CHANGES_SQL,
           "monthly_tier_snapshots": tier_jobs.MONTHLY_TIER_SNAPSHOTS_SQL}[query]
    assert_same_rows(getattr(tier_jobs, query)(spark, folder), duckdb_frame(folder, sql))
