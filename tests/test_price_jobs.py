"""Clean lines, tier history and the jobs on them, against SQL, laws and plain look-ups."""
from __future__ import annotations

import datetime as dt
import os
import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_frame
from pricelens.operators.cleaning import clean_lines
from pricelens.operators.history import validity_periods, with_value_at
from pricelens.plans import price_jobs, tier_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_lines_match_sql_and_stay_as_they_are(spark, scale):
    folder = data_dir(scale)
    cleaned = price_jobs.clean_txn_lines(spark, folder)
    accounts = spark.read.parquet(f"{folder}/accounts.parquet")
    assert_same_rows(cleaned, duckdb_frame(folder, price_jobs.CLEAN_LINES_SQL))
    again = clean_lines(cleaned, accounts, "home_region")
    doubled = spark.read.parquet(f"{folder}/txn_lines.parquet")
    doubled = clean_lines(doubled.unionByName(doubled.where("line_id % 3 = 0")), accounts, "home_region")
    for other in (again, doubled):
        assert cleaned.exceptAll(other).count() == 0 and other.count() == cleaned.count()


def test_votes_of_an_invoice(spark):
    """Invented regions: two valid names that differ only in case and accents, and some spellings."""
    names = spark.createDataFrame([("Süd",), ("SUD",), ("Nord",)], "home_region string")
    rows = [(1, 10, "Nord", "Web"), (2, 10, "süd", None), (3, 10, None, None), (3, 10, None, None),  # one exact name
            (4, 20, " nórd ", None), (5, 20, "?", "EDI"), (6, 20, None, "Web"),  # none exact, one matched
            (7, 30, "Nord", None), (8, 30, "Süd", None), (9, 30, "NORD", None), (10, 30, None, None),  # two exact ones
            (11, 40, "sud", None), (12, 50, "x", None), (13, 50, None, "Web")]
    lines = spark.createDataFrame(rows, "line_id int, invoice_id int, sales_region string, order_channel string")
    found = {r["line_id"]: (r["sales_region"], r["order_channel"]) for r in clean_lines(lines, names, "home_region").collect()}
    assert found == {1: ("Nord", "Web"), 2: ("Nord", "Web"), 3: ("Nord", "Web"), 4: ("Nord", None), 5: ("Nord", "EDI"), 6: ("Nord", "Web"),
                     7: ("Nord", None), 8: ("Süd", None), 9: ("Nord", None), 10: (None, None), 11: ("SUD", None), 12: ("x", "Web"), 13: (None, "Web")}


def test_lines_do_not_gather_by_region(spark):
    """One region may hold most lines, so only invoices may decide which task gets a line."""
    names = spark.createDataFrame([("Nord",)], "home_region string")
    lines = spark.createDataFrame([(1, 10, "nord", None)], "line_id int, invoice_id int, sales_region string, order_channel string")
    plan = clean_lines(lines, names, "home_region")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(invoice_id" in plan and "hashpartitioning(sales_region" not in plan


def test_more_lines_take_more_tasks(spark):
    """Whatever the session's number of shuffle partitions, a task gets no more lines when the table grows."""
    names = spark.createDataFrame([("Nord",)], "home_region string")
    for millions in (3, 6):
        lines = spark.range(millions * 1_000_000).selectExpr("id line_id", "id div 3 invoice_id", "'nord' sales_region", "'Web' order_channel")
        plan = clean_lines(lines, names, "home_region")._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"hashpartitioning\(invoice_id#\d+L?, (\d+)\)", plan) == [str(millions * 4)]


def test_discount_gaps_match_sql(spark):
    folder = data_dir("sf0.01")
    lines = price_jobs.clean_txn_lines(spark, folder)
    path = os.path.join(lines.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0], "*.parquet")
    sql = price_jobs.DISCOUNT_GAP_SQL.replace("clean_lines", f"read_parquet('{path}')")
    assert_same_rows(price_jobs.discount_gap_job(lines, spark.read.parquet(f"{folder}/accounts.parquet")), duckdb_frame(folder, sql))


def test_discount_gap_by_hand(spark):
    rows = [(1, "b", 100.0, 90.0, 0.1), (1, "b", 100.0, 60.0, 0.4), (2, "b", -50.0, -25.0, 0.5), (None, "b", 10.0, 9.0, 0.1),
            (2, None, 10.0, 1.0, 0.9), (3, "b", 0.0, 0.0, float("nan")), (3, "b", 1.0, 1.0, None)]
    lines = spark.createDataFrame(rows, "account_id int, customer_price_band string, theoretical_revenue double, net_revenue double, "
                                        "discount_on_theoretical double").withColumns({"order_channel": F.lit("c"), "product_level_1": F.lit("p")})
    median = statistics.median([0.1, 0.4, 0.5, 0.1])
    found = {r["account_id"]: (r["account_name"], r["lines"], r["excess_discount"]) for r in price_jobs.discount_gap_job(
        lines, spark.createDataFrame([(1, "One")], "account_id int, account_name string")).collect()}
    assert found == {1: ("One", 2, pytest.approx(100 * (0.4 - median))), 2: (None, 2, pytest.approx(-50 * (0.5 - median))), None: (None, 1, 0)}


def test_peers_do_not_gather_for_their_median(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/txn_lines.parquet")
    gaps = price_jobs.discount_gap_job(lines, spark.read.parquet(f"{data_dir('sf0.001')}/accounts.parquet"))
    plan = gaps._jdf.queryExecution().executedPlan().toString()
    # The other join on these columns also has the range of a discount; it meets counted values, not lines.
    joins = [row for row in plan.splitlines() if "Join" in row and "product_level_1" in row and "__range" not in row]
    assert joins and all("BroadcastHashJoin" in row and "BuildRight" in row for row in joins)


def test_revenue_bridge_adds_up(spark):
    lines = price_jobs.clean_txn_lines(spark, data_dir("sf0.01"))
    rows = price_jobs.revenue_bridge_job(lines).collect()
    effects = ["volume_effect", "price_effect", "new_products", "lost_products", "other_change"]
    for r in rows:
        assert r["revenue_2023"] + sum(r[e] for e in effects) == pytest.approx(r["revenue_2024"], abs=1e-4)
    years = {y: lines.where(f"year(invoice_ts) = {y}").agg(F.sum("net_revenue")).first()[0] for y in (2023, 2024)}
    assert all(sum(r[f"revenue_{y}"] for r in rows) == pytest.approx(total) for y, total in years.items())


def test_revenue_bridge_by_hand(spark):
    rows = [(1, 2023, 10.0, 100.0), (1, 2024, 12.0, 132.0), (2, 2024, 1.0, 7.0), (3, 2023, 1.0, 5.0), (4, 2023, -1.0, -3.0), (4, 2024, 1.0, 4.0), (5, 2022, 1.0, 9.0)]
    lines = spark.createDataFrame([(p, dt.datetime(y, 6, 1), q, r, None, "p") for p, y, q, r in rows],
                                  "product_id int, invoice_ts timestamp, quantity double, net_revenue double, sales_region string, product_level_1 string")
    assert tuple(price_jobs.revenue_bridge_job(lines).first()) == pytest.approx((None, "p", 102, 143, 20, 12, 7, -5, 7))


def plain_periods(snapshots):
    """Runs of equal labels, one snapshot after the other."""
    periods = []
    for month, label in sorted(snapshots):
        if not periods or periods[-1]["label"] != label:
            periods.append({"label": label, "from": month, "months": 0})
        periods[-1]["months"] += 1
    return periods


def test_history_and_look_ups_equal_plain_ones(spark):
    rng = random.Random(7)
    months = [dt.date(2023 + k // 12, k % 12 + 1, 1) for k in range(20)]
    snapshots = [(key, m, rng.choice(["A", "B", None])) for key in ("x", "y", None) for m in months[{"x": 0, "y": 5, None: 19}[key]:]]
    periods = validity_periods(spark.createDataFrame(snapshots, "k string, m date, label string"), ["k"], "m", "label")
    expected = {key: plain_periods([(m, label) for k, m, label in snapshots if k == key]) for key in ("x", "y", None)}
    found = defaultdict(list)
    for r in sorted(periods.collect(), key=lambda r: r["valid_from"]):
        found[r["k"]].append(r)
    for key, runs in expected.items():
        assert [(r["label"], r["valid_from"], r["months"]) for r in found[key]] == [(p["label"], p["from"], p["months"]) for p in runs]
        assert [r["valid_to"] for r in found[key]] == [*(p["from"] for p in runs[1:]), None]
    days = [(k, rng.choice(["x", "y", None, "z"]), dt.date(2022, 12, 1) + dt.timedelta(rng.randrange(700))) for k in range(400)]
    got = with_value_at(spark.createDataFrame(days, "id int, k string, day date"), periods, ["k"], F.col("day"), "label", "held", "since", "earlier")
    for r in got.collect():
        runs = [p for p in expected.get(r["k"], []) if p["from"] <= r["day"]]
        assert (r["held"], r["since"]) == ((runs[-1]["label"], runs[-1]["from"]) if runs else (None, None))
        assert r["earlier"] == (runs[-2]["label"] if len(runs) > 1 else None)
    assert got.count() == 400


def test_every_line_has_one_tier_at_its_date(spark):
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/txn_lines.parquet")
    found = tier_jobs.lines_with_tier_at_invoice(spark, folder)
    assert_same_rows(found.select(*lines.columns), lines)
    assert found.where("tier_since is null or tier_since > to_date(invoice_ts)").count() == 0
    snapshots = tier_jobs.monthly_tier_snapshots(spark, folder).select(
        F.col("sales_region").alias("r"), F.col("account_id").alias("a"), "snapshot_month", "label")
    same = found.join(snapshots, F.col("sales_region").eqNullSafe(F.col("r")) & F.col("account_id").eqNullSafe(F.col("a"))
                      & (F.trunc("invoice_ts", "month") == F.col("snapshot_month")))
    assert same.count() == lines.count() and same.where("not (label <=> tier_at_invoice)").count() == 0
