"""Tiering jobs over the transaction lines.

Each ``*_job`` function takes the input DataFrames and returns the result; the
functions taking ``(spark, folder)`` read the tables of a data folder and are the
runnable entry points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref, exact_parts, exact_sum, nan_to_null, strict_sum, utc_date, utc_month
from pricelens.operators.cutoffs import CutoffSet, check_cutoff_sets, load_cutoff_set
from pricelens.operators.history import validity_periods, with_value_at
from pricelens.operators.tiers import (
    abcd_classify,
    abcd_classify_long,
    abcd_classify_named,
    interval_of,
    object_totals,
    rank_and_tier,
    stack_long_tiers,
    tier_label,
)
from pricelens.operators.ranking import cume_dist_within
from pricelens.operators.segments import join_spread
from pricelens.session import new_work_dir
from pricelens.sources.tables import read_table, write_table

# DuckDB statement of tiering, used by the tests as an independent statement of the
# rules. Placeholders: {dims_sel} ("a, b, "), {group} ("a, b, obj"), {partition}
# ("a, b, "), {obj}, {value}, {cutoff_set} and {source} (a table or subquery).
TIERS_SQL_TEMPLATE = """
WITH cut AS (
  SELECT label, min_pct_lower_values,
         COALESCE(interval_id, CAST(row_number() OVER (ORDER BY min_pct_lower_values) AS INTEGER)) AS interval_id
  FROM tier_cutoffs WHERE cutoff_set = '{cutoff_set}'
),
last_cut AS (SELECT max(min_pct_lower_values) AS t_last FROM cut),
totals AS (
  SELECT {dims_sel}{obj},
         CASE WHEN count({value}) = count(*)
              THEN CAST(sum(CAST({value} AS DECIMAL(38,2))) AS DOUBLE) END AS total
  FROM {source} GROUP BY {group}
),
ranked AS (
  SELECT *, CASE WHEN total IS NOT NULL THEN
           cume_dist() OVER (PARTITION BY {partition} total IS NULL ORDER BY total) END AS cumedist_pct
  FROM totals
),
bucketed AS (
  SELECT r.*, CASE WHEN r.cumedist_pct IS NULL THEN NULL ELSE
     CAST((SELECT count(*) FROM cut WHERE min_pct_lower_values <= r.cumedist_pct)
          - CASE WHEN r.cumedist_pct = (SELECT t_last FROM last_cut) THEN 1 ELSE 0 END AS INTEGER) END
     AS interval_id
  FROM ranked r
)
SELECT b.*,
       CASE WHEN b.cumedist_pct IS NULL THEN 'PNA'
            ELSE 'P' || CAST(CAST(round_even(b.cumedist_pct * 100, 0) AS BIGINT) AS VARCHAR) END
         AS percentile_name,
       c.label, c.min_pct_lower_values
FROM bucketed b LEFT JOIN cut c ON b.interval_id = c.interval_id
"""


def tiers_sql(dims: list[str], obj: str, value: str = "net_revenue", cutoff_set: str = "abcd_standard",
              source: str = "txn_lines") -> str:
    return TIERS_SQL_TEMPLATE.format(
        dims_sel="".join(f"{d}, " for d in dims), group=", ".join(dims + [obj]),
        partition="".join(f"{d}, " for d in dims), obj=obj, value=value, cutoff_set=cutoff_set, source=source)


def _named_account_sql(value: str = "net_revenue", cutoff_set: str = "abcd_standard",
                       source: str = "txn_lines") -> str:
    return f"""
SELECT sales_region, account_id, total AS abcd_aggregated_value_for_account_id_by_sales_region,
       cumedist_pct, percentile_name, interval_id, label AS abcd_label_for_account_id_by_sales_region,
       min_pct_lower_values
FROM ({tiers_sql(["sales_region"], "account_id", value, cutoff_set, source)})
"""


def _long_sql(dims: list[str], obj: str) -> str:
    return f"""
SELECT CAST({obj} AS VARCHAR) AS identifier_value, '{obj}' AS identifier_variable, total AS aggregated_value,
       'net_revenue' AS value_variable, '{"_".join(dims)}' AS dimension, label
FROM ({tiers_sql(dims, obj)})
"""


ACCOUNT_REVENUE_TIERS_SQL = _named_account_sql()
ACCOUNT_MARGIN_TIERS_SQL = _named_account_sql("net_margin", "abc_classic")
UNNUMBERED_TIERS_SQL = _named_account_sql(cutoff_set="bands_unnumbered")
LATE_START_TIERS_SQL = _named_account_sql(cutoff_set="starts_late")
PRODUCT_TIERS_SQL = f"""
SELECT product_level_1, product_id, total AS abcd_for_product_id_on_product_level_1, cumedist_pct,
       percentile_name, interval_id, label, min_pct_lower_values
FROM ({tiers_sql(["product_level_1"], "product_id")})
"""
ACCOUNT_TIERS_LONG_SQL = _long_sql(["sales_region"], "account_id")
STACKED_TIERS_LONG_SQL = f"{_long_sql(['sales_region'], 'account_id')} UNION ALL {_long_sql(['product_level_1'], 'product_id')}"
PRODUCT_TIERS_WITH_MASTER_SQL = f"""
SELECT t.product_level_1, t.product_id, p.sku, p.product_name, p.status,
       t.total AS abcd_for_product_id_on_product_level_1, t.cumedist_pct, t.label
FROM ({tiers_sql(["product_level_1"], "product_id")}) t LEFT JOIN products p ON t.product_id = p.product_id
"""
TIER_COUNTS_BY_REGION_SQL = f"""
SELECT sales_region, label, count(*) AS accounts, sum(total) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY sales_region) AS share_of_accounts
FROM ({tiers_sql(["sales_region"], "account_id")}) GROUP BY sales_region, label
"""
TIER_MIGRATION_SQL = f"""
SELECT COALESCE(a.sales_region, b.sales_region) AS sales_region, COALESCE(a.account_id, b.account_id) AS account_id,
       a.total AS total_2023, a.label AS label_2023, b.total AS total_2024, b.label AS label_2024,
       CASE WHEN a.label IS NULL OR b.label IS NULL THEN NULL
            WHEN b.interval_id > a.interval_id THEN 'up' WHEN b.interval_id < a.interval_id THEN 'down'
            ELSE 'same' END AS moved
FROM ({tiers_sql(["sales_region"], "account_id", source="(SELECT * FROM txn_lines WHERE year(invoice_ts) = 2023)")}) a
FULL OUTER JOIN ({tiers_sql(["sales_region"], "account_id", source="(SELECT * FROM txn_lines WHERE year(invoice_ts) = 2024)")}) b
  ON a.sales_region IS NOT DISTINCT FROM b.sales_region AND a.account_id IS NOT DISTINCT FROM b.account_id
"""
LATE_LINE_TIER_CHANGES_SQL = f"""
SELECT COALESCE(a.sales_region, b.sales_region) AS sales_region, COALESCE(a.account_id, b.account_id) AS account_id,
       a.label AS label_as_of, b.label AS label_final, a.total AS total_as_of, b.total AS total_final
FROM ({tiers_sql(["sales_region"], "account_id", source="(SELECT * FROM txn_lines WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')")}) a
FULL OUTER JOIN ({tiers_sql(["sales_region"], "account_id")}) b
  ON a.sales_region IS NOT DISTINCT FROM b.sales_region AND a.account_id IS NOT DISTINCT FROM b.account_id
WHERE a.label IS DISTINCT FROM b.label
"""
_SNAPSHOT_SOURCE = """(
  SELECT m.snapshot_month, t.* FROM
    (SELECT CAST(unnest(generate_series(min(date_trunc('month', invoice_ts)), max(date_trunc('month', invoice_ts)),
                                         INTERVAL 1 MONTH)) AS DATE) AS snapshot_month FROM txn_lines) m
    JOIN txn_lines t ON t.invoice_ts < m.snapshot_month + INTERVAL 1 MONTH)"""
MONTHLY_TIER_SNAPSHOTS_SQL = f"""
SELECT snapshot_month, sales_region, account_id, total, cumedist_pct, label
FROM ({tiers_sql(["snapshot_month", "sales_region"], "account_id", source=_SNAPSHOT_SOURCE)})
"""
TIER_STABILITY_SQL = f"""
WITH s AS ({MONTHLY_TIER_SNAPSHOTS_SQL}),
c AS (
  SELECT *, lag(label) OVER (PARTITION BY sales_region, account_id ORDER BY snapshot_month) AS prev_label,
         row_number() OVER (PARTITION BY sales_region, account_id ORDER BY snapshot_month) AS rn
  FROM s
)
SELECT sales_region, account_id, count(*) AS snapshots,
       count(*) FILTER (WHERE rn > 1 AND label IS DISTINCT FROM prev_label) AS tier_changes,
       CASE WHEN count(*) > 1 THEN 1 - (count(*) FILTER (WHERE rn > 1 AND label IS DISTINCT FROM prev_label))
                                    / (count(*) - 1) END AS share_kept,
       arg_max(label, snapshot_month) AS last_label
FROM c GROUP BY sales_region, account_id
"""
LINES_WITH_ACCOUNT_TIER_SQL = f"""
SELECT t.*, k.label AS account_tier_label, k.cumedist_pct AS account_cumedist_pct
FROM txn_lines t LEFT JOIN ({tiers_sql(["sales_region"], "account_id")}) k
  ON t.sales_region IS NOT DISTINCT FROM k.sales_region AND t.account_id IS NOT DISTINCT FROM k.account_id
"""
LINES_WITH_TIER_LABEL_SOURCE = f"""(
SELECT t.*, k.label AS label
FROM txn_lines t LEFT JOIN ({tiers_sql(["sales_region"], "account_id")}) k
  ON t.sales_region IS NOT DISTINCT FROM k.sales_region AND t.account_id IS NOT DISTINCT FROM k.account_id)"""

STANDARD_SET = "abcd_standard"
REGION = "sales_region"
ACCOUNT = "account_id"
REVENUE = "net_revenue"


def _inputs(spark: SparkSession, folder: str, cutoff_set: str) -> tuple[DataFrame, CutoffSet]:
    lines = read_table(spark, folder, "txn_lines")
    cutoffs = load_cutoff_set(read_table(spark, folder, "tier_cutoffs"), cutoff_set)
    return lines, cutoffs


def account_tiers_job(lines: DataFrame, cutoffs: CutoffSet, value: str = REVENUE) -> DataFrame:
    """Accounts tiered within their sales region; a null region or account is a value of its own."""
    return abcd_classify_named(lines, cutoffs, value, ACCOUNT, [REGION])


def cutoff_set_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which threshold sets can be used for tiering, and why the others cannot."""
    return check_cutoff_sets(read_table(spark, folder, "tier_cutoffs"))


def account_abcd_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts ranked by net revenue within each region, standard ABCD tiers; written as a table."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    return write_table(account_tiers_job(lines, cutoffs), new_work_dir(spark, "account_abcd_tiers"))


def account_margin_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts ranked by total net margin within each region, classic ABC tiers."""
    lines, cutoffs = _inputs(spark, folder, "abc_classic")
    return account_tiers_job(lines, cutoffs, value="net_margin")


def tiers_unnumbered_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Account tiers with a threshold set whose interval numbers are given by threshold order."""
    lines, cutoffs = _inputs(spark, folder, "bands_unnumbered")
    return account_tiers_job(lines, cutoffs)


def tiers_late_first_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Account tiers with a set starting above zero; the lowest ranks stay untiered."""
    lines, cutoffs = _inputs(spark, folder, "starts_late")
    return account_tiers_job(lines, cutoffs)


def approx_account_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Account tiers with sketch ranks (error within 0.01) for very large account counts."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    total = "abcd_aggregated_value_for_account_id_by_sales_region"
    label = "abcd_label_for_account_id_by_sales_region"
    out = rank_and_tier(object_totals(lines, REVENUE, ACCOUNT, [REGION], total), cutoffs, [REGION],
                        total, label_col=label, rank_method="approx")
    return out.select(REGION, ACCOUNT, total, "cumedist_pct", "interval_id", label,
                      "min_pct_lower_values")


def abcd_classify_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products tiered by net revenue within their level-1 category (standard set)."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    return abcd_classify(lines, cutoffs, REVENUE, "product_id", ["product_level_1"])


def abcd_classify_long_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account tiers by region in the fixed six-column long shape."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    return abcd_classify_long(lines, cutoffs, REVENUE, ACCOUNT, [REGION])


def abcd_tiers_stacked(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by region and products by level-1 category in one long-form table."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    return stack_long_tiers([
        abcd_classify_long(lines, cutoffs, REVENUE, ACCOUNT, [REGION]),
        abcd_classify_long(lines, cutoffs, REVENUE, "product_id", ["product_level_1"]),
    ])


def product_tiers_with_master(spark: SparkSession, folder: str) -> DataFrame:
    """Product tiers within level-1 category with SKU, name and status from the product master."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    products = read_table(spark, folder, "products").select("product_id", "sku", "product_name", "status")
    tiers = abcd_classify(lines, cutoffs, REVENUE, "product_id", ["product_level_1"])
    # The master has one row per product; the join is an equi-join on its key.
    joined = tiers.join(products, "product_id", "left")
    return joined.select("product_level_1", "product_id", "sku", "product_name", "status",
                         "abcd_for_product_id_on_product_level_1", "cumedist_pct", "label")


def tier_counts_job(tiers: DataFrame, label_col: str, total_col: str) -> DataFrame:
    counts = tiers.groupBy(REGION, col_ref(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(col_ref(total_col)).alias("revenue"))
    per_region = tiers.groupBy(REGION).agg(F.count(F.lit(1)).alias("__region_n"))
    joined = counts.join(per_region.withColumnRenamed(REGION, "__r"),
                         F.col(REGION).eqNullSafe(F.col("__r")))
    return joined.select(REGION, "label", F.col("accounts").cast("long"), F.col("revenue").cast("double"),
                         (F.col("accounts") / F.col("__region_n")).alias("share_of_accounts"))


def tier_counts_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and their net revenue per region and tier, with each tier's share of accounts."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    tiers = account_tiers_job(lines, cutoffs)
    return tier_counts_job(tiers, "abcd_label_for_account_id_by_sales_region",
                           "abcd_aggregated_value_for_account_id_by_sales_region")


def _tiers_per_run(lines: DataFrame, cutoffs: CutoffSet, run: F.Column, run_col: str) -> DataFrame:
    """Tiers of several runs at once: one aggregate keyed by (run, region, account) and one rank
    partitioned by (run, region). ``run`` may be null for lines outside every run."""
    tagged = lines.withColumn(run_col, run).where(F.col(run_col).isNotNull())
    totals = object_totals(tagged, REVENUE, ACCOUNT, [run_col, REGION], "total")
    return rank_and_tier(totals, cutoffs, [run_col, REGION], "total")


def tier_migration_job(lines: DataFrame, cutoffs: CutoffSet, first_year: int = 2023,
                       second_year: int = 2024) -> DataFrame:
    year = F.year(utc_date(F.col("invoice_ts")))
    run = F.when(year.isin(first_year, second_year), year)
    tiers = _tiers_per_run(lines, cutoffs, run, "__year")
    a, b = str(first_year), str(second_year)
    wide = tiers.groupBy(REGION, ACCOUNT).agg(
        F.max(F.when(F.col("__year") == first_year, F.col("total"))).alias(f"total_{a}"),
        F.max(F.when(F.col("__year") == first_year, F.col("label"))).alias(f"label_{a}"),
        F.max(F.when(F.col("__year") == second_year, F.col("total"))).alias(f"total_{b}"),
        F.max(F.when(F.col("__year") == second_year, F.col("label"))).alias(f"label_{b}"),
        F.max(F.when(F.col("__year") == first_year, F.col("interval_id"))).alias("__i1"),
        F.max(F.when(F.col("__year") == second_year, F.col("interval_id"))).alias("__i2"))
    moved = F.when(F.col(f"label_{a}").isNull() | F.col(f"label_{b}").isNull(), F.lit(None)) \
        .when(F.col("__i2") > F.col("__i1"), F.lit("up")) \
        .when(F.col("__i2") < F.col("__i1"), F.lit("down")) \
        .otherwise(F.lit("same"))
    return wide.select(REGION, ACCOUNT, f"total_{a}", f"label_{a}", f"total_{b}", f"label_{b}",
                       moved.alias("moved"))


def tier_migration_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's regional tier in 2023 against its tier in 2024."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    return tier_migration_job(lines, cutoffs)


def late_line_changes_job(lines: DataFrame, cutoffs: CutoffSet, as_of: str) -> DataFrame:
    """Tiers from lines loaded before ``as_of`` against tiers from all lines; changed labels only.

    Both runs come from one aggregate per (region, account) with conditional sums,
    so every line is read and shuffled once; the two runs are then ranked together
    in one window partitioned by (run, region).
    """
    early = F.col("loaded_at") < F.to_utc_timestamp(F.to_timestamp(F.lit(as_of)), F.current_timezone())
    rev = F.col(REVENUE)
    pairs = lines.groupBy(REGION, ACCOUNT).agg(
        strict_sum(rev, 6).alias("__total_all"),
        exact_sum(F.when(early, rev)).alias("__sum_early"),
        F.count(F.when(early, 1)).alias("__n_early"),
        F.count(F.when(early, nan_to_null(rev.cast("double")))).alias("__nn_early"))
    final_run = pairs.select(F.lit(1).alias("__run"), REGION, ACCOUNT, F.col("__total_all").alias("total"))
    early_run = pairs.where(F.col("__n_early") > 0).select(
        F.lit(0).alias("__run"), REGION, ACCOUNT,
        F.when(F.col("__n_early") == F.col("__nn_early"), F.col("__sum_early")).alias("total"))
    tiers = rank_and_tier(final_run.unionByName(early_run), cutoffs, ["__run", REGION], "total")
    wide = tiers.groupBy(REGION, ACCOUNT).agg(
        F.max(F.when(F.col("__run") == 0, F.col("label"))).alias("label_as_of"),
        F.max(F.when(F.col("__run") == 1, F.col("label"))).alias("label_final"),
        F.max(F.when(F.col("__run") == 0, F.col("total"))).alias("total_as_of"),
        F.max(F.when(F.col("__run") == 1, F.col("total"))).alias("total_final"))
    return wide.where(~F.col("label_as_of").eqNullSafe(F.col("label_final")))


def late_line_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose regional tier changes once lines loaded after 2025-01-01 arrive."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    return late_line_changes_job(lines, cutoffs, "2025-01-01 00:00:00")


def lines_with_tier_job(lines: DataFrame, tiers: DataFrame, label_col: str,
                        rank_col: str = "cumedist_pct") -> DataFrame:
    """Every line with its (region, account) tier; null keys match null keys.

    The tier table has one row per (region, account) and is far smaller than the
    lines, so AQE broadcasts it when it fits and shuffles otherwise; the lines of a
    hot account are dealt over many tasks.
    """
    t = tiers.select(REGION, ACCOUNT, col_ref(label_col).alias("account_tier_label"),
                     F.col(rank_col).alias("account_cumedist_pct"))
    return join_spread(lines, t, [REGION, ACCOUNT])


def lines_with_account_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction line with its account's regional tier; written as a table."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    tiers = account_tiers_job(lines, cutoffs)
    out = lines_with_tier_job(lines, tiers, "abcd_label_for_account_id_by_sales_region")
    return write_table(out, new_work_dir(spark, "lines_with_account_tier"))


def monthly_snapshots_job(lines: DataFrame, cutoffs: CutoffSet) -> DataFrame:
    """Cumulative tier snapshots at every month end, from one aggregate and two windows.

    Monthly sums per (region, account) are computed once; each pair is then
    carried forward from its first month to the last month of the data, and a
    running sum gives the cumulative total per snapshot. Ranks are partitioned by
    (snapshot month, region), so months rank in parallel.
    """
    from pyspark.sql import Window

    month = utc_month(F.col("invoice_ts"))
    exact, rest = exact_parts(F.col(REVENUE))
    monthly = lines.groupBy(F.col(REGION), F.col(ACCOUNT), month.alias("__m")).agg(
        F.sum(exact).alias("__sum"), F.sum(rest).alias("__rest"),
        F.count(F.when(nan_to_null(F.col(REVENUE).cast("double")).isNull(), 1)).alias("__nulls"))
    # The last snapshot month is one scalar, read to the driver once.
    last = lines.agg(F.max(month).alias("__last")).first()["__last"]
    firsts = monthly.groupBy(REGION, ACCOUNT).agg(F.min("__m").alias("__first"))
    grid = firsts.select(
        REGION, ACCOUNT,
        F.explode(F.sequence(F.col("__first"), F.lit(last), F.expr("interval 1 month")))
        .alias("snapshot_month"))
    cond = (F.col(REGION).eqNullSafe(F.col("__r")) & F.col(ACCOUNT).eqNullSafe(F.col("__a"))
            & (F.col("snapshot_month") == F.col("__m")))
    m2 = monthly.select(F.col(REGION).alias("__r"), F.col(ACCOUNT).alias("__a"), "__m", "__sum", "__rest", "__nulls")
    filled = grid.join(m2, cond, "left")
    w = Window.partitionBy(REGION, ACCOUNT).orderBy("snapshot_month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = filled.withColumn("__run", F.coalesce(F.sum("__sum").over(w).cast("double"), F.lit(0.0)) + F.sum("__rest").over(w)) \
        .withColumn("__run_nulls", F.sum(F.coalesce(F.col("__nulls"), F.lit(0))).over(w)) \
        .withColumn("total", F.when(F.col("__run_nulls") == 0, F.col("__run")))
    ranked = cume_dist_within(cum.select("snapshot_month", REGION, ACCOUNT, "total"),
                              ["snapshot_month", REGION], "total", "cumedist_pct")
    interval = interval_of(F.col("cumedist_pct"), cutoffs.thresholds)
    return ranked.select("snapshot_month", REGION, ACCOUNT, "total", "cumedist_pct",
                         tier_label(interval, cutoffs).alias("label"))


def monthly_tier_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's regional tier at every month end, on revenue invoiced so far; written as a table."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    out = monthly_snapshots_job(lines, cutoffs)
    return write_table(out, new_work_dir(spark, "monthly_tier_snapshots"))


def account_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's regional tiers as validity periods, from the month-end snapshots; written as a table."""
    periods = validity_periods(monthly_tier_snapshots(spark, folder), [REGION, ACCOUNT], "snapshot_month", "label")
    return write_table(periods, new_work_dir(spark, "account_tier_history"))


def lines_with_tier_at_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction line with the tier its account held on the invoice date; written as a table."""
    out = with_value_at(read_table(spark, folder, "txn_lines"), account_tier_history(spark, folder), [REGION, ACCOUNT],
                        utc_date(F.col("invoice_ts")), "label", "tier_at_invoice", "tier_since", "previous_tier")
    return write_table(out, new_work_dir(spark, "lines_with_tier_at_invoice"))


def tier_stability_job(snapshots: DataFrame) -> DataFrame:
    """Per account: snapshots held, tier changes between consecutive months, the share of
    month-to-month steps that kept the tier, and the latest tier.

    One window per (region, account) over its months; no row leaves its account.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(REGION, ACCOUNT).orderBy("snapshot_month")
    steps = snapshots.withColumn("__prev", F.lag("label").over(w)) \
        .withColumn("__rn", F.row_number().over(w))
    changed = (F.col("__rn") > 1) & ~F.col("label").eqNullSafe(F.col("__prev"))
    out = steps.groupBy(REGION, ACCOUNT).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(changed, 1)).alias("tier_changes"),
        F.max_by("label", "snapshot_month").alias("last_label"))
    share = F.when(F.col("snapshots") > 1,
                   F.lit(1.0) - F.col("tier_changes") / (F.col("snapshots") - 1))
    return out.select(REGION, ACCOUNT, "snapshots", "tier_changes", share.alias("share_kept"), "last_label")


def tier_stability_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """How often each account's regional tier changes from one month-end snapshot to the next."""
    lines, cutoffs = _inputs(spark, folder, STANDARD_SET)
    return tier_stability_job(monthly_snapshots_job(lines, cutoffs))


__all__ = [
    "account_abcd_tiers", "account_margin_tiers", "tiers_unnumbered_cutoffs",
    "tiers_late_first_threshold", "approx_account_tiers", "abcd_classify_products",
    "abcd_classify_long_accounts", "abcd_tiers_stacked", "product_tiers_with_master",
    "tier_counts_by_region", "tier_migration_yoy", "late_line_tier_changes",
    "lines_with_account_tier", "monthly_tier_snapshots", "cutoff_set_check",
    "account_tier_history", "lines_with_tier_at_invoice",
]
