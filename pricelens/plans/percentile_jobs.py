"""Peer percentile jobs over the transaction lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import utc_month
from pricelens.operators.cutoffs import load_cutoff_set
from pricelens.operators.percentiles import (
    approx_group_percentiles,
    group_percentiles,
    peer_bracket,
    prep_values,
)
from pricelens.plans.tier_jobs import (
    LINES_WITH_TIER_LABEL_SOURCE,
    STANDARD_SET,
    account_tiers_job,
    lines_with_tier_job,
)
from pricelens.session import new_work_dir
from pricelens.sources.tables import read_table, write_table

# DuckDB statement of 19 type-7 percentiles per segment, used by the tests.
# Placeholders: {dims} (comma list, may be empty), {value} and {source}.
GROUP_PERCENTILES_SQL_TEMPLATE = """
WITH v AS (
  SELECT {dims_select} CASE WHEN isnan({value}) THEN NULL ELSE {value} END AS value_col FROM {source}
),
q AS (
  SELECT {dims_select} quantile_cont(value_col, [0.05,0.1,0.15,0.2,0.25,0.3,0.35,0.4,0.45,0.5,0.55,0.6,0.65,0.7,0.75,0.8,0.85,0.9,0.95]) AS qs
  FROM v {group_by}
)
SELECT {dims_select} qs[k] AS percentile_calculated, CAST(k * 5 AS VARCHAR) || '%' AS percentile_name
FROM q, range(1, 20) t(k)
"""


def _percentiles_sql(dims: list[str], value: str, source: str = "txn_lines") -> str:
    dims_select = "".join(f"{d}, " for d in dims)
    group_by = f"GROUP BY {', '.join(dims)}" if dims else ""
    return GROUP_PERCENTILES_SQL_TEMPLATE.format(dims_select=dims_select, value=value, source=source,
                                                 group_by=group_by)


REGION_CHANNEL_MARGIN_PERCENTILES_SQL = _percentiles_sql(["sales_region", "order_channel"], "net_margin_pct")
REVENUE_PERCENTILES_OVERALL_SQL = _percentiles_sql([], "net_revenue")
DISCOUNT_PERCENTILES_BY_BAND_SQL = _percentiles_sql(
    ["customer_price_band", "order_channel", "product_level_1"], "discount_on_theoretical")
MONTHLY_MARGIN_PERCENTILES_SQL = _percentiles_sql(
    ["month", "sales_region"], "net_margin_pct",
    "(SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, * FROM txn_lines)")
MARGIN_PERCENTILES_BY_TIER_SQL = _percentiles_sql(["sales_region", "label"], "net_margin_pct",
                                                  LINES_WITH_TIER_LABEL_SOURCE)
LINE_PEER_BRACKET_SQL = """
WITH q AS (
  SELECT sales_region, order_channel,
         quantile_cont(CASE WHEN isnan(net_margin_pct) THEN NULL ELSE net_margin_pct END,
                       [0.05,0.1,0.15,0.2,0.25,0.3,0.35,0.4,0.45,0.5,0.55,0.6,0.65,0.7,0.75,0.8,0.85,0.9,0.95]) AS qs
  FROM txn_lines GROUP BY ALL
)
SELECT t.line_id, t.sales_region, t.order_channel, t.net_margin_pct,
       CASE WHEN t.net_margin_pct IS NULL OR isnan(t.net_margin_pct) OR q.qs IS NULL THEN NULL
            ELSE CAST(len(list_filter(q.qs, lambda x: x <= t.net_margin_pct)) AS INTEGER) END AS bracket
FROM txn_lines t JOIN q ON t.sales_region IS NOT DISTINCT FROM q.sales_region
                       AND t.order_channel IS NOT DISTINCT FROM q.order_channel
"""
PREP_VALUES_SQL = "SELECT sales_region, order_channel, net_margin_pct AS value_col FROM txn_lines"

REGION_CHANNEL = ["sales_region", "order_channel"]
MARGIN_PCT = "net_margin_pct"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_lines")


def prep_values_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines narrowed to region, channel and net margin percent as ``value_col``."""
    return prep_values(_lines(spark, folder), REGION_CHANNEL, MARGIN_PCT)


def region_channel_margin_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Nineteen exact percentiles of net margin percent per region and channel."""
    return group_percentiles(prep_values(_lines(spark, folder), REGION_CHANNEL, MARGIN_PCT), REGION_CHANNEL)


def revenue_percentiles_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Nineteen exact percentiles of line net revenue over the whole table."""
    return group_percentiles(prep_values(_lines(spark, folder), [], "net_revenue"), [])


def discount_percentiles_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Peer discount percentiles per price band, channel and product level 1."""
    dims = ["customer_price_band", "order_channel", "product_level_1"]
    return group_percentiles(prep_values(_lines(spark, folder), dims, "discount_on_theoretical"), dims)


def monthly_margin_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Nineteen percentiles of net margin percent per UTC invoice month and region."""
    lines = _lines(spark, folder).withColumn("month", utc_month(F.col("invoice_ts")))
    return group_percentiles(prep_values(lines, ["month", "sales_region"], MARGIN_PCT),
                             ["month", "sales_region"])


def approx_region_channel_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch percentiles of net margin percent per region and channel (rank error under 1%)."""
    return approx_group_percentiles(prep_values(_lines(spark, folder), REGION_CHANNEL, MARGIN_PCT),
                                    REGION_CHANNEL, accuracy=10000)


def line_peer_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's net margin percent placed among its region and channel peers' percentiles."""
    lines = _lines(spark, folder)
    peers = group_percentiles(prep_values(lines, REGION_CHANNEL, MARGIN_PCT), REGION_CHANNEL)
    out = peer_bracket(lines.select("line_id", *REGION_CHANNEL, MARGIN_PCT), REGION_CHANNEL, MARGIN_PCT, peers)
    return out.select("line_id", "sales_region", "order_channel", MARGIN_PCT, "bracket")


def margin_percentiles_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of line net margin percent per region and account tier.

    The (region, tier, value) rows are written once to the work folder: the
    quantile step reads its input more than once (segment sizes, then the
    quantiles, and twice more for very large segments), and reading three
    narrow columns back is cheaper than repeating the tiering and the join.
    """
    lines = _lines(spark, folder)
    cutoffs = load_cutoff_set(read_table(spark, folder, "tier_cutoffs"), STANDARD_SET)
    tiers = account_tiers_job(lines, cutoffs)
    tagged = lines_with_tier_job(lines.select("sales_region", "account_id", MARGIN_PCT), tiers,
                                 "abcd_label_for_account_id_by_sales_region") \
        .withColumnRenamed("account_tier_label", "label")
    values = write_table(prep_values(tagged, ["sales_region", "label"], MARGIN_PCT),
                         new_work_dir(spark, "margin_values_by_tier"))
    return group_percentiles(values, ["sales_region", "label"])
