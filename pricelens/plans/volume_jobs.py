"""Margin-by-volume jobs over the transaction lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import utc_month
from pricelens.operators.cutoffs import load_cutoff_set
from pricelens.operators.volume import (
    approx_volume_deciles,
    prep_margin_volume,
    volume_curve,
    volume_deciles,
)
from pricelens.plans.tier_jobs import (
    LINES_WITH_TIER_LABEL_SOURCE,
    STANDARD_SET,
    account_tiers_job,
    lines_with_tier_job,
)
from pricelens.sources.tables import read_table

# DuckDB statement of the margin-by-volume curve, used by the tests.
# Placeholders: {dims_select} ("a, b, " or ""), {partition} ("PARTITION BY a, b" or ""),
# {source} (a table or subquery with net_margin and net_revenue).
VOLUME_CURVE_SQL_TEMPLATE = """
WITH p AS (
  SELECT {dims_select} net_margin AS margin_col, net_revenue AS volume_col,
    CASE WHEN net_margin IS NULL OR net_revenue IS NULL THEN NULL
         WHEN net_revenue = 0 THEN CASE WHEN net_margin > 0 THEN 'inf'::DOUBLE
                                        WHEN net_margin < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END
         ELSE net_margin / net_revenue END AS margin_pct
  FROM {source}
),
r AS (
  SELECT *, CASE WHEN isfinite(margin_pct) THEN round_even(margin_pct * 100, 0) / 100 + 0.0
                 ELSE margin_pct END AS margin_col_rounded
  FROM p
),
h AS (
  SELECT {dims_select} margin_col_rounded,
         CASE WHEN count(volume_col) = count(*) THEN sum(CAST(volume_col AS DECIMAL(38,2))) END AS lvl
  FROM r GROUP BY ALL
),
t AS (
  SELECT *,
    CASE WHEN count(lvl) OVER ({partition}) = count(*) OVER ({partition}) THEN sum(lvl) OVER ({partition}) END AS total,
    sum(lvl) OVER ({partition} ORDER BY margin_col_rounded ASC NULLS LAST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM h
)
SELECT {dims_select} margin_col_rounded,
  CAST(lvl AS DOUBLE) AS volume_at_pct_margin,
  CAST(total AS DOUBLE) AS total_volume_for_dimension,
  CASE WHEN total <> 0 THEN CAST(lvl AS DOUBLE) / CAST(total AS DOUBLE) END AS pct_volume_of_dimension,
  CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_pct_volume_of_dimension,
  CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE
    CAST((SELECT count(*) FROM range(0, 11) k(k)
          WHERE k * abs(total) <= 10 * running * sign(total)) AS INTEGER) END AS volume_quantile
FROM t
"""

VOLUME_DECILES_SQL_TEMPLATE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {dims_select} volume_quantile
                               ORDER BY margin_col_rounded ASC NULLS LAST) AS rn
  FROM ({curve})
) WHERE rn = 1
"""


def _curve_sql(dims: list[str], source: str = "txn_lines") -> str:
    return VOLUME_CURVE_SQL_TEMPLATE.format(
        dims_select="".join(f"{d}, " for d in dims),
        partition=f"PARTITION BY {', '.join(dims)}" if dims else "", source=source)


def _deciles_sql(dims: list[str], source: str = "txn_lines") -> str:
    return VOLUME_DECILES_SQL_TEMPLATE.format(dims_select="".join(f"{d}, " for d in dims),
                                              curve=_curve_sql(dims, source))


SEGMENT = ["sales_region", "customer_price_band"]
MONTHLY_SOURCE = "(SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, * FROM txn_lines)"

REGION_BAND_VOLUME_CURVE_SQL = _curve_sql(SEGMENT)
REGION_BAND_VOLUME_DECILES_SQL = _deciles_sql(SEGMENT)
PRODUCT_LEVEL_VOLUME_CURVE_SQL = _curve_sql(["product_level_2"])
OVERALL_VOLUME_DECILES_SQL = _deciles_sql([])
MONTHLY_VOLUME_DECILES_SQL = _deciles_sql(["month", "sales_region"], MONTHLY_SOURCE)
MARGIN_DECILES_BY_TIER_SQL = _deciles_sql(["sales_region", "label"], LINES_WITH_TIER_LABEL_SOURCE)
PREP_MARGIN_VOLUME_SQL = """
SELECT sales_region, customer_price_band, net_margin AS margin_col, net_revenue AS volume_col,
  CASE WHEN net_margin IS NULL OR net_revenue IS NULL THEN NULL
       WHEN net_revenue = 0 THEN CASE WHEN net_margin > 0 THEN 'inf'::DOUBLE
                                      WHEN net_margin < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END
       ELSE net_margin / net_revenue END AS margin_pct,
  CASE WHEN isfinite(margin_pct) THEN round_even(margin_pct * 100, 0) / 100 + 0.0
       ELSE margin_pct END AS margin_col_rounded
FROM txn_lines
"""


def _prepped(spark: SparkSession, folder: str, dims: list[str], lines: DataFrame | None = None) -> DataFrame:
    lines = lines if lines is not None else read_table(spark, folder, "txn_lines")
    return prep_margin_volume(lines, dims, "net_margin", "net_revenue")


def prep_margin_volume_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines narrowed to region, price band, margin and volume with the margin ratio."""
    return _prepped(spark, folder, SEGMENT)


def region_band_volume_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, share and cumulative share at each margin level per region and price band."""
    return volume_curve(_prepped(spark, folder, SEGMENT), SEGMENT)


def region_band_volume_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest margin level reaching each tenth of volume, per region and price band."""
    return volume_deciles(volume_curve(_prepped(spark, folder, SEGMENT), SEGMENT), SEGMENT)


def product_level_volume_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Margin-by-volume curve per product level 2."""
    return volume_curve(_prepped(spark, folder, ["product_level_2"]), ["product_level_2"])


def overall_volume_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Margin levels at which each tenth of all net revenue is reached, one global segment."""
    return volume_deciles(volume_curve(_prepped(spark, folder, []), []), [])


def monthly_volume_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Volume deciles of margin per UTC invoice month and region."""
    lines = read_table(spark, folder, "txn_lines").withColumn(
        "month", utc_month(F.col("invoice_ts")))
    dims = ["month", "sales_region"]
    return volume_deciles(volume_curve(_prepped(spark, folder, dims, lines), dims), dims)


def approx_region_band_volume_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Margin level reaching each tenth of volume per region and price band, double precision."""
    return approx_volume_deciles(_prepped(spark, folder, SEGMENT), SEGMENT)


def margin_deciles_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Volume deciles of margin per region and account tier."""
    lines = read_table(spark, folder, "txn_lines")
    cutoffs = load_cutoff_set(read_table(spark, folder, "tier_cutoffs"), STANDARD_SET)
    tiers = account_tiers_job(lines, cutoffs)
    tagged = lines_with_tier_job(lines.select("sales_region", "account_id", "net_margin", "net_revenue"),
                                 tiers, "abcd_label_for_account_id_by_sales_region") \
        .withColumnRenamed("account_tier_label", "label")
    dims = ["sales_region", "label"]
    return volume_deciles(volume_curve(_prepped(spark, folder, dims, tagged), dims), dims)
