"""Box-plot statistics jobs over the transaction lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.operators.boxes import approx_grouped_box_stats, box_outliers, grouped_box_stats
from pricelens.sources.tables import read_table

# DuckDB statement of grouped box statistics, used by the tests.
# Placeholders: {keys} ("a, b"), {join} (null-safe key equality of f and v), {value}.
BOX_STATS_SQL_TEMPLATE = """
WITH v AS (
  SELECT {keys}, {value} AS y FROM txn_lines WHERE {value} IS NOT NULL AND isfinite({value})
),
q AS (
  SELECT {keys}, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
         quantile_cont(y, 0.75) AS q3
  FROM v GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT {f_keys}, any_value(f.n) AS n,
  least(any_value(f.q1), min(v.y) FILTER (WHERE v.y >= f.lo AND v.y <= f.hi)) AS whisker_low,
  any_value(f.q1) AS q1, any_value(f.median) AS median, any_value(f.q3) AS q3,
  greatest(any_value(f.q3), max(v.y) FILTER (WHERE v.y >= f.lo AND v.y <= f.hi)) AS whisker_high,
  count(*) FILTER (WHERE v.y < f.lo OR v.y > f.hi) AS n_outliers,
  sqrt(any_value(f.n)) AS width_weight
FROM f JOIN v ON {join}
GROUP BY {f_keys}
"""

BOX_OUTLIERS_SQL_TEMPLATE = """
WITH v AS (
  SELECT {keys}, {value} AS y FROM txn_lines WHERE {value} IS NOT NULL AND isfinite({value})
),
q AS (
  SELECT {keys}, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM v GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high FROM q)
SELECT t.line_id, {t_keys}, t.{value}, f.fence_low, f.fence_high
FROM txn_lines t JOIN f ON {t_join}
WHERE isfinite(t.{value}) AND (t.{value} < f.fence_low OR t.{value} > f.fence_high)
"""


def _box_sql(keys: list[str], value: str = "net_margin_pct") -> str:
    return BOX_STATS_SQL_TEMPLATE.format(
        keys=", ".join(keys), value=value, f_keys=", ".join(f"f.{k}" for k in keys),
        join=" AND ".join(f"f.{k} IS NOT DISTINCT FROM v.{k}" for k in keys))


def _outliers_sql(keys: list[str], value: str = "net_margin_pct") -> str:
    return BOX_OUTLIERS_SQL_TEMPLATE.format(
        keys=", ".join(keys), value=value, t_keys=", ".join(f"t.{k}" for k in keys),
        t_join=" AND ".join(f"f.{k} IS NOT DISTINCT FROM t.{k}" for k in keys))


BAND = "customer_price_band"
CHANNEL_REGION = ["order_channel", "sales_region"]
MARGIN_PCT = "net_margin_pct"

PRICE_BAND_BOX_STATS_SQL = _box_sql([BAND])
CHANNEL_REGION_BAND_BOX_STATS_SQL = _box_sql(CHANNEL_REGION + [BAND])
PRICE_BAND_OUTLIERS_SQL = _outliers_sql([BAND])
DISCOUNT_BOX_STATS_BY_PRODUCT_LEVEL_SQL = _box_sql(["order_channel", "product_level_2"], "discount_on_theoretical")
OUTLIER_LINES_WITH_ACCOUNTS_SQL = f"""
SELECT o.line_id, o.account_id, a.account_name, a.account_segment, o.order_channel, o.sales_region,
       o.customer_price_band, o.net_margin_pct,
       CASE WHEN o.net_margin_pct < o.fence_low THEN 'low' ELSE 'high' END AS side
FROM (
  WITH v AS (SELECT order_channel, sales_region, customer_price_band, net_margin_pct AS y FROM txn_lines
             WHERE net_margin_pct IS NOT NULL AND isfinite(net_margin_pct)),
  q AS (SELECT order_channel, sales_region, customer_price_band, quantile_cont(y, 0.25) AS q1,
               quantile_cont(y, 0.75) AS q3 FROM v GROUP BY ALL)
  SELECT t.line_id, t.account_id, t.order_channel, t.sales_region, t.customer_price_band, t.net_margin_pct,
         q.q1 - 1.5 * (q.q3 - q.q1) AS fence_low, q.q3 + 1.5 * (q.q3 - q.q1) AS fence_high
  FROM txn_lines t JOIN q ON t.order_channel IS NOT DISTINCT FROM q.order_channel
    AND t.sales_region IS NOT DISTINCT FROM q.sales_region
    AND t.customer_price_band IS NOT DISTINCT FROM q.customer_price_band
  WHERE isfinite(t.net_margin_pct)
) o LEFT JOIN accounts a ON o.account_id = a.account_id
WHERE o.net_margin_pct < o.fence_low OR o.net_margin_pct > o.fence_high
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_lines")


def price_band_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of net margin percent per customer price band."""
    return grouped_box_stats(_lines(spark, folder), [], BAND, MARGIN_PCT)


def channel_region_band_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of net margin percent by price band within every channel and region."""
    return grouped_box_stats(_lines(spark, folder), CHANNEL_REGION, BAND, MARGIN_PCT)


def approx_channel_region_band_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """As the grouped box statistics, with sketch quartiles (rank error within 1% of n)."""
    return approx_grouped_box_stats(_lines(spark, folder), CHANNEL_REGION, BAND, MARGIN_PCT)


def price_band_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose net margin percent lies outside their price band's box fences."""
    lines = _lines(spark, folder).select("line_id", BAND, MARGIN_PCT)
    out = box_outliers(lines, [], BAND, MARGIN_PCT)
    return out.select("line_id", BAND, MARGIN_PCT, "fence_low", "fence_high")


def outlier_lines_with_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Margin outliers per channel, region and price band with the buyer's name and segment."""
    lines = _lines(spark, folder).select("line_id", "account_id", *CHANNEL_REGION, BAND, MARGIN_PCT)
    out = box_outliers(lines, CHANNEL_REGION, BAND, MARGIN_PCT)
    accounts = read_table(spark, folder, "accounts").select("account_id", "account_name", "account_segment")
    # One row per account in the master: an equi-join that cannot multiply lines.
    enriched = out.join(accounts, "account_id", "left")
    side = F.when(col_ref(MARGIN_PCT) < F.col("fence_low"), F.lit("low")).otherwise(F.lit("high"))
    return enriched.select("line_id", "account_id", "account_name", "account_segment", *CHANNEL_REGION, BAND,
                           MARGIN_PCT, side.alias("side"))


def discount_box_stats_by_product_level(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of the discount on theoretical revenue by product level 2 within each channel.

    Shows where discounting spreads widest and which product groups carry outlier discounts.
    """
    return grouped_box_stats(_lines(spark, folder), ["order_channel"], "product_level_2",
                             "discount_on_theoretical")
