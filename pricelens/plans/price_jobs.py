"""Jobs on clean transaction lines: discounts above the peers' median, and what changed revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import exact_sum, finite_or_null, utc_date
from pricelens.operators.cleaning import clean_lines
from pricelens.operators.quantiles import segment_quantiles
from pricelens.operators.segments import join_on_keys
from pricelens.session import new_work_dir
from pricelens.sources.tables import read_table, write_table

PEERS = ["customer_price_band", "order_channel", "product_level_1"]
CATEGORY = ["sales_region", "product_level_1"]

# The cleaning rules in DuckDB's SQL, used by the tests.
CLEAN_LINES_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM txn_lines),
names AS (SELECT DISTINCT home_region AS name, lower(strip_accents(home_region)) AS folded FROM accounts),
spelled AS (
  SELECT *, (SELECT name FROM names WHERE name = sales_region) AS exact,
         lower(strip_accents(regexp_replace(sales_region, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g'))) AS folded
  FROM lines
),
matched AS (
  SELECT s.*, coalesce(s.exact, n.name) AS match
  FROM spelled s LEFT JOIN (SELECT folded, min(name) AS name FROM names GROUP BY folded) n ON s.folded = n.folded
),
votes AS (
  SELECT invoice_id, CASE WHEN count(DISTINCT exact) = 1 THEN min(exact)
                          WHEN count(exact) = 0 AND count(DISTINCT match) = 1 THEN min(match) END AS region,
         CASE WHEN count(DISTINCT order_channel) = 1 THEN min(order_channel) END AS channel
  FROM matched GROUP BY invoice_id
)
SELECT m.* EXCLUDE (exact, folded, match)
       REPLACE (coalesce(v.region, m.match, m.sales_region) AS sales_region, coalesce(m.order_channel, v.channel) AS order_channel)
FROM matched m JOIN votes v USING (invoice_id)
"""

# Discount gaps in DuckDB's SQL over a table clean_lines, used by the tests.
DISCOUNT_GAP_SQL = """
WITH counting AS (
  SELECT *, discount_on_theoretical AS d FROM clean_lines
  WHERE discount_on_theoretical IS NOT NULL AND isfinite(discount_on_theoretical)
),
peers AS (SELECT *, quantile_cont(d, 0.5) OVER (PARTITION BY customer_price_band, order_channel, product_level_1) AS median FROM counting)
SELECT account_id, any_value(a.account_name) AS account_name, count(*) AS lines, sum(theoretical_revenue) AS theoretical_revenue,
       sum(net_revenue) AS net_revenue, sum(CASE WHEN d > median THEN theoretical_revenue * (d - median) ELSE 0 END) AS excess_discount
FROM peers LEFT JOIN accounts a USING (account_id) GROUP BY account_id
"""


def clean_txn_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The billing lines without re-sent copies, each invoice in one correctly spelled region; written as a table."""
    cleaned = clean_lines(read_table(spark, folder, "txn_lines"), read_table(spark, folder, "accounts"), "home_region")
    return write_table(cleaned, new_work_dir(spark, "clean_txn_lines"))


def discount_gap_job(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account, the revenue lost to discounts above the median of lines alike in band, channel and category.

    Only lines with a finite discount count. A line at or below its median adds nothing; returns
    have negative revenue and so lower the sum. A null account, band, channel or category is a
    value of its own. The medians, one row per group of peers, are broadcast, so lines do not gather by group.
    """
    counting = lines.withColumn("__discount", finite_or_null(F.col("discount_on_theoretical"))).where("__discount is not null")
    medians = segment_quantiles(counting, PEERS, "__discount", [0.5]).select(*PEERS, F.col("quantiles")[0].alias("__median"))
    above = F.greatest(F.col("__discount") - F.col("__median"), F.lit(0.0))
    gaps = join_on_keys(counting, F.broadcast(medians), PEERS).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("theoretical_revenue")).alias("theoretical_revenue"),
        exact_sum(F.col("net_revenue")).alias("net_revenue"), exact_sum(F.col("theoretical_revenue") * above).alias("excess_discount"))
    return gaps.join(accounts.select("account_id", "account_name"), "account_id", "left").select(
        "account_id", "account_name", "lines", "theoretical_revenue", "net_revenue", "excess_discount")


def account_discount_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How much revenue each account costs through discounts above its peers' median."""
    return discount_gap_job(clean_txn_lines(spark, folder), read_table(spark, folder, "accounts"))


def revenue_bridge_job(lines: DataFrame, first_year: int = 2023, second_year: int = 2024) -> DataFrame:
    """Per region and category, revenue of two years and the effects that lead from one to the other.

    A product sold in both years splits its change into a volume effect at the old average price
    and a price effect on the new volume. Products without lines in one of the years are new or
    lost; other changes, such as years of returns alone, are put down as such. The first revenue
    and the five effects add up to the second.
    """
    year = F.year(utc_date(F.col("invoice_ts")))
    of_year = lambda y, c: F.coalesce(exact_sum(F.when(year == y, F.col(c))), F.lit(0.0))
    products = lines.where(year.isin(first_year, second_year)).groupBy(*CATEGORY, "product_id").agg(
        of_year(first_year, "quantity").alias("q1"), of_year(second_year, "quantity").alias("q2"),
        of_year(first_year, "net_revenue").alias("r1"), of_year(second_year, "net_revenue").alias("r2"),
        F.count(F.when(year == first_year, 1)).alias("n1"), F.count(F.when(year == second_year, 1)).alias("n2"))
    both = (F.col("q1") > 0) & (F.col("q2") > 0)
    price = F.try_divide("r1", "q1")
    effects = {
        "volume_effect": F.when(both, (F.col("q2") - F.col("q1")) * price),
        "price_effect": F.when(both, F.col("r2") - F.col("q2") * price),
        "new_products": F.when(~both & (F.col("n1") == 0), F.col("r2")),
        "lost_products": F.when(~both & (F.col("n1") > 0) & (F.col("n2") == 0), -F.col("r1")),
        "other_change": F.when(~both & (F.col("n1") > 0) & (F.col("n2") > 0), F.col("r2") - F.col("r1")),
    }
    return products.groupBy(*CATEGORY).agg(
        exact_sum(F.col("r1")).alias(f"revenue_{first_year}"), exact_sum(F.col("r2")).alias(f"revenue_{second_year}"),
        *[F.coalesce(exact_sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()])


def revenue_bridge_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """The change in net revenue from 2023 to 2024 by volume, price, new and lost products."""
    return revenue_bridge_job(clean_txn_lines(spark, folder))
