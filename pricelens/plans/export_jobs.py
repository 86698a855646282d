"""Export jobs: dated CSV extracts and per-group box statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.boxes import grouped_box_stats
from pricelens.session import new_work_dir
from pricelens.sinks.box_export import write_per_group
from pricelens.sinks.csv_export import write_csv_dated
from pricelens.sources.tables import read_table

CHANNEL_REGION = ["order_channel", "sales_region"]


def export_txn_lines_csv(spark: SparkSession, folder: str, out_folder: str | None = None,
                         run_date: dt.date | None = None) -> DataFrame:
    """Export the transaction lines as ``[<date>]txn_lines.csv`` and return them read back."""
    lines = read_table(spark, folder, "txn_lines")
    out_folder = out_folder or new_work_dir(spark, "exports")
    back = write_csv_dated(lines, out_folder, "txn_lines", run_date or dt.date.today())
    return back.select("line_id", "invoice_id", "sales_region", "net_revenue", "order_note")


def box_stats_per_group(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Box statistics by price band within channel and region, one output per (channel, region)."""
    stats = grouped_box_stats(read_table(spark, folder, "txn_lines"), CHANNEL_REGION,
                              "customer_price_band", "net_margin_pct")
    return write_per_group(stats, CHANNEL_REGION, out_path or new_work_dir(spark, "box_stats_by_group"))


def write_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-group box statistics written one output per group; the core columns read back."""
    back = box_stats_per_group(spark, folder)
    return back.select("group_name", "order_channel", "sales_region", "customer_price_band", "n", "q1",
                       "median", "q3")
