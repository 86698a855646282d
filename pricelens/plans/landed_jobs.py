"""Jobs over landed CSV exports: ingest, audit and the analyses on the ingested rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricelens.functions.columns import col_ref
from pricelens.operators.boxes import grouped_box_stats
from pricelens.operators.cutoffs import CutoffSet
from pricelens.operators.percentiles import group_percentiles, prep_values
from pricelens.operators.tiers import abcd_classify_named
from pricelens.operators.volume import prep_margin_volume, volume_curve, volume_deciles
from pricelens.session import new_work_dir
from pricelens.sinks.csv_export import write_csv_dated
from pricelens.sources.landing import (
    LANDED_EXPORT_SPEC,
    ColumnSpec,
    discover_layouts,
    file_manifest,
    parse_landed,
    parse_problems,
    read_landed_lines,
    rows_per_file,
)
from pricelens.sources.tables import write_table

CSV_MASK = r"\.csv$"


def _staged(ingested: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Write the columns a job needs from the parsed rows and read them back.

    The quantile, rank and box steps may read their input more than once; reading a
    narrow written table again is far cheaper than parsing the CSV files again.
    """
    spark = ingested.sparkSession
    return write_table(ingested.select(*[col_ref(c) for c in columns]), new_work_dir(spark, name))


def find_folders(root: str, depth: int) -> list[str]:
    """Folders exactly ``depth`` levels below ``root`` (for example ``landing/<unit>/<area>``).

    A directory walk on the driver: it reads folder names only, never files.
    """
    from pyarrow import fs as pafs

    from pricelens.sources.records import filesystem

    level = [root.rstrip("/")]
    for _ in range(depth):
        nxt = []
        for folder in level:
            fs, inner = filesystem(folder)
            for info in fs.get_file_info(pafs.FileSelector(inner, recursive=False, allow_not_found=True)):
                if info.type == pafs.FileType.Directory:
                    nxt.append(f"{folder}/{info.base_name}")
        level = sorted(nxt)
    return level


def ingest_landed(spark: SparkSession, folders: Sequence[str], mask: str = CSV_MASK,
                  spec: Sequence[ColumnSpec] = LANDED_EXPORT_SPEC,
                  clean_names: bool = True) -> tuple[DataFrame, DataFrame]:
    """List the folders, read every matching file once and return (manifest, typed rows)."""
    manifest = file_manifest(spark, folders, mask)
    layouts = discover_layouts(manifest)
    rows = parse_landed(read_landed_lines(manifest, layouts), layouts, spec, clean_names)
    return manifest, rows


def landed_csv_ingest(spark: SparkSession, folders: Sequence[str], out_path: str,
                      mask: str = CSV_MASK) -> DataFrame:
    """Load every landed export into one typed table with lineage and clean names; write it."""
    _, rows = ingest_landed(spark, folders, mask)
    return write_table(rows, out_path)


def landed_parse_problems(spark: SparkSession, folders: Sequence[str], mask: str = CSV_MASK,
                          spec: Sequence[ColumnSpec] = LANDED_EXPORT_SPEC) -> DataFrame:
    """Every present cell of a typed column that failed its type."""
    manifest = file_manifest(spark, folders, mask)
    layouts = discover_layouts(manifest)
    return parse_problems(read_landed_lines(manifest, layouts), layouts, spec)


def landed_rows_per_file(spark: SparkSession, folders: Sequence[str], mask: str = CSV_MASK) -> DataFrame:
    """Rows loaded per source file, and how many of them lack a revenue."""
    manifest, rows = ingest_landed(spark, folders, mask)
    return rows_per_file(rows, manifest)


def landed_customer_tiers(spark: SparkSession, ingested: DataFrame, cutoffs: CutoffSet,
                          out_path: str) -> DataFrame:
    """Customers tiered by net revenue within their sales region; written as a table."""
    rows = _staged(ingested, ["sales_region", "customer_id", "net_revenue"], "landed_customer_revenue")
    tiers = abcd_classify_named(rows, cutoffs, "net_revenue", "customer_id", ["sales_region"])
    return write_table(tiers, out_path)


def landed_peer_percentiles(ingested: DataFrame, export_folder: str, run_date: dt.date) -> DataFrame:
    """19 percentiles of margin percent per region and channel, exported as a dated CSV."""
    dims = ["sales_region", "order_channel"]
    values = _staged(prep_values(ingested, dims, "net_margin_"), [*dims, "value_col"], "landed_margin_values")
    result = group_percentiles(values, dims)
    return write_csv_dated(result, export_folder, "peer_margin_percentiles", run_date)


def landed_volume_deciles(ingested: DataFrame) -> DataFrame:
    """Margin-by-volume deciles per sales region on the ingested rows."""
    prepped = prep_margin_volume(ingested, ["sales_region"], "net_margin", "net_revenue")
    return volume_deciles(volume_curve(prepped, ["sales_region"]), ["sales_region"])


def landed_box_stats(ingested: DataFrame) -> DataFrame:
    """Box statistics of margin percent by price band within channel."""
    rows = _staged(ingested, ["order_channel", "customer_price_band", "net_margin_"], "landed_box_values")
    return grouped_box_stats(rows, ["order_channel"], "customer_price_band", "net_margin_")
