from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir
from pricelens.plans import box_jobs, export_jobs
from pricelens.sinks.box_export import write_per_group
from pricelens.sinks.csv_export import dated_csv_path, read_csv_export, write_csv_dated


def test_dated_csv_round_trip_of_odd_rows(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('odd')}/txn_lines.parquet")
    day = dt.date(2020, 1, 2)
    write_csv_dated(lines, scratch, "txn_lines", day)
    back = write_csv_dated(lines, scratch, "txn_lines", day)  # a rerun replaces the export
    assert os.path.isdir(os.path.join(scratch, "[2020-01-02]txn_lines.csv"))
    assert_same_rows(back, lines)


def test_dated_csv_text_cases(spark, scratch):
    # Made-up rows: quotes, padding, an empty text and a missing one.
    df = spark.createDataFrame([(1, 'a"b'), (2, "  padded  "), (3, ""), (4, None), (5, "x,\ny")],
                               "k int, s string")
    back = write_csv_dated(df, scratch, "sales", dt.date(2020, 1, 2))
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(os.path.join(dated_csv_path(scratch, "sales", dt.date(2020, 1, 2)), f)).read()
                   for f in os.listdir(dated_csv_path(scratch, "sales", dt.date(2020, 1, 2))) if f.endswith(".csv"))
    assert '"a""b"' in text and "4,NA" in text
    assert read_csv_export(spark, dated_csv_path(scratch, "sales", dt.date(2020, 1, 2)), df.schema).count() == 5


def test_large_parts_are_split(spark, scratch):
    """A part is read whole by one task, so one writing task must not leave all its rows in one part."""
    back = write_csv_dated(spark.range(600_000).coalesce(1), scratch, "ids", dt.date(2020, 1, 2))
    assert len(back.inputFiles()) == 3
    assert back.agg(F.count("id"), F.countDistinct("id"), F.max("id")).first() == (600_000, 600_000, 599_999)


def test_text_equal_to_the_null_mark_is_never_lost(spark, scratch):
    df = spark.createDataFrame([(1, "NA"), (2, None)], "k int, s string")
    with pytest.raises(Exception, match="marks nulls"):
        write_csv_dated(df, scratch, "refused", dt.date(2020, 1, 2))
    back = write_csv_dated(df, scratch, "kept", dt.date(2020, 1, 2), null_text="<missing>")
    assert sorted(back.collect()) == sorted(df.collect())


def test_box_stats_one_output_per_group(spark, scratch):
    folder = data_dir("sf0.01")
    out = os.path.join(scratch, "boxes")
    back = export_jobs.box_stats_per_group(spark, folder, out)
    stats = box_jobs.channel_region_band_box_stats(spark, folder)
    assert_same_rows(back.drop("group_name"), stats)
    names = {r[0] for r in back.select("group_name").distinct().collect()}
    folders = {d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("group_name=")}
    assert len(folders) == len(names)
    expected = {f"{r[0] if r[0] is not None else 'NA'} _ {r[1] if r[1] is not None else 'NA'}"
                for r in stats.select("order_channel", "sales_region").distinct().collect()}
    assert names == expected


def test_group_names_print_missing_keys(spark, scratch):
    df = spark.createDataFrame([("web", "North", 1), ("web", None, 2)], "c string, r string, v int")
    back = write_per_group(df, ["c", "r"], os.path.join(scratch, "groups"))
    assert {r["group_name"] for r in back.collect()} == {"web _ North", "web _ NA"}
    assert back.where(F.col("r").isNull()).count() == 1
