"""Streamed summaries: merged batches, restarts and replays give the newest totals."""
from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from pricelens.streaming.line_stats import StatsStream, read_line_stream


def _totals(lines):
    return lines.groupBy("k").agg(F.sum("v").alias("total"))


def test_reading_takes_a_snapshot_and_the_batches_after_it(spark, scratch):
    stream = StatsStream(f"{scratch}/checkpoint", f"{scratch}/stats", ("k",), merge_every=3)
    everything = spark.range(0).selectExpr("id k", "id v")
    for part in range(8):  # stops and starts again each time
        rows = spark.range(5).selectExpr(f"if(id = 0, null, id + {part}) k", f"id + {part} v")
        rows.write.mode("append").parquet(f"{scratch}/in")
        everything = everything.union(rows)
        stream.run(_totals(read_line_stream(spark, f"{scratch}/in", rows.schema)))
        assert_same_rows(stream.current(spark), _totals(everything))
    assert stream.last_merged() == 5
    read = {r[0].rsplit("/", 2)[1] for r in stream._rows(spark).select(F.input_file_name()).distinct().collect()}
    assert read == {"batch=5", "batch_id=6", "batch_id=7"}


def test_an_unfinished_snapshot_is_passed_over(spark, scratch):
    stream = StatsStream(f"{scratch}/checkpoint", f"{scratch}/stats", ("k",), merge_every=2)
    for batch in range(5):
        stream.write_batch(spark.createDataFrame([("a", batch), (f"b{batch}", 1)], "k string, total int"), batch)
    stream.write_batch(spark.createDataFrame([("a", 40), ("b4", 1)], "k string, total int"), 4)  # replayed
    expected = {"a": 40, **{f"b{k}": 1 for k in range(5)}}
    assert {r["k"]: r["total"] for r in stream.current(spark).collect()} == expected
    os.remove(f"{scratch}/stats-snapshots/batch=3/_SUCCESS")  # as if its writer had been stopped
    assert stream.last_merged() == 1
    assert {r["k"]: r["total"] for r in stream.current(spark).collect()} == expected
