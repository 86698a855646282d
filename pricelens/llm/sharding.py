"""Shards of nearly equal size by longest-processing-time scheduling.

Rows that must stay together share a key. Keys are hashed into a fixed number of units, so a
group never leaves its unit and the scheduler sees a bounded table however large the corpus
is. Units go, largest first, to the least-loaded shard of a heap.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = 65_536
BLOCKS = 1024


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Assign ``(unit, size)`` pairs to shards, largest first; ties go by unit and shard number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed.append((unit, shard))
    return placed


def assign_shards(rows: DataFrame, key: Column, size: Column, shards: int, units: int = UNITS) -> DataFrame:
    """Add ``shard`` (0 to shards-1) so that equal keys share a shard and shard sizes are near equal.

    The driver handles at most ``units`` pairs of numbers, and as many are broadcast. A null
    key is a group of its own, a null size counts as 0. One group larger than a fair share
    makes its shard larger: groups are never split. An empty table stays empty.
    """
    spark = rows.sparkSession
    unit = F.pmod(F.xxhash64(key), F.lit(units)).cast("int")
    loads = rows.groupBy(unit.alias("unit")).agg(F.sum(F.coalesce(size, F.lit(0))).cast("long").alias("size"))
    placed = least_loaded([(r["unit"], r["size"]) for r in loads.collect()], shards)
    plan = spark.createDataFrame(placed, "__unit int, shard int")
    return rows.withColumn("__unit", unit).join(F.broadcast(plan), "__unit").drop("__unit")


def number_within(rows: DataFrame, group: str, order: list[str], name: str = "slot",
                  blocks: int = BLOCKS) -> DataFrame:
    """Number the rows of each group from 0 without gaps, spread over ``blocks`` tasks a group.

    Each block numbers its own rows and starts where the blocks before it end, so a group of
    any size is never sorted in one task.
    """
    from pyspark.sql import Window

    blocked = rows.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    counts = blocked.groupBy(group, "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    local = F.row_number().over(Window.partitionBy(group, "__block").orderBy(*order)) - 1
    return (blocked.withColumn("__local", local).join(F.broadcast(starts), [group, "__block"])
            .withColumn(name, (F.col("__start") + F.col("__local")).cast("long"))
            .drop("__block", "__local", "__start"))
