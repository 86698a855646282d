"""Packing of token pieces into as few sequences as possible, by best fit in bulk-synchronous rounds.

Pieces of the full length fill a sequence each. The others are placed band by band, longest
first, so that short ones are left to fill what remains. A round matches all waiting pieces of a
band with the gaps of all open sequences at once:

* Pieces and gaps are sorted together by size, from long to short, and numbered in parallel.
* A sweep over that order keeps a balance that each gap raises and each piece lowers. The gap that
  last raised the balance to a piece's level is the tightest one that no longer piece takes, so
  both meet under that number, and equal sizes are told apart by their rank.
* The gaps then shrink by what they took, and the next round begins. New sequences are opened
  when most pieces of a round found no gap.

Sizes are at most the length of a sequence, so a level is crossed at most twice for each size and
no task holds a level of more rows than that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import as_row, field_of, written

SEQUENCE_TOKENS = 1024
# A band holds the pieces of which at least so many fit into an empty sequence, up to the next number.
BANDS = (1, 2, 4, 8, 16, 64)
BLOCKS = 32


def sweep(waiting: DataFrame, gaps: DataFrame, longest: int) -> DataFrame:
    """Add ``sequence`` to pieces ``key, length``: the best fitting gap of ``gaps`` (``sequence, gap``), or null.

    A gap that surely holds several pieces of up to ``longest`` tokens takes part as several equal
    slots. ``key`` is unique; an empty table on either side matches nothing.
    """
    several = F.greatest(F.lit(1), F.floor(F.col("gap") / longest))
    slots = gaps.select("sequence", F.floor(F.col("gap") / several).cast("int").alias("length"),
                        F.explode(F.sequence(F.lit(1).cast("long"), several)).alias("key"))
    events = (waiting.select("key", "length", F.lit(None).cast("long").alias("sequence"), F.lit(-1).alias("step"))
              .unionByName(slots.withColumn("step", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("key", "sequence"), F.lit(BLOCKS))))
    block = ["length", "step", "block"]
    order = [F.desc("length"), F.desc("step")]
    # At most 2 * BLOCKS rows for each length, so one task can add them up and all tasks can hold them.
    before = Window.orderBy(*order, "block").rowsBetween(Window.unboundedPreceding, -1)
    balance = events.groupBy(*block).agg(F.sum("step").alias("change")).select(
        *block, F.coalesce(F.sum("change").over(before), F.lit(0)).alias("balance"))
    rank = F.row_number().over(Window.partitionBy(*block).orderBy("sequence", "key"))
    levels = (events.withColumn("rank", rank).join(F.broadcast(balance), block)
              .withColumn("level", F.col("balance") + F.col("step") * F.col("rank") + (F.col("step") < 0).cast("int")))
    last = F.lag("sequence").over(Window.partitionBy("level").orderBy(*order))
    return levels.withColumn("sequence", last).filter("step < 0").select("key", "length", "sequence")


def _sizes(pieces: DataFrame) -> dict[int, int]:
    """How many pieces there are of each length."""
    return {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}


def _sequences_for(sizes: dict[int, int], size: int) -> int:
    """How many empty sequences take pieces of these sizes, which do not differ by more than a band."""
    count, fitting = sum(sizes.values()), size // max(sizes, default=size)
    return -(-count // fitting) if fitting < 8 else -(-sum(n * c for n, c in sizes.items()) // size)


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The ``sequence`` of every piece ``key, length``; keys are unique, lengths from 1 to ``size``.

    Sequences are numbered from 0, but not all numbers need be in use. The driver sees counts by
    length alone, ``size`` of them at most.
    """
    spark = pieces.sparkSession
    sizes, placed = _sizes(pieces), []
    opened = sum(count for n, count in sizes.items() if 2 * n > size)
    gaps = spark.range(opened).select(F.col("id").alias("sequence"), F.lit(size).alias("gap"))
    for fit, next_fit in zip(BANDS, [*BANDS[1:], size + 1]):
        low, high = size // next_fit, size // fit
        left = {n: count for n, count in sizes.items() if low < n <= high}
        waiting = pieces.filter(F.col("length").between(low + 1, high))
        while left:
            matched = written(sweep(waiting, gaps.filter(F.col("gap") > low), max(left)), "best-fit-matches")
            placed.append(matched.filter("sequence is not null").select("key", "sequence"))
            waiting = matched.filter("sequence is null").select("key", "length")
            before, left = sum(left.values()), _sizes(waiting)
            new = _sequences_for(left, size) if 2 * sum(left.values()) >= before else 0
            taken = matched.filter("sequence is not null").select("sequence", -F.col("length"))
            fresh = spark.range(opened, opened + new).select("id", F.lit(size))
            gaps = written(gaps.union(taken).union(fresh).groupBy("sequence").agg(F.sum("gap").cast("int").alias("gap"))
                           .filter("gap > 0"), "best-fit-gaps")
            opened += new
    return reduce(DataFrame.union, placed) if placed else pieces.select("key", F.lit(None).cast("long").alias("sequence"))


def pack_tightly(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``size``.

    Offsets in a sequence have no gaps. Every row is placed once, repeated rows too; an empty
    table stays empty. Columns of these two names are replaced.
    """
    rows = written(as_row(pieces.drop("sequence_id", "offset")).select(
        F.monotonically_increasing_id().alias("key"), field_of("length").cast("int").alias("length"), "row"), "best-fit-pieces")
    sequences = place(rows.filter(F.col("length") < size).select("key", "length"), size)
    joined = rows.filter(F.col("length") < size).join(sequences, "key").unionByName(
        rows.filter(F.col("length") == size).withColumn("sequence", -1 - F.col("key")))  # full ones stay alone
    before = Window.partitionBy("sequence").orderBy(F.desc("length"), "key").rowsBetween(Window.unboundedPreceding, -1)
    return joined.select("row.*", F.col("sequence").alias("sequence_id"),
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
