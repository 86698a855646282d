"""Positions of regular expression matches, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
BLOCK_CHARS = 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Name ``value`` inside an expression, so that it is computed once and only where needed."""
    return F.element_at(F.transform(F.array(value), body), 1)


def cutting(text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """Give ``body`` a function ``cut(start, end)`` of parts of the text, in characters from 0.

    Spark's substring counts from the start of the text each time; this one counts within a block.
    """
    def from_blocks(blocks: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK_CHARS).cast("int")
            held = F.slice(blocks, first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1)
            return F.when(end > start, F.substring(F.array_join(held, ""), start - first * BLOCK_CHARS + 1, end - start)).otherwise("")

        return body(cut)

    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)), from_blocks)


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's whole numbers, what ``combine`` makes of 0 and all the numbers before it.

    An aggregate that appends copies its array at every step. Working in blocks, and then once
    over the blocks' totals, keeps those copies short, so long arrays take time nearly in proportion.
    """
    def before(numbers: Column) -> Column:
        appended = F.aggregate(numbers, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(combine(F.element_at(done, -1), n))))
        return F.slice(appended, F.lit(1), F.size(numbers))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        return F.flatten(F.zip_with(blocks, before(totals), lambda block, done: F.transform(before(block), lambda n: combine(done, n))))

    def blocks_of(numbers: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(numbers, first, F.lit(BLOCK)))

    return let(values, lambda v: F.when(F.size(v) <= BLOCK, before(v)).otherwise(let(blocks_of(v), joined)))


def spans(text: Column, pattern: Column) -> Column:
    """All matches, leftmost first: an array of ``start, end, found``, in characters from 0, end exclusive.

    The text is split at the matches; the lengths of parts and matches add up to positions.
    Matches must not be empty.
    """
    def located(found: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda part: F.length(part))
        return let(gaps, lambda gap: placed(found, gap))

    def placed(found: Column, gap: Column) -> Column:
        steps = F.zip_with(gap, found, lambda n, match: n + F.length(match))
        return let(running(steps, lambda a, b: a + b), lambda ends: F.transform(found, lambda match, i: let(
            F.get(ends, i) + F.get(gap, i), lambda start: F.struct(
                start.alias("start"), (start + F.length(match)).alias("end"), match.alias("found")))))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))
