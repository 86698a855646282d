"""Correct spellings: match free text to a list of valid names, and let the rows of a group vote."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref

_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Lines that one task gets on average when the lines of each invoice are brought together.
LINES_PER_TASK = 250_000


def matched_names(texts: DataFrame, text: str, names: DataFrame, name: str) -> DataFrame:
    """For each distinct text the valid name that it spells: columns ``__text, __name``.

    Case, diacritics and surrounding white space (no-break spaces too) are ignored. If several
    names match, an exact one wins, then the first in code-point order. Texts without a match and
    nulls are left out. Only distinct spellings are compared, not rows.
    """
    same = lambda c: F.collate(F.regexp_replace(c, _OUTER_SPACE, ""), "UNICODE_CI_AI")
    found = texts.select(col_ref(text).alias("__text")).distinct().join(
        names.select(col_ref(name).alias("__name")).distinct(), same(F.col("__text")) == same(F.col("__name")))
    best = F.min(F.struct((F.col("__text") != F.col("__name")).alias("inexact"), F.col("__name").alias("name")))
    return found.groupBy("__text").agg(best["name"].alias("__name"))


def only_value(value: Column, group: Window) -> Column:
    """The single non-null value that a group of rows holds, or null if it holds none or several."""
    first = F.min(value).over(group)
    return F.when(first == F.max(value).over(group), first)


def clean_lines(lines: DataFrame, names: DataFrame, name: str, region: str = "sales_region",
                channel: str = "order_channel", invoice: str = "invoice_id", line: str = "line_id") -> DataFrame:
    """One row per line, with each invoice in one correctly spelled region and a channel where it is known.

    ``names`` holds the valid region names. If an invoice's lines hold exactly one valid name as
    written, or none but exactly one that they match (see ``matched_names``), all its lines get it.
    Otherwise each line gets the name it matches; unmatched texts and nulls stay. A missing channel
    becomes the only one that the invoice has. Copies of a line have no say and go; cleaning twice
    changes nothing. All rows of an invoice meet in one task, which is the only shuffle of the lines:
    the matches, one row per distinct spelling, are broadcast, as a few regions hold most lines.
    The lines are counted first: more lines take more tasks, not larger ones.
    """
    matches = matched_names(lines, region, names, name)
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_TASK))
    rows = lines.repartition(tasks, col_ref(invoice)).join(F.broadcast(matches), col_ref(region) == F.col("__text"), "left")
    group = Window.partitionBy(col_ref(invoice))
    exact = F.when(F.col("__name") == F.col("__text"), F.col("__name"))
    # An invoice with several exact names has no single candidate, whatever else it matches.
    candidate = F.when(F.min(exact).over(group).isNotNull(), only_value(exact, group)).otherwise(only_value(F.col("__name"), group))
    cleaned = {region: F.coalesce(candidate, F.col("__name"), col_ref(region)),
               channel: F.coalesce(col_ref(channel), only_value(col_ref(channel), group))}
    copy = F.row_number().over(Window.partitionBy(col_ref(invoice), col_ref(line)).orderBy(F.lit(0)))
    return rows.select(*[cleaned.get(c, col_ref(c)).alias(c) for c in lines.columns], copy.alias("__copy")) \
        .where("__copy = 1").drop("__copy")
