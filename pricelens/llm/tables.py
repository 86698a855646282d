"""Helpers shared by the corpus operators: inputs, written intermediate tables, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.session import new_work_dir
from pricelens.sources.tables import write_table

# Most rows of a written side table that are sent to every executor. A row is at most
# about 100 bytes, so a broadcast stays below 50 MB whatever the input.
BROADCAST_ROWS = 500_000


def whole_text(text: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(col_ref(text), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the table read back (cuts lineage)."""
    return write_table(df, new_work_dir(df.sparkSession, name))


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast if it has at most ``limit`` rows; else leave the join to Spark."""
    return F.broadcast(table) if table.count() <= limit else table


def as_row(docs: DataFrame) -> DataFrame:
    """All columns packed into one struct ``row``, so that no work column can clash with them."""
    return docs.select(F.struct(*[docs[f"`{c.replace('`', '``')}`"] for c in docs.columns]).alias("row"))


def field_of(name: str) -> Column:
    return F.col("row").getField(name)
