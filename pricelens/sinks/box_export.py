"""Per-group export of box statistics: one output location per group, named by its keys.

Groups are named by joining their key values with `` _ `` (a missing key prints
``NA``), and the table is written with ``partitionBy("group_name")``, so each
group lands in its own folder. Rows are first shuffled by the name so a group is
written as one file by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.columns import col_ref, concat_keys

GROUP_NAME = "group_name"


def with_group_name(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``group_name``: the key values joined by `` _ ``, null printed as ``NA``."""
    return df.withColumn(GROUP_NAME, concat_keys(list(keys)))


def write_per_group(df: DataFrame, keys: Sequence[str], path: str, mode: str = "errorifexists") -> DataFrame:
    """Write one Parquet output per group under ``path`` and return every written row with its group.

    The key columns stay in the written rows.
    """
    named = with_group_name(df, keys)
    named.repartition(col_ref(GROUP_NAME)).write.mode(mode).partitionBy(GROUP_NAME).parquet(path)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(GROUP_NAME, T.StringType())])
    back = df.sparkSession.read.schema(schema).parquet(path)
    return back.select(F.col(GROUP_NAME), *[col_ref(c) for c in df.columns])
