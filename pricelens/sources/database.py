"""Database tables through Spark's JDBC source and sink, with elapsed times reported.

Reads are split into ``num_partitions`` range queries on a numeric or date
column, so executors pull rows in parallel and a filter on the result is pushed
into the database's ``WHERE``. The bounds of the split column are one aggregate
query the database answers. A read is timed to the end of the row transfer:
the rows are landed as Parquet in the cluster and the returned DataFrame reads
those files, so later steps never query the database again.

Writes overwrite the target table (``mode("overwrite")``); ``truncate`` keeps
the table definition when the database allows it.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricelens.session import new_work_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Connection:
    """A JDBC URL with its driver properties (user, password, driver class, ...)."""
    url: str
    properties: dict[str, str]


@dataclass(frozen=True)
class Timed:
    """A result and the seconds it took."""
    frame: DataFrame | None
    seconds: float


def _split_bounds(spark: SparkSession, conn: Connection, table: str, column: str):
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(conn.url, query, properties=conn.properties).first()
    return row["lo"], row["hi"]


def read_db_table(spark: SparkSession, conn: Connection, table: str, split_column: str | None = None,
                  num_partitions: int = 8, landing_path: str | None = None,
                  fetch_size: int = 10000) -> Timed:
    """Read a whole table into the cluster and report the elapsed seconds of the transfer."""
    props = dict(conn.properties, fetchsize=str(fetch_size))
    start = time.monotonic()
    if split_column:
        lo, hi = _split_bounds(spark, conn, table, split_column)
        if lo is None:
            df = spark.read.jdbc(conn.url, table, properties=props)
        else:
            df = spark.read.jdbc(conn.url, table, column=split_column, lowerBound=lo, upperBound=hi,
                                 numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(conn.url, table, properties=props)
    path = landing_path or new_work_dir(spark, f"db-{table}")
    df.write.mode("errorifexists").parquet(path)
    seconds = time.monotonic() - start
    log.info("read %s in %.3f s", table, seconds)
    return Timed(spark.read.parquet(path), seconds)


def write_db_table(df: DataFrame, conn: Connection, table: str, truncate: bool = False,
                   batch_size: int = 10000, num_partitions: int | None = None,
                   column_types: str | None = None) -> Timed:
    """Replace the content of a permanent table with ``df`` and report the elapsed seconds.

    ``num_partitions`` caps the number of concurrent connections writing; the steps before keep their own tasks.
    """
    out = df.repartition(num_partitions) if num_partitions else df
    writer = out.write.mode("overwrite").option("truncate", str(truncate).lower()) \
        .option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    start = time.monotonic()
    writer.jdbc(conn.url, table, properties=conn.properties)
    seconds = time.monotonic() - start
    log.info("wrote %s in %.3f s", table, seconds)
    return Timed(None, seconds)


def database_tier_refresh(spark: SparkSession, conn: Connection, source_table: str, target_table: str,
                          cutoffs, split_column: str | None = "line_id") -> tuple[DataFrame, float, float]:
    """Read the transaction table, tier accounts by region and overwrite the tier table.

    Returns the tier table read back from the database and the read and write seconds.
    """
    from pricelens.plans.tier_jobs import account_tiers_job

    read = read_db_table(spark, conn, source_table, split_column)
    tiers = account_tiers_job(read.frame, cutoffs)
    wrote = write_db_table(tiers, conn, target_table)
    back = spark.read.jdbc(conn.url, target_table, properties=conn.properties)
    return back, read.seconds, wrote.seconds
