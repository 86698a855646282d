"""Streaming jobs that keep analysis results current as transaction lines arrive.

Each job is a Structured Streaming aggregation that keeps a compact, exact
summary of everything seen so far in the state store:

* account tiers   - per (region, account): revenue sum, row count, non-null count;
* percentiles     - per (segment, value): how many lines carry that value;
* box statistics  - per (group, category, value): how many lines carry that value;
* volume curve    - per (segment, margin level): volume sum, row count, non-null count.

No watermark is set, so no line is dropped for arriving late. In ``update`` mode
every micro-batch emits the keys it changed with their new totals; ``foreachBatch``
writes them under ``batch_id=<n>`` with dynamic partition overwrite, so a batch
that is replayed after a failure replaces its own output instead of adding to
it. The checkpoint keeps source progress and state across stops and restarts.
The current result is the newest row per key, finished by the same batch
operators as the non-streaming jobs. Old batches are merged into snapshots, so
reading it does not cost more the longer a stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.columns import PERCENTILE_PROBS, col_ref, exact_money, finite_or_null, nan_to_null
from pricelens.operators.boxes import box_stats_from_counts
from pricelens.operators.cutoffs import CutoffSet
from pricelens.operators.percentiles import _long_form
from pricelens.operators.quantiles import weighted_segment_quantiles
from pricelens.operators.tiers import rank_and_tier
from pricelens.operators.volume import curve_from_histogram, prep_margin_volume
from pricelens.sources.records import filesystem

BATCH_COL = "batch_id"


def read_line_stream(spark: SparkSession, source: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of transaction lines from ``source`` as they are added, oldest first.

    A batch takes all files that have arrived, or at most ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


@dataclass(frozen=True)
class StatsStream:
    """Where one streaming summary keeps its state (``checkpoint``) and its output (``stats``).

    ``keys`` identify a summary row. Every ``merge_every`` batches the newest rows of all earlier
    batches are merged into a snapshot beside the output, so readers take one snapshot and the few
    batches after it, however long the stream has run.
    """
    checkpoint: str
    stats: str
    keys: tuple[str, ...]
    merge_every: int = 20

    @property
    def _snapshots(self) -> str:
        return f"{self.stats}-snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the output of a batch; from time to time merge the batches before it.

        A batch starts only after the one before it is committed, so a merged batch is never
        replayed. A snapshot that was interrupted lacks its mark of success and is written again.
        """
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write \
            .mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(BATCH_COL).parquet(self.stats)
        if batch_id and batch_id % self.merge_every == 0:
            self.merge(batch.sparkSession, batch_id - 1)

    def merge(self, spark: SparkSession, last_batch: int) -> None:
        """Write the newest row of every key up to ``last_batch`` as a snapshot."""
        self._newest(self._rows(spark, last_batch)).write.mode("overwrite").parquet(f"{self._snapshots}/batch={last_batch}")

    def last_merged(self) -> int | None:
        """The last batch of the newest complete snapshot."""
        fs, inner = filesystem(self._snapshots)
        marks = fs.get_file_info(FileSelector(inner, recursive=True, allow_not_found=True))
        return max((int(m.path.split("/")[-2].removeprefix("batch=")) for m in marks if m.base_name == "_SUCCESS"), default=None)

    def _rows(self, spark: SparkSession, last_batch: int | None = None) -> DataFrame:
        """The newest snapshot and the batches after it, up to ``last_batch``."""
        merged, batch = self.last_merged(), F.col(BATCH_COL)
        rows = spark.read.parquet(self.stats).withColumn(BATCH_COL, batch.cast("long"))
        if last_batch is not None:
            rows = rows.where(batch <= last_batch)
        if merged is None:
            return rows
        return rows.where(batch > merged).unionByName(spark.read.parquet(f"{self._snapshots}/batch={merged}"))

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*[col_ref(k) for k in self.keys]).agg(
            F.max_by(F.struct(*[col_ref(c) for c in values]), F.col(BATCH_COL)).alias("__s"))
        return latest.select(*[col_ref(k) for k in self.keys], *[F.col("__s")[c].alias(c) for c in values])

    def run(self, summary: DataFrame, available_now: bool = True, trigger_seconds: int = 60):
        """Start the streaming aggregation; with ``available_now`` process what has arrived and stop."""
        writer = summary.writeStream.outputMode("update").foreachBatch(self.write_batch) \
            .option("checkpointLocation", self.checkpoint)
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest summary row of every key (a key's latest batch holds its running totals)."""
        return self._newest(self._rows(spark)).drop(BATCH_COL)


# ---------------------------------------------------------------- account tiers

TIER_KEYS = ["sales_region", "account_id"]


def account_totals_summary(lines: DataFrame) -> DataFrame:
    rev = F.col("net_revenue")
    return lines.groupBy(*TIER_KEYS).agg(
        F.sum(exact_money(rev, 6)).alias("revenue_sum"),
        F.count(F.lit(1)).alias("rows"),
        F.count(nan_to_null(rev.cast("double"))).alias("rows_with_revenue"))


def account_tiers_from_summary(summary: DataFrame, cutoffs: CutoffSet) -> DataFrame:
    total = "abcd_aggregated_value_for_account_id_by_sales_region"
    label = "abcd_label_for_account_id_by_sales_region"
    totals = summary.select(*TIER_KEYS, F.when(F.col("rows") == F.col("rows_with_revenue"),
                                               F.col("revenue_sum").cast("double")).alias(total))
    out = rank_and_tier(totals, cutoffs, ["sales_region"], total, label_col=label)
    return out.select(*TIER_KEYS, total, "cumedist_pct", "percentile_name", "interval_id", label,
                      "min_pct_lower_values")


# ---------------------------------------------------------------- percentiles

PERCENTILE_KEYS = ["sales_region", "order_channel"]


def value_counts_summary(lines: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    return lines.groupBy(*[col_ref(k) for k in keys], value.alias("value")).agg(
        F.count(F.lit(1)).alias("lines"))


def margin_value_counts(lines: DataFrame) -> DataFrame:
    return value_counts_summary(lines, PERCENTILE_KEYS, nan_to_null(F.col("net_margin_pct")))


def percentiles_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    q = weighted_segment_quantiles(counts, keys, "value", "lines", PERCENTILE_PROBS)
    return _long_form(q, list(keys))


# ---------------------------------------------------------------- box statistics

BOX_KEYS = ["order_channel", "sales_region", "customer_price_band"]


def box_value_counts(lines: DataFrame) -> DataFrame:
    return value_counts_summary(lines, BOX_KEYS, finite_or_null(F.col("net_margin_pct")))


def boxes_from_counts(counts: DataFrame) -> DataFrame:
    return box_stats_from_counts(counts, BOX_KEYS, "value", "lines")


# ---------------------------------------------------------------- volume curve

CURVE_DIMS = ["sales_region", "customer_price_band"]


def level_volume_summary(lines: DataFrame) -> DataFrame:
    prepped = prep_margin_volume(lines, CURVE_DIMS, "net_margin", "net_revenue")
    vol = F.col("volume_col")
    return prepped.groupBy(*CURVE_DIMS, "margin_col_rounded").agg(
        F.sum(exact_money(vol, 6)).alias("volume_sum"),
        F.count(F.lit(1)).alias("rows"),
        F.count(nan_to_null(vol.cast("double"))).alias("rows_with_volume"))


def curve_from_summary(summary: DataFrame) -> DataFrame:
    hist = summary.select(*CURVE_DIMS, "margin_col_rounded",
                          F.when(F.col("rows") == F.col("rows_with_volume"), F.col("volume_sum"))
                          .alias("level_volume"))
    return curve_from_histogram(hist, CURVE_DIMS)
