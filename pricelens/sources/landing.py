"""Landed CSV exports: file manifests, typed reading bound by header name, and lineage.

Sales units drop CSV files into folders. Files differ in column order, some
lack columns and some add extras, so types must bind by header *name*, not by
position. The plan:

1. **Manifest** - folders are listed inside Spark tasks (one task lists many
   folders), giving ``path, file_name, length``; the name mask is a Spark
   ``rlike`` filter.
2. **Layouts** - the first record of every file is read in a distributed pass; the
   distinct headers (a handful of layouts, checked against a bound) are the
   only data that reaches the driver.
3. **Records** - files are read by byte range (see ``records``), so a large file is
   spread over many tasks and quoted cells may hold line breaks. Every CSV field is
   then parsed JVM-side by ``from_csv``, and each output column picks its field by
   the file's layout. A file is parsed exactly once, whatever its layout.

Dialect: comma separated, double quotes with doubled quotes inside, unquoted
fields trimmed, ``NA`` and empty cells are null.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.functions.names import clean_name
from pricelens.sources.records import RANGE_BYTES, filesystem, first_record, read_records, spread

LINEAGE_COL = "skp_file_full_path"
NULL_TEXT = "NA"
# More distinct header lines than this means the folder is not a set of exports.
MAX_LAYOUTS = 10000

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
    "multiLine": "true",
}


@dataclass(frozen=True)
class ColumnSpec:
    """A declared column: its header as written and its Spark type (``bigint``, ``double``,
    ``date`` or ``string``)."""
    header: str
    dtype: str


# Types of the landed sales exports, bound by header name; other headers are text.
LANDED_EXPORT_SPEC = (
    ColumnSpec("Invoice ID", "bigint"),
    ColumnSpec("Invoice Date", "date"),
    ColumnSpec("Customer ID", "bigint"),
    ColumnSpec("Sales Region", "string"),
    ColumnSpec("Order - Channel", "string"),
    ColumnSpec("Customer Price Band", "string"),
    ColumnSpec("_Product_Level_2", "string"),
    ColumnSpec("Net Revenue", "double"),
    ColumnSpec("Net Margin", "double"),
    ColumnSpec("Net Margin (%)", "double"),
    ColumnSpec("Discount given on theoretical revenue", "double"),
    ColumnSpec("Comment", "string"),
    ColumnSpec("Sales Rep", "string"),
)
DATE_FORMAT = "yyyy-MM-dd"


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    for batch in batches:
        rows = []
        for folder in batch["folder"]:
            fs, inner = filesystem(folder)
            infos = fs.get_file_info(pafs.FileSelector(inner, recursive=False, allow_not_found=True))
            for info in infos:
                if info.type == pafs.FileType.File:
                    rows.append((f"{folder.rstrip('/')}/{info.base_name}", info.base_name, int(info.size)))
        yield pd.DataFrame(rows, columns=["path", "file_name", "length"])


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"header": [first_record(path) for path in batch["path"]]})


# ---------------------------------------------------------------- manifest

def file_manifest(spark: SparkSession, folders: Sequence[str], mask: str) -> DataFrame:
    """Files directly inside each folder whose base name matches the regex ``mask``.

    Columns ``path`` (folder and name joined by ``/``, not URL-encoded),
    ``file_name`` and ``length`` in bytes. Names starting with ``_`` are listed too;
    the match is case-sensitive and sub-folders are not entered.
    """
    folder_df = spark.createDataFrame([(f,) for f in folders], "folder string")
    n = max(1, min(len(folders), spark.sparkContext.defaultParallelism))
    listed = folder_df.repartition(n).mapInPandas(
        _list_folders, "path string, file_name string, length bigint")
    return listed.where(F.col("file_name").rlike(mask))


# ---------------------------------------------------------------- layouts

@dataclass(frozen=True)
class Layouts:
    """Distinct header layouts: header line -> (layout id, column names as written)."""
    by_header: dict[str, tuple[int, tuple[str, ...]]]

    @property
    def width(self) -> int:
        return max((len(names) for _, names in self.by_header.values()), default=1)

    def names(self) -> list[str]:
        """Every header name in any layout, in order of first appearance by layout id."""
        seen: dict[str, None] = {}
        for _, names in sorted(self.by_header.values()):
            for n in names:
                seen.setdefault(n, None)
        return list(seen)

    def positions(self, name: str) -> dict[int, int]:
        """Layout id -> zero-based field position of ``name``, for layouts that have it."""
        return {lid: names.index(name) for lid, names in self.by_header.values() if name in names}


def _parse_header(line: str) -> tuple[str, ...]:
    fields = next(csv.reader(io.StringIO(line), delimiter=",", quotechar='"', doublequote=True))
    return tuple(f.strip() for f in fields)


def discover_layouts(manifest: DataFrame) -> Layouts:
    """Read the first record of every file (one distributed pass) and collect the distinct headers."""
    headers = spread(manifest.select("path"), "path").mapInPandas(_headers, "header string")
    distinct = headers.where(F.col("header").isNotNull()).select("header").distinct() \
        .limit(MAX_LAYOUTS + 1).collect()
    if len(distinct) > MAX_LAYOUTS:
        raise ValueError(f"more than {MAX_LAYOUTS} distinct header lines")
    ordered = sorted(r["header"] for r in distinct)
    return Layouts({h: (i, _parse_header(h)) for i, h in enumerate(ordered)})


# ---------------------------------------------------------------- typed reading

def read_landed_lines(manifest: DataFrame, layouts: Layouts, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Data records of every file with their layout: ``path, line_no, layout, line``.

    A record may span several lines; ``line_no`` is its first. Large files are read by many tasks.
    """
    return read_records(manifest, {h: lid for h, (lid, _) in layouts.by_header.items()}, range_bytes)


def _parsed_fields(layouts: Layouts) -> Column:
    """All fields of a line as one array of strings, parsed once by ``from_csv``."""
    schema = ", ".join(f"`_f{i}` string" for i in range(layouts.width))
    parsed = F.from_csv(F.col("line"), schema, CSV_OPTIONS)
    return F.array(*[parsed.getField(f"_f{i}") for i in range(layouts.width)])


def raw_field(layouts: Layouts, name: str) -> Column:
    """The unquoted, trimmed text of column ``name`` in each line's own layout (null if absent).

    The field position per layout is a literal array indexed by the line's layout,
    so the expression stays small however many layouts there are.
    """
    where = layouts.positions(name)
    if not where:
        return F.lit(None).cast("string")
    n_layouts = max(lid for lid, _ in layouts.by_header.values()) + 1
    positions = F.array(*[F.lit(where.get(lid, -1)) for lid in range(n_layouts)])
    field = F.get(F.col("__fields"), F.get(positions, F.col("layout")))
    return F.nullif(field, F.lit(""))


def with_parsed_fields(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Add ``__fields``, every field of the line, parsed once per line.

    The one-element ``explode`` keeps the optimizer from inlining the parse into
    each output column, which would parse every line once per column.
    """
    return lines.select("*", F.explode(F.array(_parsed_fields(layouts))).alias("__fields"))


def typed_value(raw: Column, dtype: str) -> Column:
    """Cast cell text to a declared type; text that does not parse becomes null.

    Spark's own cast also takes numbers with a type letter, such as ``12d``; here they fail.
    """
    if dtype == "string":
        return raw
    cell = F.trim(raw)
    if dtype == "date":
        return F.try_to_date(cell, DATE_FORMAT)
    return F.when(~cell.rlike("[0-9.][dDfF]$"), cell.try_cast(dtype))


def _spec_types(spec: Sequence[ColumnSpec]) -> dict[str, str]:
    return {c.header: c.dtype for c in spec}


def output_headers(layouts: Layouts, spec: Sequence[ColumnSpec]) -> list[str]:
    """Spec columns present in some file, in spec order, then other headers in first-seen order."""
    present = set(layouts.names())
    known = [c.header for c in spec if c.header in present]
    extra = [n for n in layouts.names() if n not in _spec_types(spec)]
    return known + extra


def parse_landed(lines: DataFrame, layouts: Layouts, spec: Sequence[ColumnSpec] = LANDED_EXPORT_SPEC,
                 clean_names: bool = True, keep_position: bool = False) -> DataFrame:
    """Typed rows from data lines: one column per header (typed by the spec) plus lineage.

    Columns are named by the header as written, or cleaned when ``clean_names``.
    """
    types = _spec_types(spec)
    parsed = with_parsed_fields(lines, layouts)
    cols = []
    for header in output_headers(layouts, spec):
        name = clean_name(header) if clean_names else header
        cols.append(typed_value(raw_field(layouts, header), types.get(header, "string")).alias(name))
    extra = [F.col("line_no")] if keep_position else []
    return parsed.select(*cols, F.col("path").alias(LINEAGE_COL), *extra)


def read_csv_many(spark: SparkSession, manifest: DataFrame,
                  spec: Sequence[ColumnSpec] = LANDED_EXPORT_SPEC, clean_names: bool = True) -> DataFrame:
    """Read every file of a manifest with one type spec and stack them by column name.

    A column a file lacks is null for its rows; a cell that fails its type is null.
    """
    layouts = discover_layouts(manifest)
    return parse_landed(read_landed_lines(manifest, layouts), layouts, spec, clean_names)


def read_csv_typed(spark: SparkSession, path: str, spec: Sequence[ColumnSpec] = LANDED_EXPORT_SPEC,
                   clean_names: bool = True) -> DataFrame:
    """Read one CSV file with types bound by header name; spec columns it lacks are absent."""
    manifest = spark.createDataFrame([(path,)], "path string")
    return read_csv_many(spark, manifest, spec, clean_names)


def infer_types(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Per file and column, the type that all its non-null cells have: bigint, double, date or string.

    Columns ``path, column, dtype``, one aggregate over all files; a column without cells is left out.
    """
    cells = [F.struct(F.lit(header).alias("column"), raw_field(layouts, header).alias("raw")) for header in layouts.names()]
    present = with_parsed_fields(lines, layouts).select("path", F.inline(F.array(*cells))).where(F.col("raw").isNotNull())
    every = lambda dtype: F.count(typed_value(F.col("raw"), dtype)) == F.count("raw")
    return present.groupBy("path", "column").agg(
        F.when(every("bigint"), "bigint").when(every("double"), "double").when(every("date"), "date")
        .otherwise("string").alias("dtype"))


def read_csv_inferred_many(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Read many CSV files, each with its own column types, and stack them as text under clean names.

    Guesses differ between files, so values come as text in the form of the type guessed for their
    file: whole numbers as plain digits, dates as ``yyyy-MM-dd``, text as read. A type is guessed
    only if every cell of the column has it, so no cell is lost. Headers with the same clean name
    share a column; two of them in one file are an error.
    """
    layouts = discover_layouts(manifest)
    lines = read_landed_lines(manifest, layouts)
    types = infer_types(lines, layouts).groupBy("path").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "dtype"))).alias("__types"))
    parsed = with_parsed_fields(lines, layouts).join(types, "path", "left")
    values: dict[str, list[Column]] = {}
    for header in output_headers(layouts, LANDED_EXPORT_SPEC):
        raw, guess = raw_field(layouts, header), F.try_element_at("__types", F.lit(header))
        value = raw
        for dtype in ("bigint", "double", "date"):
            value = F.when(guess == dtype, typed_value(raw, dtype).cast("string")).otherwise(value)
        values.setdefault(clean_name(header), []).append(value)
    for _, names in layouts.by_header.values():
        if len({clean_name(n) for n in names}) < len(names):
            raise ValueError(f"columns of one file get the same clean name: {names}")
    return parsed.select(*[F.coalesce(*same).alias(name) for name, same in values.items()], F.col("path").alias(LINEAGE_COL))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file under clean column names, each column with the type that all its cells have."""
    manifest = spark.createDataFrame([(path,)], "path string")
    layouts = discover_layouts(manifest)
    lines = read_landed_lines(manifest, layouts)
    return parse_landed(lines, layouts, [ColumnSpec(r["column"], r["dtype"]) for r in infer_types(lines, layouts).collect()])


def with_file_name(df: DataFrame, path_col: str = LINEAGE_COL, separator: str = "/",
                   out_col: str = "file_name") -> DataFrame:
    """Add the part of each row's path after the last separator (a regex); the whole path if none."""
    return df.withColumn(out_col, F.element_at(F.split(col_ref(path_col), separator), -1))


def parse_problems(lines: DataFrame, layouts: Layouts,
                   spec: Sequence[ColumnSpec] = LANDED_EXPORT_SPEC) -> DataFrame:
    """Every present cell of a typed (non-text) column whose text does not parse as its type.

    ``file_path, line_no, column`` (header as written) and ``raw_value`` (the cell
    text after unquoting and trimming).
    """
    parsed = with_parsed_fields(lines, layouts)
    checks = []
    for c in spec:
        if c.dtype == "string" or c.header not in set(layouts.names()):
            continue
        raw = F.trim(raw_field(layouts, c.header))
        bad = ~raw.isin("", "NA") & typed_value(raw, c.dtype).isNull()
        checks.append(F.when(bad, F.struct(F.lit(c.header).alias("column"), raw.alias("raw_value"))))
    if not checks:
        return lines.sparkSession.createDataFrame(
            [], "file_path string, line_no int, column string, raw_value string")
    problems = parsed.select("path", "line_no", F.explode(F.filter(F.array(*checks), lambda s: s.isNotNull()))
                             .alias("p"))
    return problems.select(F.col("path").alias("file_path"), F.col("line_no").cast("int"),
                           F.col("p.column").alias("column"), F.col("p.raw_value").alias("raw_value"))


def rows_per_file(ingested: DataFrame, manifest: DataFrame, revenue_col: str = "net_revenue") -> DataFrame:
    """Rows loaded and rows with a null revenue per listed file; a header-only file gives 0."""
    counts = ingested.groupBy(LINEAGE_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(col_ref(revenue_col).isNull(), 1)).alias("null_revenue"))
    files = manifest.select(F.col("path").alias(LINEAGE_COL)).distinct()
    joined = files.join(counts, LINEAGE_COL, "left")
    return with_file_name(joined.select(
        LINEAGE_COL, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("null_revenue", F.lit(0)).cast("long").alias("null_revenue"))) \
        .select(LINEAGE_COL, "file_name", "rows", "null_revenue")


def _ship() -> None:
    import sys

    from pricelens.session import ship_by_value

    ship_by_value(sys.modules[__name__])


_ship()
