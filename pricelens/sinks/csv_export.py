"""Dated CSV export: ``<folder>/[<date>]<name>.csv``, readable back unchanged.

The export is a folder of part files written in parallel, with a header in each part, a mark
for nulls (``NA``), doubled quotes inside quoted text and no trimming of spaces. Records may span
lines, so one task reads a whole part; parts therefore hold a limited number of rows. A text equal to the mark would come back as null, so it stops
the export; choose another mark then. Brackets in the name are glob characters to Hadoop, so the
reader escapes them to take the path literally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.columns import col_ref

NULL_TEXT = "NA"
ROWS_PER_PART = 250_000
WRITE_OPTIONS = {
    "header": "true",
    "maxRecordsPerFile": str(ROWS_PER_PART),
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def dated_csv_path(folder: str, name: str, run_date: dt.date) -> str:
    return f"{folder.rstrip('/')}/[{run_date.isoformat()}]{name}.csv"


def literal_path(path: str) -> str:
    """Escape Hadoop glob characters so a path is read as written."""
    out = []
    for ch in path:
        if ch in "[]{}*?\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def _checked_text(df: DataFrame, null_text: str) -> DataFrame:
    """The same rows; writing one with a text equal to the null mark fails."""
    def checked(field: T.StructField) -> Column:
        value = col_ref(field.name)
        if not isinstance(field.dataType, T.StringType):
            return value
        problem = F.raise_error(F.lit(f"column {field.name} holds the text {null_text!r}, which marks nulls"))
        return F.when(value == null_text, problem.cast("string")).otherwise(value).alias(field.name)

    return df.select(*[checked(f) for f in df.schema.fields])


def write_csv_dated(df: DataFrame, folder: str, name: str, run_date: dt.date | None = None,
                    null_text: str = NULL_TEXT) -> DataFrame:
    """Export ``df`` to ``<folder>/[<date>]<name>.csv``, replacing an earlier export of that name and
    date, and return the rows read back from it with the source types."""
    run_date = run_date or dt.date.today()
    path = dated_csv_path(folder, name, run_date)
    _checked_text(df, null_text).write.mode("overwrite").options(nullValue=null_text, **WRITE_OPTIONS).csv(path)
    return read_csv_export(df.sparkSession, path, df.schema, null_text)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, null_text: str = NULL_TEXT) -> DataFrame:
    """Read an export back with the given types; the path is taken literally.

    Text columns are read as written: a quoted empty value stays an empty string.
    """
    return spark.read.schema(schema).options(nullValue=null_text, **READ_OPTIONS).csv(literal_path(path)) \
        .select(*[col_ref(f.name) for f in schema.fields])
