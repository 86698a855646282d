"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["txn_lines", "accounts", "products", "tier_cutoffs", "landed_files"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class Rows:
    """Result rows with their column names, nulls kept as ``None``."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def project(self, columns: list[str]) -> list[tuple]:
        idx = [self.columns.index(c) for c in columns]
        return [tuple(r[i] for i in idx) for r in self.rows]


def duckdb_frame(folder: str, sql: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, [tuple(r) for r in cur.fetchall()])


def spark_rows(df) -> Rows:
    return Rows(list(df.columns), [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        if math.isinf(v):
            return ("2inf", v > 0)
        return ("3num", round(v, 6) + 0.0)
    if hasattr(v, "isoformat"):
        return ("4time", str(pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else v))
    try:
        if pd.isna(v):
            return ("0null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, (int,)) or hasattr(v, "item"):
        try:
            f = float(v)
            return ("3num", round(f, 6) + 0.0)
        except (TypeError, ValueError):
            pass
    return ("5str", str(v))


def rows_of(result: Rows, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in result.project(columns)]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected, columns: list[str] | None = None,
                     rel_tol: float = 1e-9) -> None:
    """Compare a Spark DataFrame with expected rows (a ``Rows`` or another DataFrame) as multisets."""
    got = spark_rows(spark_df)
    if not isinstance(expected, Rows):
        expected = spark_rows(expected)
    columns = columns or list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected result lacks columns {missing}"
    a = rows_of(got, columns)
    b = rows_of(expected, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    mismatches = []
    for x, y in zip(a, b):
        if x != y and not _close(x, y, rel_tol):
            mismatches.append((x, y))
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(x, y, rel_tol):
    for u, v in zip(x, y):
        if u == v:
            continue
        if u[0] == "3num" and v[0] == "3num" and math.isclose(u[1], v[1], rel_tol=rel_tol, abs_tol=2e-6):
            continue
        return False
    return True
