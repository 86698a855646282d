from __future__ import annotations

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F
from pricelens.sources import landing


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


SPEC = [landing.ColumnSpec("k", "string"), landing.ColumnSpec("v", "bigint")]


def test_hand_worked_folder(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "a.csv", 'k,v\nx,1\nNA,\n y ,NA')
    _write(folder, "b c.csv", 'v,k,w\n2,"p,""q"""\n9\noops,z,8')
    _write(folder, "notes.txt", "not data")
    manifest = landing.file_manifest(spark, [folder], r"\.csv$")
    assert sorted(r["file_name"] for r in manifest.collect()) == ["a.csv", "b c.csv"]
    rows = landing.read_csv_many(spark, manifest, SPEC).collect()
    got = sorted(((r["k"], r["v"], r["w"], r["skp_file_full_path"].rsplit("/", 1)[1]) for r in rows), key=repr)
    assert got == sorted([("x", 1, None, "a.csv"), (None, None, None, "a.csv"), ("y", None, None, "a.csv"),
                          ('p,"q"', 2, None, "b c.csv"), (None, 9, None, "b c.csv"),
                          ("z", None, "8", "b c.csv")], key=repr)


def test_underscore_files_are_read(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "_first.csv", "k,v\na,1\nb,2")
    manifest = landing.file_manifest(spark, [folder], r"\.csv$")
    assert landing.read_csv_many(spark, manifest, SPEC).count() == 2


def test_parse_problems_and_inference(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "a.csv", "k,v,d\nx,1,2023-01-02\ny,n/a,31/02/2023\nz, 3 ,NA")
    manifest = landing.file_manifest(spark, [folder], r"\.csv$")
    layouts = landing.discover_layouts(manifest)
    lines = landing.read_landed_lines(manifest, layouts)
    spec = SPEC + [landing.ColumnSpec("d", "date")]
    problems = sorted((r["line_no"], r["column"], r["raw_value"])
                      for r in landing.parse_problems(lines, layouts, spec).collect())
    assert problems == [(3, "d", "31/02/2023"), (3, "v", "n/a")]
    # Made-up cells: quoted blanks and a padded NA are missing, a number with a type letter is no number.
    _write(folder, "c.csv", 'k,v,d\nx,"  "," NA "\ny,12d, 2023-01-02 ')
    manifest = landing.file_manifest(spark, [folder], r"c\.csv$")
    layouts = landing.discover_layouts(manifest)
    lines = landing.read_landed_lines(manifest, layouts)
    assert [(r["column"], r["raw_value"]) for r in landing.parse_problems(lines, layouts, spec).collect()] == [("v", "12d")]
    inferred = landing.read_csv_inferred(spark, os.path.join(folder, "a.csv"))
    types = dict(inferred.dtypes)
    assert types["k"] == "string" and types["v"] == "string" and types["d"] == "string"
    # Every value as text in the form of its file's type; 12d is text, so it stays as it is.
    stacked = landing.read_csv_inferred_many(spark, landing.file_manifest(spark, [folder], r"[cd]\.csv$"))
    _write(folder, "d.csv", "V,x y,k\n007,1e1, 2023-01-02\n+8,2,")
    stacked = landing.read_csv_inferred_many(spark, landing.file_manifest(spark, [folder], r"[cd]\.csv$"))
    found = {tuple(r[c] for c in ("k", "v", "d", "x_y")) for r in stacked.where("skp_file_full_path like '%c.csv'").collect()}
    assert found == {("x", "  ", " NA ", None), ("y", "12d", "2023-01-02", None)}
    _write(folder, "b.csv", "n,x\n1,1.5\n2,2")
    typed = dict(landing.read_csv_inferred(spark, os.path.join(folder, "b.csv")).dtypes)
    assert typed["n"] == "bigint" and typed["x"] == "double"


@pytest.mark.parametrize("size", [7, 64, 1000, landing.RANGE_BYTES])
def test_records_over_several_lines_in_any_split(spark, scratch, size):
    """Made-up cells with line breaks, doubled quotes and bytes beyond ASCII; every split gives the same records."""
    rng = random.Random(4)
    cells = lambda: "".join(rng.choice(['a', ',', '\n', '"', 'é', ' b', '\r\n']) for _ in range(rng.randint(0, 12)))
    rows = [(str(k), "q" + cells() + "q") for k in range(150)]
    text = io.StringIO()
    writer = csv.writer(text, lineterminator="\n")
    writer.writerow(["k", "two\nlines"])
    writer.writerows(rows)
    lines = text.getvalue().replace("\n1,", "\n\n1,")  # blank lines are no records
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for name, ending in (("a.csv", ""), ("b.csv", "\n\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(lines.rstrip("\n") + ending)
    manifest = landing.file_manifest(spark, [folder], "csv$")
    layouts = landing.discover_layouts(manifest)
    records = landing.read_landed_lines(manifest.select("path"), layouts, size)
    parsed = landing.parse_landed(records, layouts, [landing.ColumnSpec("k", "string")], clean_names=False, keep_position=True)
    found = sorted((int(r["k"]), r["two\nlines"], r["line_no"]) for r in parsed.collect())
    assert [(k, v) for k, v, _ in found] == sorted([(int(k), v) for k, v in rows] * 2)
    at = {n: lines.count("\n", 0, lines.index(f"\n{n},") + 1) + 1 for n in (0, 5, 149)}
    assert all(line_no == at[k] for k, _, line_no in found if k in at)
    if size == 64:
        assert records.select(F.spark_partition_id()).distinct().count() > 8


def test_file_name_column(spark):
    df = spark.createDataFrame([("a/b.csv",), ("aa/bb/c.csv",), ("d.csv",)], "skp_file_full_path string")
    assert [r["file_name"] for r in landing.with_file_name(df).collect()] == ["b.csv", "c.csv", "d.csv"]
    df2 = spark.createDataFrame([("a::b::c",)], "p string")
    assert landing.with_file_name(df2, "p", "::").first()["file_name"] == "c"
