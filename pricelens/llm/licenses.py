"""Licence statements in texts, found by ordered signature rules with Spark's functions only.

A rule is a regular expression with a keyword and a priority. One pass over a text finds the
keywords that it holds, and only their rules run. A space in a rule stands for any white space,
line breaks with comment marks among it. Of overlapping detections, one that lies
within another is suppressed; of equal ones, the rule with the better priority stays.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.license_rules import SIGNATURES
from pricelens.llm.spans import larger, let, running, spans

# Word characters are letters of any script and digits; the rest of ASCII stands between words.
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{_BETWEEN}]++"
# What may stand for a space: white space, and comment marks of wrapped lines after it.
GAP = r"[\s\p{Z}](?:[\s\p{Z}*#/;%!<>-]++|(?:dnl|rem)\s)*+"
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
_SPAN = "struct<start:int,end:int,label:string,priority:int>"


def _spaced(pattern: str) -> str:
    return pattern.replace(" ", f"(?:{GAP})").replace("license", "licen[sc]e")


def rules() -> list[dict]:
    """All signature rules: keyword, label, priority (smaller is better) and pattern."""
    listed = [(keyword, label, pattern) for keyword, signatures in SIGNATURES.items() for label, pattern in signatures]
    return [{"keyword": keyword, "label": label, "priority": priority, "pattern": f"(?i)(?<![a-z0-9])(?:{_spaced(pattern)})(?![a-z0-9])"}
            for priority, (keyword, label, pattern) in enumerate(listed)]


def _phrase(words: str) -> Column:
    inner = f"[{_BETWEEN}]+".join(words.split())
    return F.lit(f"(?i)(?<![^{_BETWEEN}]){inner}(?![^{_BETWEEN}])")


def _labelled(found: Column, label: Column, priority: Column) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), label.alias("label"), priority.alias("priority")))


def phrase_places(text: Column) -> Column:
    """All places where a known phrase stands word by word: ``start, end, label, priority``."""
    found = [_labelled(spans(text, _phrase(words)), F.lit(label), F.lit(-1)) for label, words in PHRASES.items()]
    return F.when(text.rlike("(?i)cc|public|reserved"), F.concat(*found)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def rule_matches(text: Column) -> Column:
    """Detections of all rules whose keyword the text holds, before any suppression."""
    listed = rules()
    keywords = sorted({r["keyword"] for r in listed}, key=lambda k: (-len(k), k))
    # Looking ahead finds keywords that overlap; of those at one place, the longest.
    any_keyword = "(?<![a-z0-9])(?=(" + "|".join(_spaced(k.replace(".", r"\.")) for k in keywords) + "))"
    table = F.from_json(F.lit(json.dumps(listed)), "array<struct<keyword:string,label:string,priority:int,pattern:string>>")

    def run(held: Column) -> Column:
        # A keyword may hide a shorter one that starts at the same place.
        active = F.filter(table, lambda r: F.exists(held, lambda k: k.startswith(r["keyword"])))
        return F.flatten(F.transform(active, lambda r: _labelled(spans(text, r["pattern"]), r["label"], r["priority"])))

    found = F.regexp_extract_all(F.lower(text), F.lit(any_keyword), F.lit(1))
    held = F.array_distinct(F.transform(found, lambda k: F.replace(F.regexp_replace(k, GAP, " "), F.lit("licence"), F.lit("license"))))
    return let(held, lambda k: F.when(F.size(k) > 0, run(k)).otherwise(F.array().cast(f"array<{_SPAN}>")))


def outermost(matches: Column) -> Column:
    """Leave out every match that lies within another; of equal spans, the best priority stays."""
    ordered = F.array_sort(matches, lambda a, b: F.coalesce(
        F.nullif(F.signum(a["start"] - b["start"]).cast("int"), F.lit(0)),
        F.nullif(F.signum(b["end"] - a["end"]).cast("int"), F.lit(0)),
        F.nullif(F.signum(a["priority"] - b["priority"]).cast("int"), F.lit(0)),
        F.when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1).otherwise(0)))

    def outer(sorted_: Column) -> Column:
        ends = F.transform(sorted_, lambda m: m["end"])
        return let(running(ends, larger), lambda reach: F.filter(sorted_, lambda m, i: m["end"] > F.get(reach, i)))

    return let(ordered, outer)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_words, phrases, licenses, first_word, last_word, share``.

    ``phrases`` are the places of known phrases, ``licenses`` the detections that stay, both with
    ``start, end, label, priority``. First and last word tell where the first and the last phrase
    start, counted in words from 0, or are null. ``share`` is the part of the text within
    licences, 0 to 1. A null or empty text has none of anything. Repeated rows stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def word_at(start: Column) -> Column:
        return F.when(start.isNotNull(), F.regexp_count(F.substring(text, F.lit(1), start), F.lit(WORD)).cast("long"))

    rows = docs.select(col_ref(id_col).alias("id"), col_ref(text_col).alias("text"))
    starts = F.transform("phrases", lambda p: p["start"])
    covered = F.aggregate("licenses", F.lit(0), lambda total, m: total + m["end"] - m["start"])
    return (rows.withColumn("phrases", phrase_places(text))
            .withColumn("licenses", outermost(rule_matches(text)))
            .select("id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), "phrases", "licenses",
                    word_at(F.array_min(starts)).alias("first_word"), word_at(F.array_max(starts)).alias("last_word"),
                    F.least(F.lit(1.0), F.coalesce(F.try_divide(covered, F.length(text)), F.lit(0.0))).alias("share")))
