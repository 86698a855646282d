"""Quality rules as a short-circuit cascade.

Every rule is a Spark predicate that is true for texts to reject. A bounded sample tells what
each rule costs and how much it rejects; rules then run in the order of rejections per
second, and a text rejected by one rule is not shown to the rules after it. The order changes
the run time and which rule is named, never which texts are kept.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import as_row, field_of, written

SPACES = r"[ \t-\r]+"
SAMPLE_ROWS = 2000
TIMED_RUNS = 3
LEAST_SECONDS = 0.02


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for texts to drop; null counts as false."""

    name: str
    rejects: Column


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def _let(value: Column, body) -> Column:
    """Name ``value`` inside an expression, so that it is computed once and only where needed."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words_covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more, by sorting (hash, position) pairs."""
    def starts(pairs: Column) -> Column:
        twin = lambda x, i: (F.get(pairs, i - 1)["h"].eqNullSafe(x["h"])
                             | F.get(pairs, i + 1)["h"].eqNullSafe(x["h"]))
        return F.sort_array(F.transform(F.filter(pairs, twin), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        new_words = F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3))))
        return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(pairs, lambda p: _let(starts(p), covered))


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that the text holds twice or more."""
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _words_covered(w)).otherwise(0))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null or empty text has none of anything.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines``, ``n_repeat_words``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("__words", words_of(body)).withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": repeated_lines(body).cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")).cast("long"),
    })
    return counted.drop("__words")


def _shouts(body: Column) -> Column:
    """Number of words that end in two exclamation marks."""
    return F.regexp_count(body, F.lit(r"!!(?=[ \t-\r]|$)"))


def counted_rules(text: Column) -> list[Rule]:
    """The standard rules over the columns of `with_text_counts`; what those lack is counted only when asked."""
    n = F.col("n_words")
    return [
        Rule("too_few_words", n < 50),
        Rule("repeated_phrases", 100 * F.col("n_repeat_words") > 50 * n),
        Rule("many_symbols", 100 * F.col("n_symbols") > 50 * n),
        Rule("shouting", 100 * _shouts(F.coalesce(text, F.lit(""))) > 50 * n),
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 30 * n)),
    ]


def text_rules(text: Column) -> list[Rule]:
    """The standard rules straight over a text; a rule's counts are made only when it is asked."""
    body = F.coalesce(text, F.lit(""))
    words = words_of(body)
    n = F.size(words)
    chars = F.length(F.regexp_replace(body, SPACES, ""))
    return [
        Rule("too_few_words", n < 50),
        Rule("repeated_phrases", _let(words, lambda w: 100 * repeated_words(w) > 50 * F.size(w))),
        Rule("many_symbols", 100 * F.regexp_count(body, F.lit(r"[#*$%&|<>]")) > 50 * n),
        Rule("shouting", 100 * _shouts(body) > 50 * n),
        Rule("word_length", _let(n, lambda k: (chars < 2 * k) | (chars > 30 * k))),
    ]


def cheapest_first(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS, runs: int = TIMED_RUNS) -> list[Rule]:
    """Order rules by rejections per second, as measured on at most ``sample_rows`` rows.

    A rule costs its fastest of some runs, less what a job without a rule takes. Costs are
    compared as powers of two, so that small differences in timing do not change the order.
    """
    sample = written(docs.limit(sample_rows), "quality-sample")

    def timed(counted: Column) -> tuple[float, int]:
        started = time.monotonic()
        found = sample.agg(counted).first()[0]
        return time.monotonic() - started, found

    idle = min(timed(F.count(F.lit(1))) for _ in range(runs))[0]

    def gain(rule: Rule) -> float:
        seconds, rejected = min(timed(F.count_if(rule.rejects)) for _ in range(runs))
        return rejected / 2.0 ** round(math.log2(max(seconds - idle, LEAST_SECONDS)))

    return sorted(rules, key=gain, reverse=True)


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the row, else null; later rules are not evaluated."""
    verdict = F.when(rules[0].rejects, F.lit(rules[0].name))
    for rule in rules[1:]:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return verdict


def drop_low_quality(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Keep the documents that no rule rejects, with all their columns.

    A null or empty text has too few words and goes. Repeated rows are judged alike.
    """
    packed = as_row(docs)
    rules = cheapest_first(packed, text_rules(field_of(text)), sample_rows)
    return packed.filter(first_rejection(rules).isNull()).select("row.*")
