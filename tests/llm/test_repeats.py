from __future__ import annotations

import random

import numpy as np

from pricelens.llm import repeats
from texts import ODD, prose, table


def plain_runs(text):
    """Every maximal stretch with a period, found by comparing each word with the one a period on."""
    found = []
    for period in range(1, len(text) // 3 + 1):
        same = [a == b for a, b in zip(text, text[period:])] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                if k - start + period >= max(24, 3 * period) and k > start:
                    found.append((start, k - start + period, period))
                start = k + 1
    shorter = lambda a, b: b[2] < a[2] and b[0] <= a[0] and b[0] + b[1] >= a[0] + a[1]
    return sorted((r for r in found if not any(shorter(r, other) for other in found)), key=lambda r: (r[0], r[2]))


def text_with_runs(rng, words, kinds):
    text = [rng.randrange(kinds) for _ in range(words)]
    start = rng.randrange(words)
    period = 1 + rng.randrange(max(1, (words - start) // 3))
    for k in range(start, min(words, start + rng.randint(2, 9) * period)):
        text[k] = text[start + (k - start) % period]
    return text


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(1)
    for _ in range(600):
        text = text_with_runs(rng, rng.randint(1, 170), rng.choice([1, 2, 3, 10, 1000]))
        found = repeats.find_runs(np.array(text), len(text))
        assert [tuple(r) for r in found.tolist()] == plain_runs(text)


def test_collapsed_texts_keep_the_first_period(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(f"w{w}" for w in text_with_runs(rng, 150, 50))) for k in range(60)]
    rows += [(100, "so\tlong  " * 50_000), (101, prose(1, 30) + " la" * 40 + " end"), *[(200 + k, t) for k, (_, t) in enumerate(ODD)]]
    found = {r["id"]: r for r in repeats.collapse_repeats(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for key, text in rows:
        words = [w for w in (text or "").translate({9: 32, 10: 32}).split(" ") if w]
        runs = [tuple(r) for r in found[key]["runs"]]
        if key != 100:
            assert runs == plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[key]["n_words"] == len(words)
        assert found[key]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert [tuple(r) for r in found[100]["runs"]] == [(0, 100_000, 2)] and found[100]["collapsed"] == "so long"


def test_an_empty_table_stays_empty(spark):
    assert repeats.collapse_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
