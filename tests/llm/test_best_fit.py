from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from pricelens.llm import best_fit
from texts import prose


def plain_best_fit(lengths, size):
    """How many sequences are used when each piece, longest first, goes where it leaves the least room."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else size) - n)
    return len(gaps)


def test_a_sweep_matches_like_a_stack(spark):
    rng = random.Random(3)
    waiting = [(k, rng.randint(20, 40)) for k in range(300)]
    gaps = [(k, rng.randint(18, 60)) for k in range(200)]  # each holds one piece
    found = best_fit.sweep(spark.createDataFrame(waiting, "key long, length int"),
                           spark.createDataFrame(gaps, "sequence long, gap int"), 61).collect()
    free, expected = Counter(g for _, g in gaps), Counter()
    for n in sorted((n for _, n in waiting), reverse=True):
        fitting = [g for g in free if g >= n and free[g]]
        if fitting:
            free[min(fitting)] -= 1
            expected[n, min(fitting)] += 1
    used = [r["sequence"] for r in found if r["sequence"] is not None]
    assert len(found) == 300 and len(set(used)) == len(used)
    assert Counter((r["length"], dict(gaps)[r["sequence"]]) for r in found if r["sequence"] is not None) == expected


@pytest.mark.parametrize("draw", [lambda r: r.randint(1, 64), lambda r: r.choice([64, 33, 31, 30, 1]), lambda r: 2, lambda r: 40])
def test_packing_is_whole_and_about_as_tight_as_plain_best_fit(spark, draw):
    rng = random.Random(5)
    rows = [(prose(k % 7, 1), draw(rng), "clash") for k in range(700)]
    packed = best_fit.pack_tightly(spark.createDataFrame(rows, "id string, length long, offset string"), 64).collect()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    assert sorted((r["id"], r["length"]) for r in packed) == sorted((i, n) for i, n, _ in rows)
    assert len(sequences) <= 1.02 * plain_best_fit([n for _, n, _ in rows], 64) + 1


def test_an_empty_table_stays_empty(spark):
    assert best_fit.pack_tightly(spark.createDataFrame([], "id long, length long")).collect() == []
