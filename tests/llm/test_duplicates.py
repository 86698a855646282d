from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from pricelens.llm.components import connected
from pricelens.llm.exact_dedup import drop_copies, find_copies
from pricelens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pricelens.llm.segments import fewest_shared, signatures
from texts import ODD, edited, prose, table


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Smallest reachable id of each row, by comparing every pair."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = defaultdict(list)
    for g, (i, _) in zip(group, rows):
        ids[g].append(i)
    return sorted((str(i), len(s), str(min((x for x in ids[g] if x is not None), default=None)))
                  for (i, _), s, g in zip(rows, sets, group))


def near_copies():
    rows = []
    for k, words in enumerate([3, 6, 9, 14, 30, 60, 200, 700]):
        text = prose(k, words)
        rows += [text, text.upper(), edited(text, 19), edited(text, 23), edited(text, 45), edited(text, 90), edited(text, 7),
                 text + " " + prose(100 + k, words // 3), text + " " + prose(100 + k, words // 4), text.replace(" ", "\n")]
    shared = prose(999, 60)  # a passage that unrelated documents share
    rows += [shared + " " + prose(200 + k, 50 + 10 * k) for k in range(20)]
    return list(enumerate(rows, 11))


@pytest.mark.parametrize("rows", [near_copies(), ODD], ids=["near copies", "odd rows"])
def test_near_duplicate_groups_equal_brute_force(spark, rows):
    found = near_duplicate_groups(table(spark, rows)).collect()
    assert sorted((str(r["id"]), r["n_shingles"], str(r["component_id"])) for r in found) == brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    rows = near_copies() + [(1, None), (2, ""), (5, rows_text := prose(5000, 80)), (5, rows_text)]
    kept = drop_near_duplicates(table(spark, rows))
    expected = [i for i, n, c in brute_force(rows) if n == 0 or i == c]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(expected[:-1] if expected.count("5") == 0 else
                                                                     [x for k, x in enumerate(sorted(expected)) if x != "5" or sorted(expected)[k - 1] != "5"])
    assert kept.columns == ["doc_id", "text", "row", "n", "group"]


def test_similar_sets_share_enough_signatures():
    rng = np.random.default_rng(7)
    for size in [3, 4, 5, 8, 9, 12, 20, 26, 27, 35, 60, 81, 100, 240, 300, 900, 2500]:
        for _ in range(30):
            base = rng.integers(0, 2**64, size, dtype=np.uint64)
            lost = rng.integers(0, size // 4 + 1)
            new = rng.integers(0, 2**64, rng.integers(0, (4 * (size - lost)) // 3 - size + 1 if 4 * (size - lost) > 3 * size else 1), dtype=np.uint64)
            other = np.concatenate([base[lost:], new])
            a, b = np.unique(base), np.unique(other)
            common = len(np.intersect1d(a, b))
            if 100 * common < 75 * (len(a) + len(b) - common):
                continue
            (x, needs_x), (y, needs_y) = signatures(a), signatures(b)
            assert len(np.intersect1d(x, y)) >= max(1, min(needs_x, needs_y, fewest_shared(min(size, len(b)))))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 520)]
    rng.shuffle(links)
    found = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 500 for k in range(500, 520)}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_copies(spark):
    found = find_copies(table(spark, ODD)).collect()
    by_text = defaultdict(list)
    for i, t in ODD:
        by_text[t or ""].append(i)
    expected = []
    for i, t in ODD:
        ids = by_text[t or ""]
        largest = max((x for x in ids if x is not None), default=None)
        expected.append((str(i), str(largest), len(ids), i == largest))
    assert sorted((str(r["id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in found) == sorted(expected)


@pytest.mark.parametrize("hash_rows", [0, 1000])
def test_one_row_of_each_text_stays(spark, hash_rows):
    kept = drop_copies(table(spark, ODD), hash_rows=hash_rows).collect()
    texts = [r["text"] or "" for r in kept]
    assert sorted(texts) == sorted({t or "" for _, t in ODD})
    assert {r["doc_id"] for r in kept if r["text"] == "one"} == {6}
    assert all(hashlib.sha256((r["text"] or "").encode()).digest() for r in kept)


def test_empty_tables(spark):
    none = table(spark, [])
    assert find_copies(none).count() == drop_copies(none).count() == 0
    assert near_duplicate_groups(none).count() == drop_near_duplicates(none).count() == 0
