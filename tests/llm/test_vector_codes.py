from __future__ import annotations

import math
import random

import numpy as np

from pricelens.llm import vector_codes


def plain_codes(vectors, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry, in Python's whole numbers."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // 4
    books = [[whole[i][k * width:(k + 1) * width] for i in sorted(whole)[:entries]] for k in range(4)]
    for turn in range(rounds + 1):
        codes, errors = {}, {}
        for i, v in whole.items():
            parts = [v[k * width:(k + 1) * width] for k in range(4)]
            best = [min((sum((a - b) ** 2 for a, b in zip(p, e)), n) for n, e in enumerate(book)) for p, book in zip(parts, books)]
            codes[i], errors[i] = [n for _, n in best], sum(d for d, _ in best)
        if turn == rounds:
            return codes, errors, books
        for k, book in enumerate(books):
            for n in range(len(book)):
                members = [whole[i][k * width:(k + 1) * width] for i in whole if codes[i][k] == n]
                if members:
                    book[n] = [sum(c) // len(members) for c in zip(*members)]


def vectors_around_centres(count, size, seed=1):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(30)]
    return {i: [float(np.float32(c + rng.gauss(0, 0.05))) for c in rng.choice(centres)] for i in range(count)}


def test_codes_equal_those_of_plain_k_means(spark):
    vectors = vectors_around_centres(900, 8)
    vectors.update({k + 900: vectors[0] for k in range(40)})  # copies, and ties between equal entries
    vectors[3] = vectors[2]
    rows = [(i, v, "x") for i, v in vectors.items()]
    rows += [(2000, None, "x"), (2001, [1.0, None] * 4, "x"), (2002, [math.nan] * 8, "x"), (-1, [math.inf] * 8, "x"), (-2, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(3)
    found, books = vector_codes.compress_vectors(table)
    codes, errors, expected = plain_codes(vectors, vector_codes.ENTRIES, vector_codes.ROUNDS)
    assert {r["id"]: (list(r["code"]), r["error"]) for r in found.collect()} == {i: (codes[i], errors[i]) for i in vectors}
    assert [b.astype(int).tolist() for b in books] == expected


def test_balls_and_rings_find_the_nearest_entry():
    rng = np.random.default_rng(2)
    for scale in (3, 50, 4000):  # the first has many ties
        entries = rng.integers(-scale, scale, (40, 3)).astype(float)
        points = entries[rng.integers(0, 40, 2000)] + rng.integers(-scale // 3, scale // 3 + 1, (2000, 3))
        found = vector_codes.nearest_entries(points, entries, None)
        for held in (found[0], rng.integers(0, 40, 2000)):
            again = vector_codes.nearest_entries(points, entries, held)
            assert (again[0] == found[0]).all() and (again[1] == found[1]).all()


def test_large_components_stay_exact(spark):
    vectors = {i: [x * 3e5 for x in v] for i, v in vectors_around_centres(60, 4, 3).items()}
    found, _ = vector_codes.compress_vectors(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    assert {r["id"]: r["error"] for r in found.collect()} == plain_codes(vectors, 256, 4)[1]


def test_an_empty_table_has_no_codes(spark):
    found, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert found.collect() == [] and all(b.size == 0 for b in books)
