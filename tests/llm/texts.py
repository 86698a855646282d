"""Small invented texts for the corpus operators, odd rows among them."""

from __future__ import annotations

import random

LONG = "many plain words about weather and trade " * 40


def prose(seed: int, words: int) -> str:
    """Text of words that no other seed is likely to repeat in a row."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdefgilmnoprstuw") for _ in range(rng.randint(2, 8))) for _ in range(words))


def edited(text: str, every: int) -> str:
    """The text with each ``every``-th word replaced."""
    return " ".join("changed" if k % every == every - 1 else w for k, w in enumerate(text.split(" ")))


# Nulls, empty and blank texts, repeated rows, a repeated id and text beyond ASCII.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Ünïcode ﬁne 😀 text"), (4, "Ünïcode ﬁne 😀 text"), (5, "one"), (None, "one"),
       (6, "one"), (7, "x" * 5000), (8, LONG), (9, LONG), (10, "a b　c")]


def table(spark, rows):
    """Documents with extra columns whose names clash with those that operators work with."""
    return spark.createDataFrame([(i, t, "row", 1, "g") for i, t in rows], "doc_id long, text string, row string, n long, `group` string")
