from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from pricelens.llm import licenses, personal_data, quality
from pricelens.llm.spans import spans
from texts import LONG, ODD, prose, table

# Invented addresses and numbers, some of them deliberately malformed.
PRIVATE = [
    (20, "mail a.b@mail.example.com or a@b.c_d@e.f, not x@y"),
    (21, "hosts 10.0.0.256, 010.1.2.3 and 1.2.3.4.5"),
    (22, "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 12"),
    (23, "call +1 (316) 555-2121 or +12 now +1 2 3 4 5 6 7 8 9)"),
    (24, "é +49 30 1234567 é 4111111111111111."),
    (25, "1." * 3000 + "a@" * 300),
]


def luhn(digits):
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def known(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([ -]?[0-9])+", 12, 19), (3, r"\+[0-9][ ().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_known_formats_equal_plain_search(spark):
    rows = PRIVATE + ODD
    found = personal_data.find_personal_data(table(spark, rows)).collect()
    assert sorted((str(r["id"]), [tuple(s) for s in r["known"]]) for r in found) == sorted(
        (str(i), known(t or "")) for i, t in rows)


def test_context_reveals_unknown_identifiers(spark):
    seeds = [(k, f"{prose(k, 12)} badge: user{k}@mail.example.com {prose(-k, 9)}") for k in range(1, 31)]
    found = personal_data.find_personal_data(table(spark, seeds + [(99, "his badge: QX77-1234-ZZ was lost"), (98, "room QX77-1234-ZZ")]))
    spans_of = {r["id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert spans_of[99] == [(11, personal_data.KINDS.index("id"), 23)]
    assert spans_of[98] == []


def test_seeds_of_any_form_reveal_identifiers_of_any_length(spark):
    # Invented addresses, numbers and identifiers.
    forms = {"mail": "bob{}@example.com", "tel": "+1 (316) 555-21{}", "host": "1.1.1.{}"}
    letters = "abcdefghijklmnopqrstuvwxyz"
    seeds = [(100 * n + k, f"{prose(k, 5)} {word}: {form.format(letters[k] if word == 'mail' else k)} {prose(-k, 5)}")
             for n, (word, form) in enumerate(forms.items()) for k in range(10, 25)]
    rows = [(901, "mail: bob7, yes"), (902, "his tel: 0316 555 21 now"), (903, "host: AB 12 34 56 C."), (904, "room: bob7"),
            (905, "tel: X77 +1 (316) 555-2100")]
    found = {r["id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(table(spark, seeds + rows)).collect()}
    assert [found[i] for i, _ in rows] == [[(6, 4, 10)], [(9, 4, 20)], [(6, 4, 19)], [], [(5, 4, 8), (9, 3, 26)]]


def test_patterns_need_support_from_outside(spark):
    def contexts(pattern, seeds, others):
        return [(pattern, n, True) for n in seeds] + [(pattern, n, False) for n in others]

    rows = (contexts("server ", range(5), range(100, 110)) + contexts("one ", range(5), range(200, 210))
            + contexts("two ", range(5), range(200, 210)) + contexts("badge: ", range(20), range(300, 302))
            + contexts("pass: ", range(5), range(300, 302)))
    found = personal_data.trusted_patterns(spark.createDataFrame(rows, "pattern string, instance long, seed boolean"))
    assert sorted(r["pattern"] for r in found.collect()) == ["badge: ", "pass: "]


def test_found_identifiers_lead_to_new_contexts(spark):
    def contexts(pattern, seeds, others):
        return [(pattern, n, True) for n in seeds] + [(pattern, n, False) for n in others]

    # "locker" holds only what "badge" revealed, and one more; "gate" that one and others; "in" is followed by anything.
    rows = (contexts("badge ", range(1000), range(2000, 2020)) + contexts("locker ", [], range(2000, 2021))
            + contexts("gate ", [], range(2020, 2030)) + contexts("in ", [], range(2000, 2100)))
    found = personal_data.trusted_patterns(spark.createDataFrame(rows, "pattern string, instance long, seed boolean"))
    assert sorted(r["pattern"] for r in found.collect()) == ["badge ", "locker "]


def test_texts_with_very_many_identifiers(spark):
    n = 50_000
    text = "to a7@b.cd " * n  # invented addresses
    row = personal_data.mask_personal_data(table(spark, [(1, text)])).first()
    assert row["text"] == "to <email> " * n
    found = personal_data.find_personal_data(table(spark, [(1, text)])).select(F.size("spans"), F.element_at("spans", -1)["end"]).first()
    assert tuple(found) == (n, len(text) - 1)


def test_masking_keeps_rows_and_columns(spark):
    masked = personal_data.mask_personal_data(table(spark, PRIVATE[:5] + ODD))
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert masked.columns == ["doc_id", "text", "row", "n", "group"] and masked.count() == 5 + len(ODD)
    assert texts[20] == "mail <email> or <email><email>, not x@y"
    assert texts[24] == "é <phone> é <card>." and texts[1] is None and texts[2] == ""


def test_spans_of_matches(spark):
    df = spark.createDataFrame([("é12 34ab5",), ("",), ("x",), ("9",)], "t string")
    found = [[tuple(s) for s in r[0]] for r in df.select(spans(F.col("t"), F.lit("[0-9]+"))).collect()]
    assert found == [[(1, 3, "12"), (4, 6, "34"), (8, 9, "5")], [], [], [(0, 1, "9")]]


def test_licenses(spark):
    rows = [(30, "Licensed under CC BY-NC 4.0. All  rights-reserved; ALL RIGHTS RESERVED"),
            (31, "Licensed under the Apache License, Version 2.0."), (32, "acc by the general public licenses"),
            (33, "Released under the GNU General Public License, version 3"), (34, "mit MIT License")] + ODD
    found = {r["id"]: r for r in licenses.find_licenses(table(spark, rows)).collect()}
    labels = lambda r: {m["label"] for m in [*r["phrases"], *r["licenses"]]}
    assert labels(found[30]) == {"cc-by", "cc-by-nc", "reserved"} and len(found[30]["phrases"]) == 3
    assert (found[30]["first_word"], found[30]["last_word"], found[30]["n_words"]) == (2, 10, 13)
    assert labels(found[31]) == {"apache-2.0"} and labels(found[32]) == set() and labels(found[33]) == {"gpl", "gpl-3.0"}
    assert labels(found[34]) == {"mit"} and found[1]["n_words"] == found[2]["n_words"] == 0
    assert found[8]["share"] == 0 and found[8]["first_word"] is None


LICENSE_STATEMENTS = {
    "SPDX-License-Identifier: (MIT OR Apache-2.0)\nzlib": {"mit", "apache-2.0"}, "// SPDX-License-Identifier: GPL-2.0-only": {"gpl-2.0-only"},
    "GNU General Public License, version 3 or later": {"gpl-3.0-or-later"}, "under the GPL v2 or later": {"gpl-2.0-or-later"},
    "GNU General Public License as published by the Free Software Foundation; either version 2 of": {"gpl-2.0-or-later"},
    "released under the MIT licence": {"mit"}, "ISC licence": {"isc"}, "the new BSD license": {"bsd-3-clause"}, "LGPLv2.1+": {"lgpl-2.1-or-later"},
    "see https://www.mozilla.org/MPL/2.0/": {"mpl-2.0"}, "http://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
    "Creative Commons Attribution-ShareAlike 4.0 International": {"cc-by-sa"}, "it is in the public domain": {"public-domain"},
    "Elastic License 2.0": {"elastic-2.0"}, "Redistribution and use in source and binary forms": {"bsd"}, "Ruby license": {"ruby"},
    # Words that also name licences, in sentences about something else.
    "available under Ruby 3.1": set(), "distributed under Apache Kafka 3": set(), "provided under PHP 8.2": set(),
    "available under the elastic booking plan": set(), "studied at MIT under a public official": set(), "a summit license": set(),
    "mozilla public meeting": set(), "an artistic style": set(), "the eclipse": set(), "permission to use the room": set(),
}


def test_signatures_find_licenses_and_nothing_else(spark):
    rows = list(enumerate(LICENSE_STATEMENTS))
    found = {r["id"]: {m["label"] for m in r["licenses"]} for r in licenses.find_licenses(table(spark, rows)).collect()}
    assert {text: found[i] for i, text in rows} == LICENSE_STATEMENTS


def test_licenses_across_line_breaks_and_comment_marks(spark):
    rows = [(35, " * under the terms of the GNU Lesser General Public\n * License as published"), (36, "# Mozilla\n#   Public  License"),
            (37, "/* Apache */\n/* License, Version\t2.0 */"), (38, "dnl GNU Affero\ndnl General Public License"),
            (39, "-- Permission is\n-- hereby granted, free of charge, to any\n-- person obtaining a copy"),
            (40, "MIT License\n\n"), (41, "3-clause BSD\r\n// license")]
    found = {r["id"]: r["licenses"] for r in licenses.find_licenses(table(spark, rows)).collect()}
    labels = [[m["label"] for m in found[i]] for i, _ in rows]
    assert labels == [["lgpl"], ["mpl"], ["apache-2.0"], ["agpl"], ["mit"], ["mit"], ["bsd-3-clause"]]
    assert (found[40][0]["start"], found[40][0]["end"]) == (0, 11)


def counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_cascade(spark):
    rows = ODD + [(40, prose(1, 80)), (41, "a b\na b\n\n \na b"), (42, "x x x x x x"), (43, "so### many$$$ signs*** " * 30), (44, prose(2, 49))]
    docs = table(spark, rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.with_text_counts(docs.select("doc_id", "text")).collect()
    assert sorted((str(r["doc_id"]), *(r[c] for c in names)) for r in found) == sorted((str(i), *counts(t or "")) for i, t in rows)
    kept = quality.drop_low_quality(docs)
    assert {r["doc_id"] for r in kept.collect()} == {40} and kept.columns == docs.columns
    assert LONG and quality.drop_low_quality(table(spark, [])).count() == 0
