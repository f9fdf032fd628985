"""Text operators against brute-force versions, on small rows that include odd ones.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import textwrap

import pytest

from barsignals.llm.license_rules import find_licences
from barsignals.llm.near_duplicates import near_duplicates
from barsignals.llm.phrase_index import build_index, contamination, phrase_windows, proximity_matches
from barsignals.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, n_words string"


def words(count: int, seed: int) -> list[str]:
    picks = random.Random(seed)
    return [f"{picks.choice('abcdefgh')}{picks.randrange(60)}" for _ in range(count)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None, None]]:
    shared = words(50, 0)
    long = words(30_000, 1)
    texts = [
        None, "", " \n\t ", "one", "One", "a b c d", "a b c d",
        " ".join(words(80, 2)), " ".join(words(80, 2)), " ".join([*words(80, 2)[:-1], "new"]),
        " ".join([*words(20, 3), *shared, *words(20, 4)]), "\n".join([*shared, *words(9, 5)]),
        "tail  spaces  kept", "same " * 200, " ".join(long), "É é " + " ".join(shared[:12]),
    ]
    return [(i, text, None) for i, text in enumerate(texts)]


def test_repeats_match_a_direct_count(spark, corpus):
    found = {r.doc_id: r for r in remove_repeats(spark, spark.createDataFrame(corpus, SCHEMA)).collect()}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text, _ in corpus}
    places = {}
    for i, found_words in split.items():
        for at in range(len(found_words) - 34):
            places.setdefault(tuple(found_words[at : at + 35]), []).append((i, at))
    gone = {
        (i, at + k) for same in places.values() if len(same) > 1 for i, at in same for k in range(35)
    }
    for i, text, _ in corpus:
        kept = [word for k, word in enumerate(split[i]) if (i, k) not in gone]
        assert (found[i].n_words, found[i].n_removed) == (len(split[i]), len(split[i]) - len(kept))
        assert (found[i].text or "").split() == kept
        if len(kept) == len(split[i]):
            assert found[i].text == text


def test_near_duplicates_match_all_pairs(spark, corpus):
    rows = near_duplicates(spark, spark.createDataFrame(corpus, SCHEMA), percent=85).collect()
    sets = {}
    for i, text, _ in corpus:
        found = (text or "").lower().split()
        runs = range(max(1, len(found) - 4)) if found else []
        sets[i] = {tuple(found[at : at + 5]) for at in runs}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    assert {r.doc_id: r.component_id for r in rows} == root
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}


def test_contamination_finds_planted_phrases_only(spark, corpus):
    shared = words(50, 0)
    items = [(1, " ".join(shared[5:30])), (10, "One!"), (2, None), (3, "..."), (4, "never seen here at all")]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(spark, spark.createDataFrame(corpus, SCHEMA), table).collect()
    hits = {r.doc_id: (r.n_hit, r.n_items) for r in rows if r.contaminated}
    assert hits == {3: (1, 1), 4: (1, 1), 10: (25, 1), 11: (25, 1)}
    assert len(rows) == len(corpus)


def test_proximity_counts_near_words(spark):
    docs = spark.createDataFrame([(1, "a x b x x x x x b a"), (2, "a"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    index = build_index(docs, phrase_windows(items, 10))
    pairs = spark.createDataFrame([("a", "b")], "left string, right string")
    rows = proximity_matches(index, pairs, within=2).collect()
    assert [(r.doc_id, r.n_near) for r in rows] == [(1, 2)]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeats(spark, empty), near_duplicates(spark, empty),
                   contamination(spark, empty, items), find_licences(empty)):
        assert result.count() == 0


def test_licences_by_sentence_and_rule(spark):
    wrapped = (
        'Some title\nLicensed under the Apache License, Version 2.0 (the "License");\n'
        "you may not use this file except in\ncompliance with the License.\nMore."
    )
    docs = [(1, wrapped), (2, "x\nReleased under the MIT License.\nReleased under the MIT License."),
            (3, "The MIT license is short."), (4, None), (5, "")]
    rows = find_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in rows} == {1: ["Apache-2.0"], 2: ["MIT"]}


def licences_of(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    return [found.get(i, []) for i in range(len(texts))]


GPL = """This file is part of a made-up program.

{name} is free software{first} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{second} either version {version} of the License, or
(at your option) any later version.

{name} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""


def test_full_gpl_notices(spark):
    three = GPL.format(name="This program", first=":", second=",", version=3)
    two = GPL.format(name="This program", first=";", second=";", version=2)
    named = GPL.format(name="Example", first=",", second=";", version=3)
    texts = [three, two, named, *("\n".join(f" * {x}" for x in t.split("\n")) for t in (three, two))]
    texts.append(two.replace("General", "Lesser General"))
    later = [["GPL-3.0-or-later"], ["GPL-2.0-or-later"]]
    assert licences_of(spark, texts) == [*later, later[0], *later, []]


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""

NAMES = """
3. Neither the name of {holder} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_bsd_notices_with_any_holder(spark):
    holders = ["the copyright holder", "Example Inc.", "Example University", "the Example Project,"]
    texts = [BSD, *(BSD + NAMES.format(holder=holder) for holder in holders)]
    assert licences_of(spark, texts) == [["BSD-2-Clause"], *[["BSD-3-Clause"]] * 4]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""


def test_notices_in_narrow_columns(spark):
    texts = []
    for width in (100, 30, 14, 1):
        grant, notice = (textwrap.wrap(part, width, break_long_words=False) for part in MIT.split("\n\n"))
        texts.append("\n".join(["A made-up title", *grant, "", *notice]))
        texts.append("\n".join(f"# {line:{width}} #\n#" for line in ["A made-up title", *grant, *notice]))
    assert licences_of(spark, texts) == [["MIT"]] * len(texts)


def test_notices_under_a_copyright_line(spark):
    # The notices are the standard texts; names and years are made up.
    head = "Copyright (c) 2020, The Example Authors\nAll rights reserved.\n\n"
    gnu = (
        "This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU "
        "{} General Public License as\n * published by the Free Software Foundation; either version {} of the "
        "License, or\n * (at your option) any later version."
    )
    notices = {
        "LGPL-2.1-or-later": gnu.format("Lesser", "2.1"),
        "AGPL-3.0-or-later": gnu.format("Affero", "3"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n"
        "License, v. 2.0. If a copy of the MPL was not distributed with this file, ...",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above\ncopyright notice and this permission notice "
        "appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related "
        "and neighboring rights to this software to the public domain worldwide.",
        "BSD-3-Clause": "# SPDX-License-Identifier: BSD-3-Clause\nimport os",
        "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0\n\ncode",
        "Proprietary": "",
    }
    assert licences_of(spark, [head + text for text in notices.values()]) == [[name] for name in notices]


def test_windows_of_any_size(spark):
    phrase = words(70, 30)
    texts = [" ".join([*words(9, 31), *phrase, "end"]), " ".join(phrase[:69]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("x", " ".join(phrase))], "item_id string, text string")
    found = {r.doc_id: r.n_hit for r in contamination(spark, docs, items, window=70).collect()}
    assert found == {0: 70, 1: 0, 2: 0}
