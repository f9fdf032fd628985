"""Licence recognition by sentences and ordered rules.

A text is cut into sentences, normalised to lower-case words. Sentences known
from licence notices get an identifier, and a text's identifiers, in order, are
matched against licence rules. Rules are tried from the most specific to the
least; what a rule has matched is not matched again. Everything runs as
DataFrame operations.

Odd input: null and empty texts have no sentences and give no row. Repeated
notices in one text name their licence once. Rows that repeat a document id
count as one document. Extra columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentences of licence notices, as ``SENTENCE_END`` cuts them, normalised, by identifier.
SENTENCES = {
    "apache-2-licensed": "licensed under the apache license version 2 0",
    "apache-2-defined": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-released": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of "
    "this software and associated documentation files the software to deal in the software "
    "without restriction including without limitation the rights to use copy modify merge "
    "publish distribute sublicense and or sell copies of the software and to permit persons to "
    "whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification "
    "are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this "
    "list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this "
    "list of conditions and the following disclaimer in the documentation and or other materials "
    "provided with the distribution",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission",
    "gpl-3-licensed": "this work is licensed under the gnu general public license version 3",
    "gpl-redistribute-3": "you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation either version 3 of the "
    "license or at your option any later version",
    "gpl-redistribute-2": "you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation either version 2 of the "
    "license or at your option any later version",
    "lgpl-redistribute-3": "you can redistribute it and or modify it under the terms of the gnu "
    "lesser general public license as published by the free software foundation either version 3 "
    "of the license or at your option any later version",
    "lgpl-redistribute-2-1": "you can redistribute it and or modify it under the terms of the gnu "
    "lesser general public license as published by the free software foundation either version "
    "2 1 of the license or at your option any later version",
    "agpl-redistribute-3": "you can redistribute it and or modify it under the terms of the gnu "
    "affero general public license as published by the free software foundation either version 3 "
    "of the license or at your option any later version",
    "mpl-2-subject": "this source code form is subject to the terms of the mozilla public license v",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose "
    "with or without fee is hereby granted provided that the above copyright notice and this "
    "permission notice appear in all copies",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-dedicated": "to the extent possible under law the author s have dedicated all copyright "
    "and related and neighboring rights to this software to the public domain worldwide",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "all-rights": "all rights reserved",
}

#: Licences and the sentence identifiers that show them, most specific first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2-defined", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-2-defined", "apache-comply"]),
    ("Apache-2.0", ["apache-2-defined"]),
    ("Apache-2.0", ["apache-2-licensed"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("GPL-3.0-only", ["gpl-3-licensed"]),
    ("GPL-3.0-or-later", ["gpl-redistribute-3"]),
    ("GPL-2.0-or-later", ["gpl-redistribute-2"]),
    ("LGPL-3.0-or-later", ["lgpl-redistribute-3"]),
    ("LGPL-2.1-or-later", ["lgpl-redistribute-2-1"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute-3"]),
    ("MPL-2.0", ["mpl-2-subject"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-dedicated"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("Proprietary", ["all-rights"]),
]

#: A licence that counts only where a text names no other: "All rights reserved" heads most notices.
ONLY_ALONE = "Proprietary"

#: Each licence may also be named by its identifier, as in "SPDX-License-Identifier: MIT".
for _licence in {licence for licence, _ in RULES} - {ONLY_ALONE}:
    _words = " ".join(re.findall("[a-z]+|[0-9]+", _licence.lower()))
    SENTENCES[f"spdx-{_licence}"] = f"spdx license identifier {_words}"
    RULES.append((_licence, [f"spdx-{_licence}"]))

#: What stands between two words, such as line breaks and comment signs.
GAP = r"[^\p{L}\p{N}]+"

#: Beginnings of known sentences that may follow a program's or holder's name in mid-sentence.
CLAUSES = ["you can redistribute it", "nor the names of its contributors"]

#: A blank line, the white space after a sentence's end, or the place before one of ``CLAUSES``.
#: The GPL notice goes on after "Free Software Foundation;", and a licence follows "Identifier:".
SENTENCE_END = (
    rf"(?i)(?<=[.!?:;])(?!(?<=foundation[:;]){GAP}either{GAP}version)(?<!identifier:)\s+|\n\s*\n"
    rf"|(?<![\p{{L}}\p{{N}}])(?={'|'.join(clause.replace(' ', GAP) for clause in CLAUSES)})"
)


def word_lines(sentence: Column) -> Column:
    """Each line's lower-case words and numbers, joined by single spaces; lines without any go."""
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}\n]+", " ")
    lines = F.regexp_replace(words, r" ?\n[ \n]*", "\n")
    return F.split(F.btrim(lines, F.lit(" \n")), r"\n")


def line_readings(lines: Column, longest: int) -> Column:
    """Ways to read a run of lines as (line, text): a sentence may start at any line.

    Text before a notice often ends without a full stop. So each line counts
    alone, and also together with all after it, where that can give a sentence
    of up to ``longest`` characters.
    """
    count = F.size(lines)
    end = F.right(F.array_join(lines, "\n"), F.lit(longest + 1))
    alone = F.transform(lines, lambda text, line: F.struct(line.alias("line"), text.alias("text")))
    wrapped = F.transform(
        F.sequence(count - F.size(F.split(end, r"\n")), count - 1),
        lambda line: F.struct(
            line.alias("line"), F.array_join(F.slice(lines, line + 1, count), " ").alias("text")
        ),
    )
    return F.when(count > 1, F.array_union(alone, wrapped)).otherwise(alone)


def licence_sentences(docs: DataFrame, sentences: dict[str, str]) -> DataFrame:
    """(doc_id, position, sentence_id) of the known sentences in ``docs`` (doc_id, text)."""
    known = docs.sparkSession.createDataFrame(
        list(sentences.items()), "sentence_id string, sentence string"
    )
    # Only sentences of a known length can match; this spares normalising the others.
    lengths = [len(sentence) for sentence in sentences.values()]
    return (
        docs.select("doc_id", F.posexplode(F.split("text", SENTENCE_END)).alias("position", "raw"))
        .where(F.length("raw") >= min(lengths))
        .select("doc_id", "position", word_lines(F.col("raw")).alias("lines"))
        .select(
            "doc_id",
            "position",
            F.explode(line_readings(F.col("lines"), max(lengths))).alias("reading"),
        )
        .select(
            "doc_id",
            F.struct("position", "reading.line").alias("position"),
            F.col("reading.text").alias("sentence"),
        )
        .join(F.broadcast(known), "sentence")
        .select("doc_id", "position", "sentence_id")
    )


def match_rules(sequences: DataFrame, rules: list[tuple[str, list[str]]]) -> DataFrame:
    """Add ``licences`` to rows with an array of ``sentence_ids``."""
    rest = F.concat(F.lit("|"), F.array_join("sentence_ids", "||"), F.lit("|"))
    found = []
    for licence, ids in rules:
        wanted = F.lit("|" + "||".join(ids) + "|")
        found.append(F.when(F.contains(rest, wanted), F.lit(licence)))
        rest = F.replace(rest, wanted, F.lit("/"))
    licences = F.array_distinct(F.array_compact(F.array(*found)))
    others = F.array_remove(licences, ONLY_ALONE)
    return sequences.withColumn("licences", F.when(F.size(others) > 0, others).otherwise(licences))


def find_licences(
    docs: DataFrame,
    sentences: dict[str, str] = SENTENCES,
    rules: list[tuple[str, list[str]]] = RULES,
) -> DataFrame:
    """(doc_id, sentence_ids, licences) of each document that has a known licence sentence."""
    ordered = F.array_sort(F.collect_set(F.struct("position", "sentence_id")))
    sequences = licence_sentences(docs, sentences).groupBy("doc_id").agg(ordered.alias("found"))
    ids = sequences.select("doc_id", F.col("found.sentence_id").alias("sentence_ids"))
    return match_rules(ids, rules)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``find_licences`` of all documents."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
