"""Licences that texts are under, found by name and by notice.

Names are looked up word for word. Notices vary in wording and length, so they
are found by an exact set-similarity join: texts are cut into overlapping
blocks, and a block matches a notice that has most of its distinct words in it.
Words are ordered by how many texts hold them, rarest first. A match must share
one of a notice's rarest words (prefix), have enough words (length), and enough
of them must follow the first shared one (position), so few pairs are compared.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.runtime import maybe_broadcast

NAMES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Standard licence notices by label.
NOTICES = [
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    (
        "apache-2",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
]

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def _words_of(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _named(docs: DataFrame, names: dict[str, str], vocabulary: list[str]) -> DataFrame:
    """Counts and names per text, with the words of ``vocabulary`` it holds."""

    def starts(name: str) -> Column:
        parts = name.split()

        def here(i: Column) -> Column:
            same = F.element_at("words", i + 1) == parts[0]
            for k, part in enumerate(parts[1:], 2):
                same = same & (F.element_at("words", i + k) == part)
            return same

        places = F.filter(F.sequence(F.lit(0), F.size("words") - len(parts)), here)
        return F.when(F.contains("line", F.lit(f" {name} ")), places).otherwise(F.array().cast("array<int>"))

    found = docs.select("doc_id", "version", "text", _words(F.col("text")).alias("words")).select(
        "*", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("line")
    ).select(
        "doc_id",
        "version",
        F.size("words").cast("long").alias("n_words"),
        F.array_intersect(_strings(vocabulary), "words").alias("known_words"),
        F.array(*map(starts, names)).alias("starts"),
    )
    labels = _strings(list(names.values()))
    present = F.transform(F.arrays_zip("starts", labels.alias("label")), lambda x: F.when(F.size(x["starts"]) > 0, x["label"]))
    return found.withColumn("places", F.flatten("starts")).select(
        "doc_id",
        "version",
        "n_words",
        "known_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_distinct(F.array_compact(present)).alias("base_labels"),
    )


def _notice_matches(docs: DataFrame, notices: list[tuple[str, str]], counts: dict[str, int], share: float) -> DataFrame:
    """``doc_id, version, label, score`` of every block of a text that holds at
    least ``share`` of a notice's distinct words."""
    order = sorted({w for _, text in notices for w in _words_of(text)}, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    index, sizes = [], set()
    for number, (label, text) in enumerate(notices):
        words = _words_of(text)
        # Any stretch as long as the notice lies in one block as a whole.
        step = 2 ** math.ceil(math.log2(len(words)))
        sizes.add(step)
        ordered = sorted(set(words), key=rank.__getitem__)
        needed = math.ceil(share * len(ordered) - 1e-9)
        index += [
            (ordered[at], at, step, number, label, ordered, needed) for at in range(len(ordered) - needed + 1)
        ]
    prefixes = sorted({row[0] for row in index})
    notice = docs.sparkSession.createDataFrame(
        index, "word string, at int, step int, notice int, label string, notice_words array<string>, needed int"
    )
    texts = docs.select("doc_id", "version", _words(F.col("text")).alias("words")).where(
        F.arrays_overlap("words", _strings(prefixes))
    )
    last = F.greatest(F.lit(0), F.ceil(F.size("words") / F.col("step")).cast("int") - 2)
    blocks = (
        texts.withColumn("step", F.explode(F.array(*map(F.lit, sorted(sizes)))))
        .select(
            "doc_id",
            "version",
            "step",
            F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i * F.col("step") + 1, F.col("step") * 2))).alias("block"),
        )
        # What both hold, in the order of the first: rarest words first.
        .select("doc_id", "version", "step", F.array_intersect(_strings(order), "block").alias("block_words"))
    )
    shared = F.size(F.array_intersect("block_words", "notice_words"))
    earlier = F.slice("block_words", F.lit(1), F.col("place"))
    return (
        blocks.select("*", F.posexplode("block_words").alias("place", "word"))
        .join(F.broadcast(notice), ["word", "step"])
        .where(F.size("block_words") >= F.col("needed"))
        .where(F.least(F.size("block_words") - F.col("place"), F.size("notice_words") - F.col("at")) >= F.col("needed"))
        # A pair is compared at its first shared word only.
        .where(~F.arrays_overlap(earlier, "notice_words"))
        .where(shared >= F.col("needed"))
        .select("doc_id", "version", "label", (shared / F.size("notice_words")).alias("score"))
    )


def find_licenses(
    docs: DataFrame,
    names: dict[str, str] = NAMES,
    notices: list[tuple[str, str]] = NOTICES,
    share: float = 0.8,
) -> DataFrame:
    """The licences of every text: ``doc_id, n_words, n_base, first_word,
    last_word, base_labels, labels, score``.

    ``n_base`` counts the places where a name of ``names`` stands word for word
    and ``first_word`` and ``last_word`` are the first and last of them, in
    words from 0, or null. ``base_labels`` are the labels of these names,
    ``labels`` also those of the ``notices`` of which a block of the text holds
    at least ``share`` of the distinct words; both sorted, joined by a comma and
    empty if there are none. ``score`` is the largest such share, 1 for a name
    and 0 without any.

    Words are runs of digits, letters and all characters beyond ASCII. Null and
    empty texts have none. Repeated rows are returned each; an empty table gives
    no rows; further columns are ignored. Texts of any length are read whole.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    vocabulary = sorted({w for _, text in notices for w in _words_of(text)})
    named = stored(_named(rows, names, vocabulary), "licence-names")
    # At most one count for each word of the notices.
    held = named.select(F.explode("known_words").alias("word")).groupBy("word").count().collect()
    matches = stored(
        _notice_matches(rows, notices, {r["word"]: r["count"] for r in held}, share)
        .groupBy(F.col("doc_id").alias("match_id"), F.col("version").alias("match_version"))
        .agg(F.collect_set("label").alias("more"), F.max("score").alias("score")),
        "licence-notices",
    )
    same = F.col("doc_id").eqNullSafe(F.col("match_id")) & (F.col("version") == F.col("match_version"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    more = F.coalesce("more", F.array().cast("array<string>"))
    return named.join(maybe_broadcast(matches), same, "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        joined(F.col("base_labels")).alias("base_labels"),
        joined(F.array_union("base_labels", more)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )
