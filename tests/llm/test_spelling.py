"""Spelling groups against a comparison of all pairs, on words made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from people_profiler.llm import spelling


def _one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _plain(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _one_letter_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] is not None else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("letters", ["ab", "abcdeéÿ"])
def test_equals_a_comparison_of_all_pairs(spark, letters):
    dice = random.Random(2)
    uses = []
    for _ in range(400):
        uses += ["".join(dice.choices(letters, k=dice.randrange(4, 10)))] * dice.choice([1, 2, 3, 4, 7, 20, 50])
    uses += ["x" * 3000] * 3 + ["x" * 2999] * 9 + [None] * 5
    counts = {w: n for w, n in Counter(uses).items() if w and len(w) >= 5 and n >= 3}
    table = spark.createDataFrame([(w, 1, "a") for w in uses], "word string, n int, form string")
    found = spelling.group_spellings(table).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == _plain(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ don't x1Y", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    found = [tuple(r) for r in spelling.words_in_texts(docs).collect()]
    assert found == [(1, w) for w in ["Été", "ÉtÉ", "don", "t", "x", "y"]]
    assert spelling.group_spellings(spelling.words_in_texts(docs)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(spelling.words_in_texts(docs), ratio=1)
