"""Licence names and notices against a plain version, on texts made up here."""

from __future__ import annotations

import random
import re

from people_profiler.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _fold(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text: str | None, share: float = 0.8):
    words = _fold(text)
    places, base, best, labels = [], set(), 0.0, set()
    for name, label in licenses.NAMES.items():
        parts = name.split()
        found = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += found
        base |= {label} if found else set()
    for label, notice in licenses.NOTICES:
        wanted, step = set(_fold(notice)), 1
        while step < len(_fold(notice)):
            step *= 2
        for at in range(0, max(1, len(words) - step), step):
            held = len(wanted & set(words[at : at + 2 * step])) / len(wanted)
            if held >= share:
                best, labels = max(best, held), labels | {label}
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if places else best,
    )


def test_equals_a_plain_version(spark):
    dice = random.Random(3)
    filler = "the a license under free software version of this work person copy é ünder 3 2 terms notice".split()
    texts = [None, "", " \n", "Under the MIT License", "under the MIT\nlicense. Under-the-MIT_license!", "under the mit licenses", "CC BY-NC 4.0 cc by nc by nc", "Under the K mit license", "é" * 40_000]
    for i in range(150):
        words = [dice.choice(filler) for _ in range(dice.choice([0, 3, 40, 700]))]
        for _ in range(dice.randrange(3)):
            notice = re.split(" ", dice.choice(licenses.NOTICES)[1])
            at = dice.randrange(len(words) + 1)
            words[at:at] = [w for w in notice if dice.random() > dice.choice([0, 0.1, 0.3])]
        texts.append(dice.choice([" ", "\n", " - "]).join(words))
    texts += texts[-5:]
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string, words long")
    found = licenses.find_licenses(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:] == _plain(texts[r.doc_id or 0]), texts[r.doc_id or 0]
    assert sum("gpl" in r.labels for r in found) > 10
    assert licenses.find_licenses(docs.where("false")).count() == 0
