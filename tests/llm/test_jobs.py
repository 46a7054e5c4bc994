"""The corpus jobs' result columns against plain Python, and the pipeline's stages."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from people_profiler.llm import jobs
from people_profiler.llm.tokens import library_tokenizer, tokenizer_path

sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str]:
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def test_checksums_of_packed_pieces(spark, tables, texts):
    tokenizer = library_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    pieces = jobs.packed_pieces(spark, tables).collect()
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) for r in pieces)
    assert sum(r.length for r in pieces) == sum(map(len, ids.values()))


def test_edited_texts_of_fingerprints(spark, tables, texts):
    order = list(texts)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    for r in jobs.document_fingerprints(spark, tables).collect():
        text = texts[r.doc_id]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[following[r.doc_id]][:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited))
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)


def test_hashes_of_kept_lines(spark, tables, texts):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    for r in jobs.deduplicated_lines(spark, tables).collect():
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))


def test_stages_keep_columns_and_take_effect(spark, tables):
    """Made-up rows, with nulls, repeats and columns named like inner ones."""
    story = " ".join(f"word{i}" for i in range(80))
    rows = [(1, story + "\nA line that others repeat.", "a"), (2, story + " more\nA line that others repeat.", "b"), (3, None, None), (4, "", "a"), (4, "", "a"), (5, "Quite another text.", "b")]
    docs = spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 7) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long, component_id string, taken long")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["line dedup"](spark, docs, tables)
    assert kept.dtypes == docs.dtypes
    found = {r.doc_id: r for r in kept.collect()}
    assert found[2].text == story + " more" and found[2].n_chars == len(found[2].text) and found[1].text == rows[0][1]
    alone = stages["near-duplicate removal"](spark, docs, tables)
    assert alone.dtypes == docs.dtypes and sorted(r.doc_id for r in alone.collect()) == [1, 3, 4, 4, 5]
    for name in ("quality classifier", "source mixing"):
        staged = stages[name](spark, docs, tables)
        assert staged.dtypes == docs.dtypes and {r.doc_id for r in staged.collect()} <= {1, 2, 3, 4, 5}
        assert stages[name](spark, docs.where("false"), tables).count() == 0
    assert stages["packing"](spark, docs, tables).count() >= len(rows)
