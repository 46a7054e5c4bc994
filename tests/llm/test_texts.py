"""Text operators against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from people_profiler.llm import fingerprints, lines, mixing, near_duplicates, packing, token_counts
from people_profiler.llm.tokens import library_tokenizer, tokenizer_path

PASSAGE = "a passage of words that many of these invented documents hold in common with each other "
BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, BASE + "\nshared line of text\nend", "a"),
    (2, BASE + "\nShared LINE of text \nother end", "b"),
    (3, BASE.replace("word30 ", "changed "), "a"),
    (4, PASSAGE * 2 + "one of a kind", None),
    (5, PASSAGE * 2 + "and another thing\nshared line of text", "a"),
    (6, None, "b"),
    (7, "", "c"),
    (8, " \t\n  ", "a"),
    (9, "short", "b"),
    (10, "Short", "b"),
    (11, "x" * 5000 + " <|endoftext|> é ß 中文 it's", "c"),
    (12, " ".join(f"long{i % 97} text{i}" for i in range(6000)), "a"),
    (13, "short", "a"),
    (13, "short", "a"),
    (None, "no id but\nshared line of text", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operators use themselves."""
    df = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return df.withColumns({c: F.lit(0) for c in ("size", "start", "id", "doc", "bucket", "version", "lanes", "place")})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_packed_pieces_rebuild_every_document(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack(docs, path).collect()
    encode = library_tokenizer(path).encode
    pieces, used = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        used[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in ROWS:
        if doc_id == 13:
            continue
        expected = encode(text or "", add_special_tokens=False).ids + [1]
        found = b"".join(ids for _, ids in sorted(pieces[doc_id]))
        assert found == b"".join(i.to_bytes(4, "little") for i in expected)
    assert len(pieces[13]) == 2
    for spans in used.values():
        assert sum(n for _, n in spans) <= 2048
        assert [at for at, _ in sorted(spans)] == [0, *itertools.accumulate(n for _, n in sorted(spans))][:-1]
    assert packing.sequences(packing.pack(docs, path)).count() == len(used)
    assert packing.pack(empty, path).count() == 0


def test_plan_uses_every_piece_once():
    histogram = {256: 40, 200: 31, 100: 57, 56: 30, 3: 500, 1: 7}
    left = dict(histogram)
    for pattern, repeats in packing.plan_sequences(histogram, 256):
        assert sum(size * n for size, n in pattern.items()) <= 256 and repeats > 0
        for size, n in pattern.items():
            left[size] -= n * repeats
    assert not any(left.values())


def test_token_counts_equal_the_library(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    encode = library_tokenizer(path).encode
    expected = sorted((len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for _, t, _ in ROWS)
    rows = token_counts.count_tokens(docs, path).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in rows) == expected
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)
    assert token_counts.count_tokens(empty, path).count() == 0


def brute_groups(rows, size):
    sets = {}
    for doc_id, text in rows:
        found = words(lower(text or ""))
        n = min(size, len(found))
        sets[doc_id] = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
    assert len(rows) == len(ROWS)
    expected = brute_groups([(d, t) for d, t, _ in ROWS if d is not None], 4)
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id]
            assert r.kept == (r.doc_id == r.component_id)
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize(("block", "grid"), [(64, 16), (2, 2)])
def test_chains_of_edits_over_a_common_passage(spark, monkeypatch, block, grid):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "GRID", grid)
    """Neighbours in a chain are alike, its ends are not; many unlike documents
    share most of their text, and some have a shorter copy."""
    chain = [[f"w{i}" for i in range(k, k + 120)] for k in range(0, 200, 8)]
    rows = [(i, " ".join(w)) for i, w in enumerate(chain)]
    rows += [(100 + i, PASSAGE * 2 + " ".join(f"u{i}x{j}" for j in range(8 + i % 5))) for i in range(80)]
    rows += [(200 + i, text.rsplit(" ", 1)[0]) for i, text in rows[-80::3]]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, 4)


def test_repeated_lines_equal_brute_force(docs, empty):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    order = lambda doc_id: 10**9 if doc_id is None else doc_id
    for doc_id, text, _ in ROWS:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc_id))
    expected = []
    for doc_id, text, _ in ROWS:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 10 or order(doc_id) == min(holders[key(x)])]
        expected.append((order(doc_id), "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    rows = lines.drop_repeated_lines(docs).select("doc.doc_id", "kept_text", "n_lines", "n_dropped").collect()
    assert sorted((order(r[0]), *r[1:]) for r in rows) == sorted(expected)
    assert lines.drop_repeated_lines(empty).count() == 0


def test_fingerprints(docs, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect() if r.doc_id != 13}
    assert len(rows) == len({d for d, _, _ in ROWS}) - 1
    assert rows[6].lanes == rows[7].lanes and rows[6].near_next == 1.0
    assert rows[1].near_edited > 0.5 > rows[12].near_next
    assert fingerprints.compare_with_next(empty).count() == 0


def test_long_repetitive_texts_stay_alike(spark):
    rows = [(1, "word " * 40_000), (2, "other text " * 8_000), (3, "\n" * 40_000), (4, "x")]
    found = {r.doc_id: r for r in fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].near_edited > 0.9 and found[3].near_edited > 0.9
    assert max(found[1].lanes[: fingerprints.SIGN_LANES]) >= 2**31
    widths = spark.createDataFrame([found[1], found[4]]).select(F.length(fingerprints.fingerprint_text(F.col("lanes")))).collect()
    assert len(set(widths)) == 1


def test_fingerprints_follow_inserted_and_deleted_paragraphs(spark):
    texts = [(1, "one two\nthree four five"), (2, "three four five\none two"), (3, "one two"), (4, "three four five")]
    df = spark.createDataFrame(texts, "k long, text string")
    lanes = fingerprints.fingerprinted(df, "text", ["k"])
    a, b, c, d = (lanes.where(F.col("k") == i).select(F.col("lanes").alias(f"x{i}")) for i in (1, 2, 3, 4))
    row = a.crossJoin(b).crossJoin(c).crossJoin(d).select(
        F.col("x1") == F.col("x2"),
        fingerprints.inserted(F.col("x3"), F.col("x4")) == F.col("x1"),
        fingerprints.deleted(F.col("x1"), F.col("x4")) == F.col("x3"),
        F.col("x1") != F.col("x3"),
    )
    assert list(row.first()) == [True] * 4


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix(docs).join(docs.select("doc_id", "source").distinct(), "doc_id", "left").collect()
    assert len(rows) == len(ROWS)
    sizes = defaultdict(int)
    for _, text, source in ROWS:
        sizes[source] += len(words(text))
    # Weights 5, 2, 1 and 5 again, by hand: b and c stop at three times their size.
    total, targets = sum(sizes.values()), {"b": 3 * sizes["b"], "c": 3 * sizes["c"]}
    rest = total - sum(targets.values())
    targets |= {None: 3 * sizes[None]}
    targets["a"] = rest - targets[None]
    taken = defaultdict(int)
    for r in rows:
        assert r.taken <= 3 * r["size"]
        source = "a" if r.doc_id is None else r.source
        taken[source] += r.taken
        assert r.target == pytest.approx(targets[source]) and r.source_size == sizes[source]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert mixing.mix(empty).count() == 0
    again = mixing.mix(docs.repartition(5)).select("doc_id", "taken")
    assert sorted(map(str, again.collect())) == sorted(map(str, mixing.mix(docs).select("doc_id", "taken").collect()))


def test_mixture_is_written_by_shard_and_place(spark):
    rows = [(i, f"text {i} " * 5, "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, shard_depth=2).cache()
    expected = defaultdict(list)
    for r in mixed.collect():
        for c in r.copies:
            if c.words * 2 >= r["size"]:
                expected[c.shard].append((c.place, r.doc_id))
    found = defaultdict(list)
    for r in mixing.mixture(docs, mixed, shard_depth=2).select("doc_id", F.spark_partition_id().alias("part")).collect():
        found[r.part // 2].append(r.doc_id)  # 8 partitions for 4 shards
    assert len(found) == 4
    assert found == {shard: [doc_id for _, doc_id in sorted(places)] for shard, places in expected.items()}


def test_splitting_tree_deals_every_block_once(spark):
    blocks = spark.createDataFrame([(1, 100), (2, 0), (3, 29)], "source_no int, blocks long")
    counts = [r.counts for r in mixing.split_blocks(blocks, 3, seed=1).collect()]
    assert len(counts) == 8 and [sum(c) for c in zip(*counts, strict=True)] == [100, 0, 29]
    assert max(map(sum, counts)) - min(map(sum, counts)) <= 2


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokenizer_path("byte_bpe_50k.json"))


def test_bucket_entries_are_dealt_out_once(spark):
    rows = [(1, 9, [10, 20]), (2, 8, [10, 30]), (3, 7, [40, 30]), (4, 6, [50, 60])]
    classes = spark.createDataFrame(rows, "member long, n_shingles long, bands array<long>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As on tables too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shared = near_duplicates._shared_buckets(classes)
        found = {(r.bucket, r.member, r.n_shingles, r.hub, r.hub_size, r.n) for r in shared.collect()}
        plan = shared._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {(10, 1, 9, 1, 9, 2), (10, 2, 8, 1, 9, 2), (30, 2, 8, 2, 8, 2), (30, 3, 7, 2, 8, 2)}
    assert plan.count("Exchange hashpartitioning(bucket") - plan.count("ReusedExchange") == 1


def test_compared_sets_are_dealt_out_once(spark):
    rows = [(7, 1, 10, 1, 1, 3, 1), (7, 2, 8, 1, 1, 3, 1), (7, 3, 9, 3, 1, 3, 1)]
    names = ["bucket", "member", "n_shingles", "component", "core", "size", "outside"]
    split = spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names))
    held = [(1, [*range(10)]), (2, [*range(8)]), (3, [*range(8), 20]), (4, [*range(8)])]
    sets = spark.createDataFrame(held, "id long, shingles array<long>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As on tables too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = near_duplicates._links_apart(split, sets, 80)
        found = [tuple(r) for r in links.collect()]
        plan = links._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == [(3, 2)]
    # Once for the documents outside the core, once for the whole bucket.
    assert plan.count("Exchange hashpartitioning(bucket") == 2
