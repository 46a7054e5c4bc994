"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

A document's distinct word shingles are hashed once and dealt to bins by value
(one-permutation hashing); each bin keeps its smallest hash, and an empty bin
borrows from the first filled one in a fixed random order of its own (optimal
densification). Bands of bins put likely pairs into the same bucket. A bucket
of n documents gives a star of n - 1 candidate pairs, not all pairs. Documents
that a star leaves apart from the rest of their bucket are compared with all of
it, in blocks that give back links and not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.operators.components import connected_components
from people_profiler.runtime import maybe_broadcast

# Forty bands of six bins find a pair of similarity 0.8 with a chance of
# 0.999995, and pairs above it with a higher one.
BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
# Buckets with more documents outside their largest component are divided.
WIDE = 32
# Counters that tell rare shingles from frequent ones: one per shingle, within
# these bounds, as every task gets them all.
LEAST_SLOTS, MOST_SLOTS, SLAB = 2**18, 2**24, 2**12
# Shingle sets that meet in one comparison, from either side, and blocks of them
# that meet in one place.
BLOCK, GRID = 64, 16
# Documents whose numbers are sent to every task, to pick their sets there.
SENT_IDS = 1_000_000
NO_ID = 2**63 - 1
REMEMBERED_WORDS = 500_000

_random = np.random.default_rng(20_240_229)
# For each bin, the order in which it looks for a filled one.
BORROWING = np.argsort(np.argsort(_random.random((BINS, BINS)), axis=1), axis=1).astype(np.uint16)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, made on first sight."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z in lower case;
    a shorter text has its whole word sequence as one, no words give none."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * _MULTIPLIER + _mixed(values[i : len(values) - size + 1 + i])
    return np.unique(_mixed(runs))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band from a non-empty sorted shingle set."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    filled, first = np.unique(bins, return_index=True)
    minima = np.zeros(BINS, np.uint64)
    minima[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled)
        minima[empty] = shingles[first][BORROWING[np.ix_(empty, filled.astype(np.int64))].argmin(axis=1)]
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        keys = keys * _MULTIPLIER + _mixed(column)
    return _mixed(keys)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``id, n_shingles``, a 128-bit hash of the shingle set, and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, first, second, keys = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or "", size, hashes)
                counts.append(len(shingles))
                first.append(_mixed(shingles).sum(dtype=np.uint64))
                second.append(_mixed(shingles ^ _MULTIPLIER).sum(dtype=np.uint64))
                keys.append(band_keys(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "h1", "h2", "bands"],
            )

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text").mapInArrow(
        sign, "id long, n_shingles long, h1 long, h2 long, bands array<long>"
    )


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py() or "", size, hashes).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(collect, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= union * percent).select("a", "b")


def _near_in_size(a: str, b: str, percent: int):
    return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket, member, n_shingles`` of all buckets with several members, with
    the bucket's smallest member as ``hub``, its ``hub_size``, and ``n`` members.

    Most buckets have one member, so the entries are far more than what is left
    of them. They are dealt out by bucket once, for the hubs and the members.
    """
    entries = classes.select("member", "n_shingles", F.explode("bands").alias("bucket")).repartition("bucket")
    shared = (
        entries.groupBy("bucket")
        .agg(F.min(F.struct("member", "n_shingles")).alias("hub"), F.max("member").alias("last"), F.count("*").alias("n"))
        .where("hub.member != last")
        .select("bucket", F.col("hub.member").alias("hub"), F.col("hub.n_shingles").alias("hub_size"), "n")
    )
    return entries.join(shared, "bucket")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar shingle sets, one row per document:
    ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if the intersection of their sets is at least
    ``percent`` hundredths of the union. ``component_id`` is the smallest
    doc_id reachable over links, ``kept`` whether that is the document itself.

    Null texts and texts without words have an empty set and no links. Equal
    texts always share a component. Rows that share an id are one document
    and so share a component; rows without id are one document that comes
    last. Further columns are ignored; an empty table gives no rows.
    """
    signed = stored(_signatures(docs, shingle_words), "signatures")
    # Equal sets are one class, known by its smallest id.
    classes = stored(
        signed.where("n_shingles > 0")
        .groupBy("h1", "h2", "n_shingles")
        .agg(F.min("id").alias("member"), F.any_value("bands").alias("bands")),
        "shingle-classes",
    )
    buckets = stored(_shared_buckets(classes), "buckets")
    wanted = stored(buckets.select(F.col("member").alias("id")).distinct(), "bucket-members")
    sets = stored(
        _shingle_sets(
            docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text").join(
                maybe_broadcast(wanted, SENT_IDS), "id", "left_semi"
            ),
            shingle_words,
        ),
        "shingle-sets",
    )
    stars = stored(
        buckets.where("member != hub")
        .where(_near_in_size("n_shingles", "hub_size", percent))
        .select(F.col("hub").alias("a"), F.col("member").alias("b"))
        .distinct(),
        "stars",
    )
    labels = stored(connected_components(stored(_confirmed(stars, sets, percent), "links")), "labels")
    # The star of a bucket of two has tested its only pair.
    split = stored(_split_buckets(buckets.where("n > 2"), labels), "split-buckets")
    rare = stored(_by_rare_shingles(split.where(F.col("outside") > WIDE), sets, percent), "rare-shingles")
    rare = _split_buckets(rare, labels)
    found = stored(
        _links_apart(split.where(F.col("outside") <= WIDE), sets, percent).unionAll(_links_apart(rare, sets, percent)),
        "links",
    )
    if not found.isEmpty():
        labels = stored(_joined(labels, found), "labels")
    of_class = classes.join(labels.withColumnRenamed("node", "member"), "member", "left").select(
        "h1", "h2", "n_shingles", F.coalesce("component", "member").alias("component")
    )
    component = F.coalesce("component", "id")
    return signed.join(of_class, ["h1", "h2", "n_shingles"], "left").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(NO_ID)).alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def _labelled(rows: DataFrame, labels: DataFrame, name: str, label: str) -> DataFrame:
    """Add the component of the documents in column ``name``; a document
    without links is its own."""
    own = labels.select(F.col("node").alias(name), F.col("component").alias(label))
    return rows.join(own, name, "left").withColumn(label, F.coalesce(label, name))


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after adding links between components."""
    ends = _labelled(_labelled(links, labels, "a", "of_a"), labels, "b", "of_b")
    merged = connected_components(ends.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct())
    alone = merged.select("node", F.col("node").alias("component")).join(labels, "node", "left_anti")
    return _labelled(labels.unionAll(alone), merged, "component", "now").select("node", F.col("now").alias("component"))


def _split_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold several components. The largest one is
    the bucket's core; ``outside`` counts the members not in it."""
    placed = _labelled(members.select("bucket", "member", "n_shingles"), labels, "member", "component")
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = (
        parts.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("size"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("bucket", F.col("largest.component").alias("core"), "size", (F.col("size") - F.col("largest.n")).alias("outside"))
    )
    return placed.join(maybe_broadcast(stored(split, "bucket-parts")), "bucket")


def _links_apart(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between components that meet in a bucket, found by
    comparing all members outside its core with the whole bucket.

    Both sides are packed into blocks of about BLOCK sets, and a pair of blocks
    gives back one link for each two components it joins. The pairs of a bucket
    are dealt out as a grid, so that a large one is compared in many places.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: dict[tuple[int, int], tuple[int, int]] = {}
            for i in range(batch.num_rows):
                sides = [batch.column(c)[i].values for c in (0, 1)]
                ids, parts = ([x.field(f).to_numpy() for x in sides] for f in ("member", "component"))
                sizes = [x.field("shingles").value_lengths().to_numpy() for x in sides]
                _, where = np.unique(np.concatenate([x.field("shingles").flatten().to_numpy() for x in sides]), return_inverse=True)
                holds = np.zeros((len(ids[0]) + len(ids[1]), where.max(initial=0) + 1), np.float32)
                holds[np.repeat(np.arange(len(holds)), np.concatenate(sizes)), where] = 1
                common = holds[: len(ids[0])] @ holds[len(ids[0]) :].T
                union = sizes[0][:, None] + sizes[1][None, :] - common
                for a, b in np.argwhere((common * 100 >= union * percent) & (parts[0][:, None] != parts[1][None, :])):
                    links[int(parts[0][a]), int(parts[1][b])] = int(ids[0][a]), int(ids[1][b])
            ends = np.array(list(links.values()), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    blocks = lambda count: F.ceil(F.col(count) / BLOCK)

    place = ["bucket", "outside", "size"]

    def packed(rows: DataFrame, own: str, other: str, name: str) -> DataFrame:
        """Blocks of one side, a copy for each stretch of the other side's. The
        sets are dealt out by the place where they meet, once for packing them
        and for meeting the other side."""
        part = F.pmod(F.xxhash64("member"), blocks(own))
        stretches = F.sequence(F.lit(0), F.floor((blocks(other) - 1) / GRID).cast("int"))
        dealt = rows.select(
            "bucket",
            part.alias("part"),
            F.floor(part / GRID).cast("int").alias(own),
            F.explode(stretches).alias(other),
            F.struct("member", "component", "shingles").alias("set"),
        ).repartition(*place)
        return dealt.groupBy(*place, "part").agg(F.collect_list("set").alias(name)).drop("part")

    # Few sets are compared again, so only these are dealt out.
    needed = maybe_broadcast(split.select(F.col("member").alias("id")).distinct(), SENT_IDS)
    rows = split.join(sets.join(needed, "id", "left_semi").withColumnRenamed("id", "member"), "member")
    outsiders = packed(rows.where("component != core"), "outside", "size", "outsiders")
    met = outsiders.join(packed(rows, "size", "outside", "others"), place)
    return met.select("outsiders", "others").mapInArrow(compare, "a long, b long")


def _slot_counts(sets: DataFrame, slots: int) -> np.ndarray:
    """How many values of the sets fall into each slot. Tasks count what they
    read, then their counts are added up slab by slab."""

    def slabs(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        parts = pa.array(list(counts.values()), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), parts], ["slab", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(slots, np.int64)
        for batch in batches:
            slot, n = np.unique(batch.column(0).flatten().to_numpy() % slots, return_counts=True)
            met[slot] += n
        yield slabs({i: part for i, part in enumerate(met.reshape(-1, SLAB)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slab, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[slab] = sums.get(slab, 0) + counts.values.to_numpy()
        yield slabs(sums)

    schema = "slab int, counts array<long>"
    met = np.zeros((slots // SLAB, SLAB), np.uint32)
    for row in sets.mapInArrow(count, schema).repartition("slab").mapInArrow(add, schema).collect():
        met[row.slab] = np.minimum(row.counts, 2**32 - 1)
    return met.ravel()


def _by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """New buckets for documents that met in buckets with many unlike ones, as
    happens over a passage they share, without losing a similar pair.

    Under any common order of shingles, two similar sets have one of their
    first ``n - ceil(n * percent / 100) + 1`` shingles in common. So each
    document joins one bucket per such shingle. Shingles are ordered from rare
    to frequent, by how often their slot of a table of counters is met.
    """
    ids = maybe_broadcast(members.select("member", "n_shingles").distinct(), SENT_IDS)
    held = stored(ids.join(sets.withColumnRenamed("id", "member"), "member"), "wide-members")
    total = held.agg(F.sum("n_shingles")).first()[0] or 0
    slots = min(MOST_SLOTS, max(LEAST_SLOTS, 2 ** int(total).bit_length()))
    shared = held.sparkSession.sparkContext.broadcast(_slot_counts(held.select("shingles"), slots))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = []
            for shingles in batch.column("shingles"):
                values = shingles.values.to_numpy()
                met = shared.value[values % slots]
                first = np.lexsort((values, met))[: len(values) - -(-len(values) * percent // 100) + 1]
                # A slot met once belongs to a shingle of one document.
                picked.append(values[first[met[first] > 1]])
            sizes = [len(x) for x in picked]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.empty(0, np.int64), *picked])),
                    *(pa.array(np.repeat(batch.column(c).to_numpy(), sizes)) for c in ("member", "n_shingles")),
                ],
                ["bucket", "member", "n_shingles"],
            )

    return held.mapInArrow(pick, "bucket long, member long, n_shingles long")
