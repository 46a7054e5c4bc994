"""Words grouped with the spelling that others use.

Two words are near if one inserted, deleted or replaced letter lies between
them. That letter is in one half of the word, so the other half is the same in
both. A text index (FM-index) over the vocabulary, read from either end, finds
all words that begin with an exact half and then follows the second half letter
by letter, allowing for one error. The vocabulary is split by ranges of its
order, from the front and from the back, so an index never holds more than a
range, and a word only visits the ranges in which its exact half can lie.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.runtime import shuffle_partitions

NOT_LETTERS = r"[^a-zÀ-ÿ]+"
# Words in one index, and words looked up at a time.
INDEXED, ASKED = 50_000, 4096
LAST = "\U0010ffff"


def words_in_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters (A to Z and U+00C0 to U+00FF)
    in the texts, A-Z in lower case. Null texts have none."""
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.split(folded, NOT_LETTERS)).alias("word")).where("word != ''")


class WordIndex:
    """An FM-index over words, each closed in by delimiters, that extends a
    match from a word's first letter to its last."""

    def __init__(self, words: list[str]):
        letters = [np.frombuffer(w[::-1].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1 for w in words]
        gap = np.zeros(1, np.int64)
        text = np.concatenate([gap, *(part for letter in letters for part in (letter, gap))])
        self.letters, text = np.unique(text, return_inverse=True)
        self.size = len(text)
        order = self._sorted_rotations(text)
        before = text[order - 1]
        by_letter = np.argsort(before, kind="stable")
        # (letter, rank) of the text's rotations, by the letter in front: how
        # many lie below a pair is where the rank goes when read on.
        self.ranks = before[by_letter] * self.size + by_letter
        self.word_at = (np.cumsum(text == 0) - 1)[order]

    @staticmethod
    def _sorted_rotations(text: np.ndarray) -> np.ndarray:
        """By doubling the compared length. Two delimiters meet only where the
        text closes, so no two rotations are equal."""
        rank, length = text.astype(np.int64), 1
        while True:
            pair = rank * (rank.max() + 1) + np.roll(rank, -length)
            order = np.argsort(pair, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
            if rank.max() == len(text) - 1:
                return order
            length *= 2

    def read(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank intervals after one more letter."""
        return np.searchsorted(self.ranks, letter * self.size + low), np.searchsorted(self.ranks, letter * self.size + high)

    def near(self, asked: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(asked, indexed)`` of word numbers that differ by one letter
        after the first ``exact`` letters of the asked word."""
        sizes = np.array([len(w) for w in asked])
        starts = np.cumsum(sizes + 1) - sizes - 1
        codes = np.frombuffer("\0".join([*asked, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        codes[starts + sizes] = 0
        pattern = np.searchsorted(self.letters, codes)
        # Letters that no indexed word has get a number of their own.
        pattern[self.letters[np.minimum(pattern, len(self.letters) - 1)] != codes] = len(self.letters)
        others = np.arange(1, len(self.letters))

        word = np.arange(len(asked))
        low, high = self.read(np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64), np.full(len(asked), self.size))
        wrong = [np.empty(0, np.int64)] * 3
        found = []
        for at in range(int(sizes.max(initial=-1)) + 1):
            may_err = (at >= exact[word]) & (at <= sizes[word])
            w, lo, hi = word[may_err], low[may_err], high[may_err]
            # One more letter in the indexed word: try all that follow here.
            ws, letter = np.repeat(w, len(others)), np.tile(others, len(w))
            los, his = self.read(letter, np.repeat(lo, len(others)), np.repeat(hi, len(others)))
            some = his > los
            ws, letter, los, his = ws[some], letter[some], los[some], his[some]
            inserted = [np.concatenate(x) for x in zip(wrong, (ws, los, his), strict=True)]
            # Letter by letter, the words with an error so far.
            here = pattern[starts[inserted[0]] + at]
            los_on, his_on = self.read(here, inserted[1], inserted[2])
            left = his_on > los_on
            ended = left & (at == sizes[inserted[0]])
            found.append((inserted[0][ended], self.word_at[los_on[ended]]))
            left &= ~ended
            # The letter here replaced by another one, or missing.
            inside = at < sizes[ws]
            replaced = inside & (letter != pattern[starts[ws] + np.where(inside, at, 0)])
            missing = at < sizes[w]
            wrong = [
                np.concatenate(x)
                for x in zip(
                    (inserted[0][left], los_on[left], his_on[left]),
                    (ws[replaced], los[replaced], his[replaced]),
                    (w[missing], lo[missing], hi[missing]),
                    strict=True,
                )
            ]
            going = at < sizes[word]
            word, low, high = word[going], low[going], high[going]
            low, high = self.read(pattern[starts[word] + at], low, high)
            going = high > low
            word, low, high = word[going], low[going], high[going]
        pairs = np.unique(np.concatenate([np.stack(f, axis=1) for f in found] or [np.empty((0, 2), np.int64)]), axis=0)
        return pairs[:, 0], pairs[:, 1]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of the distinct words of ``word, n``
    that differ by one letter, both ways round."""
    spark = words.sparkSession
    both = words.select("n", F.posexplode(F.array("word", F.reverse("word"))).alias("end", "key"))
    ranges = max(shuffle_partitions(spark), words.count() * 2 // INDEXED + 1)
    indexed = stored(
        both.repartitionByRange(ranges, "end", "key").withColumn("range", F.spark_partition_id()), "word-ranges"
    )
    # One row for each range.
    firsts = sorted((r["first"]["end"], r["first"]["key"], r["range"]) for r in indexed.groupBy("range").agg(F.min(F.struct("end", "key")).alias("first")).collect())
    borders = [f[:2] for f in firsts]

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for end, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                exact = (len(key) + end) // 2
                first = max(0, bisect_right(borders, (end, key[:exact])) - 1)
                for i in range(first, bisect_right(borders, (end, key[:exact] + LAST))):
                    rows.append((firsts[i][2], end, exact, key))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.string()), strict=True)], ["range", "end", "exact", "key"])

    def search(words: pa.Table, asked: pa.Table) -> pa.Table:
        parts = []
        for end in set(words["end"].to_pylist()):
            known = words.filter(pc.equal(words["end"], end))
            wanted = asked.filter(pc.equal(asked["end"], end))
            index = WordIndex(known["key"].to_pylist()) if len(wanted) else None
            for at in range(0, len(wanted), ASKED):
                some = wanted.slice(at, ASKED)
                query, near = index.near(some["key"].to_pylist(), some["exact"].to_numpy())
                parts.append(pa.table([pa.array(np.full(len(near), end, np.int32)), some["key"].take(query), known["key"].take(near), known["n"].take(near)], NEAR))
        return pa.concat_tables(parts) if parts else NEAR.empty_table()

    asked = indexed.select("end", "key").mapInArrow(visits, "range int, end int, exact int, key string")
    found = indexed.groupBy("range").cogroup(asked.groupBy("range")).applyInArrow(search, "end int, key string, near string, near_n long")
    forward = lambda c: F.when(F.col("end") == 1, F.reverse(c)).otherwise(F.col(c))
    return found.select(forward("key").alias("word"), forward("near").alias("near"), "near_n").distinct()


NEAR = pa.schema([("end", pa.int32()), ("key", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that ``word, form`` leads to. Steps double
    in length each time round."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", "root", "further"), "spelling-roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return roots


def group_spellings(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The common spelling of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row with a ``word`` for each time it is used. Those with at
    least ``least_letters`` letters and ``least_count`` uses are compared. A
    word's ``form`` is the most used near word (of several the first in order),
    if it is used at least ``ratio`` times (above 1) as often, else null.
    ``root`` is where following forms ends, the word itself without one. ``n``
    and ``form_n`` count uses, ``n_near`` the near words.

    Null words are left out, further columns ignored; an empty table gives no
    rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    counted = stored(
        words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count),
        "word-counts",
    )
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    often = -F.col("best.order") >= ratio * F.col("n")
    grouped = stored(
        counted.join(best, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(grouped.where("form is not null"))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
