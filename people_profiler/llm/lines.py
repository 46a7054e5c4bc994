"""Removing lines that repeat across documents.

Every line gets a hash of its key. The hashes are range-partitioned with
document and position as secondary sort, so a line that fills many documents
is spread over several ranges, and each range is streamed in order to mark
first occurrences. The result is one small bitmap per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.runtime import shuffle_partitions

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A document without id comes after all others.
NO_ID = 2**63 - 1


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), UPPER, LOWER)


def _identified(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row), ``id`` and ``version``. Rows that share an id
    but not their text are told apart by ``version``, a hash of the text."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64("text").alias("version"),
    )


def repeated_line_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Which lines to drop: ``id, version, dropped``.

    A key of at least ``min_length`` code points that occurs in several
    documents stays only in the one with the smallest id (all its lines there
    stay). ``dropped`` is a bitmap kept as a map from word number to a 64-bit
    word: bit ``p % 64`` of word ``p / 64`` is set if line ``p`` goes. Words
    without a set bit, and documents that lose nothing, are left out.
    """
    rows = (
        _identified(docs)
        .select("id", "version", F.posexplode(text_lines(F.col("doc.text"))).alias("position", "line"))
        .select("id", "version", "position", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_length)
        # Two differently seeded hashes make a 128-bit key.
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "version", "position")
    )
    ranges = stored(
        rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "h1", "h2", "id", "position")
        .sortWithinPartitions("h1", "h2", "id", "position")
        .withColumn("slice", F.spark_partition_id()),
        "line-hashes",
    )
    in_range = Window.partitionBy("slice", "h1", "h2").orderBy("id")
    # Only a key that runs on into the next range needs a look at other
    # ranges. It is the last key of its range, so there is at most one a range.
    ends = ranges.groupBy("slice").agg(F.max(F.struct("h1", "h2", -F.col("id"))).alias("last"))
    running_on = ends.groupBy("last.h1", "last.h2").agg((-F.max("last.col3")).alias("carried"))
    repeated = (
        ranges.withColumn("first", F.first("id").over(in_range))
        .join(F.broadcast(running_on), ["h1", "h2"], "left")
        .where(F.col("id") > F.least("first", "carried"))
    )
    words = repeated.groupBy("id", "version", F.expr("position div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")
    )
    return words.groupBy("id", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")
    )


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Apply ``repeated_line_bitmaps``: one row per document with the whole
    input row as ``doc``, and ``kept_text, n_lines, n_dropped``.

    Null texts become empty; a document may lose all its lines and stays with
    an empty text. Repeated rows share an id and so keep their lines alike. A
    row without id comes after all others. An empty table gives no rows.
    """
    bitmaps = repeated_line_bitmaps(docs, min_length)
    joined = _identified(docs).join(bitmaps, ["id", "version"], "left")
    lines = text_lines(F.col("doc.text"))

    def stays(_: Column, position: Column) -> Column:
        word = F.try_element_at("dropped", F.shiftright(position, 6))
        return F.coalesce(F.getbit(word, position % 64), F.lit(0)) == 0

    return joined.select(
        "doc",
        F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit("")))
        .otherwise(F.array_join(F.filter(lines, stays), "\n"))
        .alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), F.lit(0).cast("long"))
        .otherwise(F.reduce(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits)))
        .alias("n_dropped"),
    )
