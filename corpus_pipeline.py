"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return documents with the columns they came with. ``run`` writes each
stage's result to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from people_profiler.llm import lines, mixing, near_duplicates, packing, quality
from people_profiler.llm.storage import stored
from people_profiler.llm.tokens import tokenizer_path
from people_profiler.sources.tables import read_table


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``; null matches null."""
    known = ids.select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(known, docs["doc_id"].eqNullSafe(known["_kept_id"]), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality.score_quality(docs, read_table(spark, tables_dir, "labels"), held_out_remainder=None)
    return _with_ids(docs, scores.where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds. Every document stays, with
    what is left of its text."""
    kept = lines.drop_repeated_lines(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text")}
    columns = [changed[c].cast(t).alias(c) if c in changed else F.col(f"doc.`{c}`") for c, t in docs.dtypes]
    return kept.select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _with_ids(docs, near_duplicates.near_duplicates(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.mixture(docs, stored(mixing.mix(docs), "mix"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
