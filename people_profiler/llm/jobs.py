"""Corpus jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, runs one operator of this package over
a whole table and returns its result as a compact table. Tokenizer files are
taken from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from people_profiler.llm import archives, fingerprints, licenses, lines, mixing, near_duplicates, packing, page_text
from people_profiler.llm import quality, token_counts, vectors, whitening
from people_profiler.llm.tokens import tokenizer_path
from people_profiler.runtime import fresh_dir
from people_profiler.sources.tables import read_table


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with
    a checksum of its token ids."""
    return packing.pack(
        read_table(spark, tables_dir, "documents"),
        tokenizer_path("byte_bpe_50k.json"),
        derived={"ids_crc32": F.crc32("ids")},
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents, by four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(read_table(spark, tables_dir, "pages"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector."""
    return vectors.largest_products(read_table(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive, read it back and resolve revisits."""
    path = fresh_dir(spark, "archive")
    archives.write_archive(read_table(spark, tables_dir, "pages"), path)
    return archives.resolve_revisits(archives.read_archive(spark, path, payloads=False))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it."""
    compared = fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.fingerprint_text(F.col("lanes")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once lines seen in earlier ones are gone."""
    kept = lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 largest components of every vector, each with variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))
