"""Token counts per document without keeping any token ids.

Tokenizers never merge across ASCII white space when their pre-tokenizer drops
it, so the number of pieces of a white-space-delimited pre-token is the same
wherever it stands. Each task runs the tokenizer once per distinct pre-token,
joins these piece counts to the pre-token frequencies of each document, and
sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.llm.tokens import library_tokenizer

# Bytes of distinct pre-tokens whose piece counts a task remembers; beyond it
# the counts are forgotten and made again as needed.
REMEMBERED_BYTES = 48_000_000


class PieceCounts(dict):
    """Pieces by pre-token, made by the tokenizer on first sight."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = library_tokenizer(tokenizer_file)
        self.held = 0

    def learn(self, words: list[bytes]) -> None:
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        new = [w for w in words if w not in self]
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        for word, pieces in zip(new, encoded, strict=True):
            self[word] = len(pieces.ids)
            self.held += len(word) + 100


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose pre-tokenizer drops
    white space. Null and empty texts have 0 bytes and 0 tokens; repeated rows
    and null ids are counted like any others; further columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounts(tokenizer_file)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column(1):
                data = (text.as_py() or "").encode()
                frequency = Counter(data.split())
                pieces.learn(list(frequency))
                n_bytes.append(len(data))
                n_tokens.append(sum(n * pieces[word] for word, n in frequency.items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
