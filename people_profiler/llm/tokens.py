"""Loading public tokenizer files inside Spark tasks.

A tokenizer is read from a local path once per Python worker. Every machine
must hold the file at that path.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def library_tokenizer(path: str):
    """The tokenizer as the ``tokenizers`` library gives it, single-threaded."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    other bytes, in order, as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _is_plain_byte_level(spec: dict) -> bool:
    """Whether ranks alone reproduce this file: byte-level BPE with the common
    split pattern, no normalizer, and merges numbered in their order."""
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if spec.get("normalizer") or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return False
    if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
        return False
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        return False
    made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    return all(a < b for a, b in zip(made, made[1:], strict=False))


@lru_cache(maxsize=4)
def token_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to its token ids (unsigned 32-bit), without added
    begin or end tokens. Special strings inside a text give their special id.

    Byte-level files are run by ``tiktoken``, which gives the same ids several
    times faster; any other file is run by the ``tokenizers`` library itself.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if not _is_plain_byte_level(spec):
        tokenizer = library_tokenizer(path)
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
    import tiktoken

    byte, special = _byte_of_symbol(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
