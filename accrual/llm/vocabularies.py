"""Public tokenizer files, read once and handed to the tasks by content.

Executors need no copy of a file: Spark ships its bytes with the job. The files are a few
megabytes at most.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies split a text before merging.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_level_encoding(content: bytes) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level ``tokenizer.json`` file."""
    tokenizer = json.loads(content)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
    ranks = {bytes(map(byte_of.__getitem__, token)): i
             for token, i in tokenizer["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=2)
def _tokenizer(content: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(content)


def byte_level_ids(content: bytes, text: str) -> np.ndarray:
    """The ids of ``text`` under a byte-level ``tokenizer.json`` file.

    The fast encoder gives up on runs of about a million blanks, as its split pattern
    backtracks over them. Such texts go through the tokenizers library, which gives the same ids.
    """
    try:
        return byte_level_encoding(content).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_tokenizer(content).encode(text, add_special_tokens=False).ids)
