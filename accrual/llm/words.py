"""Words and their hashes, inside tasks that receive texts as UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash


def words_of(text: bytes | None) -> list[bytes]:
    """The runs of bytes between ASCII white space (blank and 0x09 to 0x0D)."""
    return text.split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit values, so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 32 << 20
           ) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``most`` bytes in each (one row at least)."""
    for batch in batches:
        start = 0
        sizes = np.cumsum(np.asarray(_lengths(batch.column(column))))
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _lengths(column: pa.Array) -> list[int]:
    import pyarrow.compute as pc
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
