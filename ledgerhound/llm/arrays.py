"""Executor-side array utilities for resizing Arrow batches and hashing words."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 2**20
MAX_BLOCK_ROWS = 4096

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The words of multiple texts, stored as offsets into one contiguous buffer."""

    data: bytes
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_chunks(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - begins
            return mix64(
                mix64(chunks[begins] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.begins, self.ends)
        long_words = np.flatnonzero(self.ends - self.begins > 8)
        n_extra = (self.ends[long_words] - self.begins[long_words] - 1) // 8
        idx = np.repeat(long_words, n_extra)
        np.add.at(
            hashes,
            idx,
            hash_chunks(
                self.begins[idx] + 8 + 8 * positions_within_runs(n_extra),
                self.ends[idx],
            ),
        )
        return hashes


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
) -> TokenizedTexts:
    """Tokenize texts on separator bytes. Null texts produce no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([*encoded, b""])
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    begins, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return TokenizedTexts(data, begins, ends, np.searchsorted(begins, text_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` consecutive hashes."""
    ngrams = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for offset in range(size):
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: (2, 3) gives 0, 1, 0, 1, 2."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return contiguous slices whose weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(mark_run_starts((np.cumsum(weights) - weights) // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def _release_memory() -> None:
    """Release unused memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``BLOCK_BYTES`` of text and at most ``MAX_BLOCK_ROWS`` rows."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(
            np.maximum(sizes, BLOCK_BYTES // MAX_BLOCK_ROWS), BLOCK_BYTES
        ):
            yield batch[row_slice]
    _release_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer keys so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            mark_run_starts(*(combined[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
    _release_memory()


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumsum(np.r_[0, lengths]).astype(np.int32), values
    )
