"""Task-local helpers for selecting suffixes by minimiser and comparing sorted suffixes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerhound.llm.arrays import (
    mark_run_starts,
    columns,
    ngram_hashes,
    mix64,
    positions_within_runs,
    split_words,
)

ANCHOR_SCHEMA = "key bigint, doc_id bigint, first int, anchor int, end int"
SUFFIX_SCHEMA = (
    "key bigint, salt bigint, doc_id bigint, anchor int, before binary, after binary"
)
WINDOW_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, key bigint, fingerprint bigint"
)

_SUFFIX_BATCH_SIZE = 4_096


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_minimisers(
    docs: pa.RecordBatch, window_size: int, ngram_size: int
) -> pa.RecordBatch:
    """Find the position of the minimum-hash n-gram in each word window, taking the leftmost on ties.

    Identical windows select the same relative position wherever they occur. ``key`` is the n-gram
    hash, and the windows that select ``anchor`` span the words from ``first`` up to ``end``.
    """
    words = split_words(docs["text"])
    hashes = ngram_hashes(words.hashes(), ngram_size)
    indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    window_counts = np.maximum(words.counts - window_size + 1, 0)
    doc_idx = np.repeat(np.arange(len(docs)), window_counts)
    start = positions_within_runs(window_counts)
    minima = _sliding_minimum(indexed_hashes, window_size - ngram_size + 1)[
        words.bounds[doc_idx] + start
    ]
    run_starts = np.flatnonzero(mark_run_starts(minima))
    anchor_idx = (minima[run_starts] & 0xFFFFFFFF).view(np.int64)
    doc_idx = doc_idx[run_starts]
    start = start[run_starts]
    return pa.record_batch(
        {
            "key": hashes[anchor_idx].view(np.int64),
            "doc_id": docs["doc_id"].take(doc_idx),
            "first": start.astype(np.int32),
            "anchor": (anchor_idx - words.bounds[doc_idx]).astype(np.int32),
            "end": (
                start + np.diff(run_starts, append=len(minima)) + window_size - 1
            ).astype(np.int32),
        }
    )


def extract_suffixes(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split the words around each of the documents' ``anchors`` into ``before`` and ``after``.

    ``after`` starts at the anchor. Each of its words is followed by one space, so sorting by
    bytes makes suffixes with the same leading words adjacent.
    """
    anchors = docs["anchors"].flatten()
    doc_idx = docs["anchors"].value_parent_indices().to_numpy()
    words = [text.split() for text in docs["text"].cast(pa.large_binary()).to_pylist()]
    for start in range(0, len(anchors), _SUFFIX_BATCH_SIZE):
        rows = slice(start, start + _SUFFIX_BATCH_SIZE)
        batch = pa.RecordBatch.from_struct_array(anchors[rows])
        spans = list(
            zip(
                doc_idx[rows],
                *(batch[name].to_pylist() for name in ("first", "anchor", "end")),
            )
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "salt": batch["salt"],
                "doc_id": docs["doc_id"].take(doc_idx[rows]),
                "anchor": batch["anchor"],
                "before": [
                    b" ".join(words[row][first:anchor])
                    for row, first, anchor, _ in spans
                ],
                "after": [
                    b" ".join(words[row][anchor:end]) + b" "
                    for row, _, anchor, end in spans
                ],
            }
        )


def _build_word_hash_matrix(
    texts: pa.Array, width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of word hashes, one row per text, and each text's word count."""
    words = split_words(texts)
    row = np.repeat(np.arange(len(texts)), words.counts)
    column = positions_within_runs(words.counts)
    matrix = np.zeros((len(texts), width), np.uint64)
    matrix[row, words.counts[row] - 1 - column if backwards else column] = (
        words.hashes()
    )
    return matrix, words.counts


def find_repeated_windows(suffixes: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Find windows that duplicate an earlier window, given complete buckets of sorted suffixes.

    The longest common prefix (LCP) of adjacent suffixes gives how far each match extends to the
    right. A window that starts before its anchor needs a common prefix covering its remaining
    words, which holds within a run of adjacent suffixes. Within each run, matches are extended
    to the left one word at a time.

    Duplicates are returned as word ranges with a null ``fingerprint``. A bucket with a non-zero
    ``salt`` holds only some of its key's rows, so its remaining windows are returned with a
    fingerprint for comparison across buckets.
    """
    key, salt, doc_id, anchor = columns(suffixes, "key", "salt", "doc_id", "anchor")
    right, n_right = _build_word_hash_matrix(
        suffixes["after"], window_size, backwards=False
    )
    left, n_left = _build_word_hash_matrix(
        suffixes["before"], window_size, backwards=True
    )
    lcp = np.r_[
        0, np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(axis=1)
    ]
    lcp[mark_run_starts(key, salt)] = 0
    corpus_order = np.lexsort((anchor, doc_id))

    is_duplicate, is_first = np.zeros((2, *left.shape), bool)
    left_hashes = np.zeros((len(key), window_size + 1), np.uint64)
    for offset in range(n_left.max() + 1):
        rows = corpus_order[
            ((n_left >= offset) & (n_right >= window_size - offset))[corpus_order]
        ]
        run_ids = np.cumsum(lcp < window_size - offset).view(np.uint64)
        _, first_idx = np.unique(
            mix64(run_ids[rows]) + left_hashes[rows, offset], return_index=True
        )
        is_first[rows[first_idx], offset] = True
        is_duplicate[rows, offset] = ~is_first[rows, offset]
        left_hashes[:, offset + 1] = mix64(left_hashes[:, offset] + left[:, offset])

    # Every window of a suffix contains its anchor, so the duplicate windows merge into one range.
    duplicate_rows = np.flatnonzero(is_duplicate.any(axis=1))
    min_offset = is_duplicate[duplicate_rows].argmax(1)
    max_offset = window_size - 1 - is_duplicate[duplicate_rows, ::-1].argmax(1)
    salted_rows = np.flatnonzero(salt)
    prefix_hashes = np.cumsum(
        mix64(right[salted_rows] + np.arange(window_size, dtype=np.uint64)), axis=1
    )
    salted_idx, offset = np.nonzero(is_first[salted_rows])
    fingerprint = (
        left_hashes[salted_rows[salted_idx], offset]
        + prefix_hashes[salted_idx, window_size - offset - 1]
    ).view(np.int64)
    rows = np.r_[duplicate_rows, salted_rows[salted_idx]]
    is_confirmed = np.arange(len(rows)) < len(duplicate_rows)
    placeholders = np.zeros(len(duplicate_rows), np.int64)
    return pa.record_batch(
        {
            "doc_id": doc_id[rows],
            "start": anchor[rows] - np.r_[max_offset, offset],
            "end": anchor[rows] - np.r_[min_offset, offset] + window_size,
            "key": pa.array(key[rows], mask=is_confirmed),
            "fingerprint": pa.array(
                np.r_[placeholders, fingerprint], mask=is_confirmed
            ),
        }
    )
