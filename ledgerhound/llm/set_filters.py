"""Executor-side candidate filters for an exact Jaccard similarity join between lines.

With tokens ordered by rarity, similar sets must share a prefix token (prefix filter), have
similar sizes (length filter), and have enough tokens remaining after their first shared token
(positional filter); see Xiao et al., 2008. Per-set bitmaps give a lower bound on the size of
the symmetric difference (Sandes et al., 2020).

A 64-bit bitmap is not selective for large sets, so these are split into parts by token hash.
If two sets meet the threshold, at least one pair of corresponding parts does too.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhound.llm.arrays import (
    mark_run_starts,
    columns,
    slice_by_weight,
    mix64,
    to_list_array,
    positions_within_runs,
    sorted_unique,
    split_words,
)

POSTING_SCHEMA = (
    "token bigint, doc_id bigint, line_no int, size int, remaining int, bitmap bigint"
)
SEARCH_RESULT_SCHEMA = f"{POSTING_SCHEMA}, unfinished boolean, earlier array<struct<doc_id: bigint, line_no: int>>"
RARITY_STEPS_PER_DOUBLING = 6

_TOKEN_BITS = 44
_TOKEN_MASK = 2**_TOKEN_BITS - 1
_LINE_SHIFT = _TOKEN_BITS + 8
_TOKENS_PER_PART = 72
_PAIR_BATCH_SIZE = 2**18


def _ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-fraction.numerator * sizes // fraction.denominator)


def tokenize_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and hash of every word in ``lines``, after lowercasing."""
    words = split_words(pc.ascii_lower(lines))
    line_idx = np.repeat(np.arange(len(lines), dtype=np.uint64), words.counts)
    return line_idx, words.hashes() & _TOKEN_MASK


def rarity_cells(tokens: np.ndarray, num_cells: int) -> np.ndarray:
    """Map tokens to cells of the frequency table. ``num_cells`` must be a power of two."""
    return tokens.view(np.int64) & (num_cells - 1)


def _split_depths(sizes: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(sizes / _TOKENS_PER_PART, 1))).astype(np.int64)


def build_prefix_postings(
    lines: pa.RecordBatch, rarity: np.ndarray, threshold: Fraction, max_list_rows: int
) -> Iterator[pa.RecordBatch]:
    """Emit a posting for each prefix token of each set, assigned to a posting list ``shard``.

    Shard 0 is an unsharded list. Lists that may exceed ``max_list_rows`` are hashed into shards
    numbered from 1. Two lines are compared at the split depth of the shorter one, so each line
    is also indexed at lower depths, down to that of its shortest possible match.
    """
    line_idx, token = tokenize_lines(lines["line"])
    rarity_level = rarity[rarity_cells(token, len(rarity))].astype(np.uint64)
    sorted_keys = sorted_unique(
        line_idx << _LINE_SHIFT | rarity_level << _TOKEN_BITS | token
    )
    line_idx = (sorted_keys >> _LINE_SHIFT).view(np.int64)
    token = (sorted_keys & _TOKEN_MASK).view(np.int64)
    line_sizes = np.bincount(line_idx, minlength=len(lines))
    max_depth = _split_depths(line_sizes)
    min_depth = _split_depths(_ceil_fraction(threshold, line_sizes))

    for depth_offset in range((max_depth - min_depth).max() + 1):
        depth = max_depth - depth_offset
        num_parts = np.where(depth >= min_depth, 1 << np.maximum(depth, 0), 0)
        active_idx = np.flatnonzero(num_parts[line_idx])
        token_lines, tokens = line_idx[active_idx], token[active_idx]
        part_id = (np.cumsum(num_parts) - num_parts)[token_lines] + (
            tokens & (num_parts - 1)[token_lines]
        )
        part_order = np.argsort(
            part_id.astype(np.min_scalar_type(num_parts.sum())), kind="stable"
        )
        tokens = tokens[part_order]
        set_starts = np.flatnonzero(mark_run_starts(part_id[part_order]))
        sizes = np.diff(set_starts, append=len(tokens))
        bitmaps = np.bitwise_xor.reduceat(
            1 << (tokens >> (_TOKEN_BITS - 6)), set_starts
        )

        prefix_lengths = sizes - _ceil_fraction(threshold, sizes) + 1
        set_idx = np.repeat(np.arange(len(sizes)), prefix_lengths)
        position = positions_within_runs(prefix_lengths)
        token_idx = set_starts[set_idx] + position
        doc_id, line_no = (
            values[token_lines[token_idx]]
            for values in columns(lines, "doc_id", "line_no")
        )
        estimated_counts = 2 ** (
            rarity[rarity_cells(tokens[token_idx], len(rarity))]
            / RARITY_STEPS_PER_DOUBLING
        )
        num_shards = np.ceil(estimated_counts / max_list_rows).astype(np.uint64)
        shard_hash = mix64(mix64(doc_id.view(np.uint64)) + line_no.astype(np.uint64))
        yield pa.record_batch(
            {
                "token": tokens[token_idx] << 6 | depth[token_lines[token_idx]],
                "doc_id": doc_id,
                "line_no": line_no,
                "size": sizes[set_idx].astype(np.int32),
                "remaining": (sizes[set_idx] - position).astype(np.int32),
                "bitmap": bitmaps[set_idx],
                "shard": np.where(num_shards > 1, 1 + shard_hash % num_shards, 0).view(
                    np.int64
                ),
            }
        )


def search_posting_lists(
    postings: pa.RecordBatch, threshold: Fraction, max_candidates: int
) -> pa.RecordBatch:
    """Find the top ``max_candidates`` ``earlier`` lines in each ``probing`` posting's list.

    The input must contain complete shards, in any order. A posting is marked ``unfinished`` if
    more than ``max_candidates`` lines pass the filters, or if its shard is ``partial``. Returns
    the postings that have candidates, plus all postings in any shard with an unfinished one.
    """
    postings = postings.take(np.lexsort(columns(postings, "size", "shard", "token")))
    token, shard, doc_id, line_no = columns(
        postings, "token", "shard", "doc_id", "line_no"
    )
    bitmap, probing, partial = columns(postings, "bitmap", "probing", "partial")
    size, remaining = (
        values.astype(np.int64) for values in columns(postings, "size", "remaining")
    )
    group_id = np.cumsum(mark_run_starts(token, shard))
    sort_key = group_id << 32 | size
    overlap_ratio = threshold / (1 + threshold)

    max_size = remaining * overlap_ratio.denominator // overlap_ratio.numerator - size
    scan_start = sort_key.searchsorted(group_id << 32 | _ceil_fraction(threshold, size))
    scan_length = (
        np.maximum(
            sort_key.searchsorted((group_id << 32) + max_size, "right") - scan_start, 0
        )
        * probing
    )

    num_passed = np.zeros(len(postings), np.int64)
    candidates = []
    for rows in slice_by_weight(scan_length, _PAIR_BATCH_SIZE):
        probe = np.repeat(np.arange(rows.start, rows.stop), scan_length[rows])
        other = scan_start[probe] + positions_within_runs(scan_length[rows])
        hamming = np.bitwise_count((bitmap[probe] ^ bitmap[other]).view(np.uint64))
        total_size = size[probe] + size[other]
        min_overlap = _ceil_fraction(overlap_ratio, total_size)
        pass_idx = np.flatnonzero(hamming <= total_size - 2 * min_overlap)
        probe = probe[pass_idx]
        other = other[pass_idx]
        hamming = hamming[pass_idx]
        min_overlap = min_overlap[pass_idx]

        same_doc = doc_id[other] == doc_id[probe]
        is_earlier = np.where(
            same_doc, line_no[other] < line_no[probe], doc_id[other] < doc_id[probe]
        )
        is_candidate = is_earlier & (
            np.minimum(remaining[probe], remaining[other]) >= min_overlap
        )
        pairs = np.sort(
            (probe << 36 | hamming.astype(np.int64) << 28 | other)[is_candidate]
        )
        num_passed[rows] = np.bincount(
            probe[is_candidate] - rows.start, minlength=rows.stop - rows.start
        )
        candidates.append(
            pairs[positions_within_runs(num_passed[rows]) < max_candidates]
            & (2**28 - 1)
        )

    unfinished = (num_passed > max_candidates) | partial
    candidate_lines = postings.select(["doc_id", "line_no"]).take(
        np.concatenate(candidates)
    )
    return (
        postings.drop_columns(["shard", "probing", "partial"])
        .append_column("unfinished", pa.array(unfinished))
        .append_column(
            "earlier",
            to_list_array(
                candidate_lines.to_struct_array(),
                np.minimum(num_passed, max_candidates),
            ),
        )
        .filter((num_passed > 0) | np.isin(group_id, group_id[unfinished]))
    )
