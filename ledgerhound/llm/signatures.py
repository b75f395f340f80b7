"""Shingle sets, MinHash signatures and executor-side merging of their posting lists."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhound.llm.arrays import ngram_hashes, mix64, sorted_unique, split_words

_SHINGLE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection."""

    percent: int = 80
    """Minimum Jaccard similarity of two documents' shingle sets to link them, as a percentage."""
    shingle_words: int = 5
    coordinates: int = 64
    miss_chance: float = 1e-8
    """False negative probability for a pair exactly at the threshold. It drops sharply above it."""

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for two sets to be compared."""
        n = self.coordinates
        match_prob = self.percent / 100
        pmf = (
            comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k) for k in range(n)
        )
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield each text's sorted 64-bit shingle hashes. A short text forms a single shingle."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = ngram_hashes(hashes, shingle_size)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_size:
                yield sorted_unique(shingles[start : end - shingle_size + 1])
            else:
                yield ngram_hashes(hashes[start:end], max(end - start, 1))

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, using one permutation per coordinate."""
        multipliers = (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64))[:, None] | 1
        )
        signatures = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return signatures.view(np.int64)


def _build_bitsets(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in more than one set."""
    all_shingles = np.sort(np.concatenate(shingle_sets))
    shared_shingles = sorted_unique(
        all_shingles[1:][all_shingles[1:] == all_shingles[:-1]]
    )
    bitsets = np.zeros((len(shingle_sets), len(shared_shingles) // 64 + 1), np.uint64)
    for bitset, shingles in zip(bitsets, shingle_sets):
        positions = shared_shingles.searchsorted(shingles)
        bits = np.zeros(64 * len(bitset), bool)
        bits[positions[shared_shingles.searchsorted(shingles, "right") > positions]] = (
            True
        )
        bitset[:] = np.packbits(bits).view(np.uint64)
    return bitsets


def link_similar_documents(
    members: pa.Table, config: SimilarityConfig, min_collisions: int
) -> pa.Table:
    """Link the components of a block's ``probing`` documents to those of similar documents.

    Candidates are generated by merging the short posting lists of a document's ``prefix``
    coordinates. Long lists are not scanned; they are only probed to complete each candidate's
    collision count (Li, Lu and Lu, 2008). Candidates already in the same component are skipped.
    Returns a forest of ``src, dst`` edges over the ``component`` labels, not all similar pairs.
    """
    members = members.sort_by([("probing", "ascending"), ("doc_id", "ascending")])
    shingle_sets = list(config.shingle_sets(members["text"]))
    signatures = config.signatures(shingle_sets)
    bitsets = _build_bitsets(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    initial_labels = members["component"].to_numpy()
    labels = initial_labels.copy()
    inverted_index = defaultdict(list)

    for doc_idx, member in enumerate(members.select(["prefix", "probing"]).to_pylist()):
        posting_lists = [
            inverted_index[coord, signatures[doc_idx, coord]]
            for coord in member["prefix"]
        ]
        if member["probing"] and (candidate_set := set().union(*posting_lists)):
            candidates = np.fromiter(candidate_set, np.int64)
            candidates = candidates[labels[candidates] != labels[doc_idx]]
            candidates = candidates[
                (signatures[candidates] == signatures[doc_idx]).sum(axis=1)
                >= min_collisions
            ]
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[doc_idx]).sum(
                axis=1, dtype=np.int64
            )
            is_similar = 100 * overlap >= config.percent * (
                sizes[candidates] + sizes[doc_idx] - overlap
            )
            if is_similar.any():
                labels_to_merge = labels[[doc_idx, *candidates[is_similar]]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        for posting_list in posting_lists:
            posting_list.append(doc_idx)
    edges = sorted(
        set(
            zip(
                initial_labels[labels != initial_labels].tolist(),
                labels[labels != initial_labels].tolist(),
            )
        )
    )
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"src": src, "dst": dst})
