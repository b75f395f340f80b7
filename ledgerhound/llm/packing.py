"""Packing of tokenised documents into fixed-capacity training sequences.

Documents are hash-partitioned by id into groups of a few megabytes, which also mixes the
sources. Each group is tokenised in one task, and its pieces are bin-packed into sequences by
multiway differencing. The text is therefore shuffled once, and token ids are never shuffled.
"""

from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from tokenizers import Tokenizer

from ledgerhound.llm.arrays import slice_by_weight, positions_within_runs
from ledgerhound.llm.corpus import (
    deduplicate_by_id,
    broadcast_model,
    select_id_and_text,
)
from ledgerhound.llm.differencing import pack_into_windows

PIECE_SCHEMA = (
    "sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint, "
    "doc_tokens bigint, token_ids binary"
)

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_BYTES_PER_CALL = 2**16
_BYTES_PER_ROW = 100
_WORD_CACHE_SIZE = 1_500_000


class Encoder:
    """Encodes texts as token ids using a tokenizer file from the ``tokenizers`` library.

    A tokenizer that discards whitespace encodes each word independently. For such tokenizers,
    ``by_word`` lets each worker encode a distinct word once and store it in a bounded cache.
    """

    def __init__(self, path: str | Path, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for rows in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _recall(self, unique_words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        if len(ids) <= _WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset. Null texts have no tokens."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self._by_word:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )


def _pack_group(
    docs: pa.Table, encoder: Encoder, capacity: int, eos_id: int
) -> pa.Table:
    docs = docs.sort_by("doc_id")
    ids, end_offsets = encoder.encode(docs["text"].combine_chunks())
    ids = np.insert(ids, end_offsets, eos_id).astype("<u4", copy=False)
    doc_tokens = np.diff(end_offsets, prepend=0) + 1

    piece_counts = (doc_tokens + capacity - 1) // capacity
    doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
    start = capacity * positions_within_runs(piece_counts)
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)

    partial_pieces = np.flatnonzero(length < capacity)
    sequences = [[piece] for piece in np.flatnonzero(length == capacity)]
    sequences += [
        partial_pieces[items]
        for items in pack_into_windows(length[partial_pieces].tolist(), capacity)
    ]
    sequence_ids, offset = np.zeros((2, len(doc_idx)), np.int64)
    for sequence_id, pieces in enumerate(sequences, docs["group"][0].as_py() << 32):
        sequence_ids[pieces], offset[pieces] = (
            sequence_id,
            np.cumsum(length[pieces]) - length[pieces],
        )

    byte_offsets = (ids.itemsize * np.r_[0, np.cumsum(length)]).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    pieces = {
        "sequence_id": sequence_ids,
        "offset": offset,
        "doc_id": docs["doc_id"].take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
        "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
    }
    return pa.table(pieces).take(np.lexsort((offset, sequence_ids)))


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    capacity: int = 4096,
    group_bytes: int = 2**22,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, placing each token exactly once.

    Each document is encoded as its token ids followed by ``eos_id``, and is split only if it
    exceeds ``capacity``. Each output row is one piece: ``length`` of the document's
    ``doc_tokens`` tokens beginning at ``start``, stored as little-endian 32-bit ``token_ids``
    and placed at ``offset`` in ``sequence_id``. Sequence ids are unique but not consecutive,
    and do not depend on partitioning.

    A null or empty text is encoded as just ``eos_id``. Null and duplicate ids are handled as in
    :func:`~ledgerhound.llm.corpus.deduplicate_by_id`, other columns are ignored, and empty input
    gives an empty result. Among pieces of equal length, the smaller document id is placed first.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
    num_groups = ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / group_bytes)
    encoder_broadcast = broadcast_model(docs.sparkSession, encoder)

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, encoder_broadcast.value, capacity, eos_id)

    docs_with_group = docs.withColumn(
        "group", pmod(xxhash64("doc_id"), lit(num_groups))
    )
    return docs_with_group.groupBy("group").applyInArrow(pack, PIECE_SCHEMA)
