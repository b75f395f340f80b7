"""Remove long duplicate passages from the corpus using a sparse suffix array.

Only suffixes at minimiser positions are indexed (Grabowski and Raniszewski, 2015), about one
in eighteen. Copies of a passage have their minimisers at the same offsets, so no duplicate is
missed. Suffixes are bucketed and sorted by their leading words, and each carries only the
context needed to extend its matches to the left and right.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.scratch import scratch_scope
from ledgerhound.llm import suffixes
from ledgerhound.llm.arrays import split_words, iter_text_blocks, rebatch_by_group
from ledgerhound.llm.corpus import deduplicate_by_id, settled, select_id_and_text

RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed_words bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

Batches = Iterator[pa.RecordBatch]


def _find_shared_anchors(
    docs: DataFrame, min_words: int, gram_words: int, bucket_rows: int
) -> DataFrame:
    """Collect each document's minimisers whose n-gram occurs more than once into ``anchors``.

    Unique n-grams are dropped because they cannot match another suffix. An n-gram with more
    than ``bucket_rows`` anchors is salted across several buckets, with ``salt`` starting at 1.
    """

    def find_anchors(batches: Batches) -> Batches:
        return (
            suffixes.find_minimisers(block, min_words, gram_words)
            for block in iter_text_blocks(batches)
        )

    anchors = settled(docs.mapInArrow(find_anchors, suffixes.ANCHOR_SCHEMA))
    shared_keys = anchors.groupBy("key").count().filter("count > 1")
    num_buckets = ceil(col("count") / bucket_rows)
    salt = when(
        num_buckets > 1, 1 + pmod(xxhash64("doc_id", "anchor"), num_buckets)
    ).otherwise(0)
    anchor_struct = struct("key", salt.alias("salt"), "first", "anchor", "end")
    anchors_by_doc = skew_join(anchors, shared_keys, "key").groupBy("doc_id")
    return settled(anchors_by_doc.agg(collect_list(anchor_struct).alias("anchors")))


def _find_repeated_ranges(
    docs: DataFrame, anchors: DataFrame, min_words: int
) -> DataFrame:
    """Return each document's word ``ranges`` that duplicate earlier text. Ranges may overlap."""

    def extract_suffix_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            yield from suffixes.extract_suffixes(block)

    def match_suffixes(batches: Batches) -> Batches:
        for buckets in rebatch_by_group(batches, ["key", "salt"]):
            yield suffixes.find_repeated_windows(buckets, min_words)

    windows = settled(
        docs.join(anchors.hint("shuffle_hash"), "doc_id")
        .mapInArrow(extract_suffix_batches, suffixes.SUFFIX_SCHEMA)
        .repartition("key", "salt")
        .sortWithinPartitions("key", "salt", "after")
        .mapInArrow(match_suffixes, suffixes.WINDOW_SCHEMA)
    )
    position = struct("doc_id", "start")
    join_keys = ["key", "fingerprint"]
    fingerprinted = windows.filter("fingerprint IS NOT NULL")
    first_occurrences = fingerprinted.groupBy(*join_keys).agg(
        F.min(position).alias("earliest")
    )
    later_occurrences = skew_join(fingerprinted, first_occurrences, join_keys).filter(
        position > col("earliest")
    )
    duplicates = windows.filter("fingerprint IS NULL").unionByName(
        later_occurrences.drop("earliest")
    )
    ranges = sort_array(collect_list(array("start", "end")))
    return settled(duplicates.groupBy("doc_id").agg(ranges.alias("ranges")))


def _merge_ranges(ranges: list[list[int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in ranges:
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"])
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    spans = [_merge_ranges(ranges or []) for ranges in docs["ranges"].to_pylist()]
    doc_offset = 0
    for row, text in enumerate(texts):
        if spans[row]:
            word_offsets = (
                words.begins[words.bounds[row] : words.bounds[row + 1]] - doc_offset
            )
            boundaries = [
                0,
                *np.append(word_offsets, len(text))[np.ravel(spans[row])],
                len(text),
            ]
            texts[row] = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        doc_offset += len(text or b"") + 1
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "text": pa.array(texts, pa.string()),
            "n_words": words.counts,
            "n_removed_words": [
                sum(end - start for start, end in doc_spans) for doc_spans in spans
            ],
            "removed_spans": pa.array(spans, _SPANS_TYPE),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, gram_words: int = 16, bucket_rows: int = 500
) -> DataFrame:
    """Remove passages of at least ``min_words`` words from ``text`` if they occurred earlier.

    Earlier means in a document with a smaller id, or at an earlier position in the same
    document, so the first occurrence is kept. Words are split on ASCII whitespace and compared
    by 64-bit hash, without normalisation. ``removed_spans`` holds zero-based word offsets with
    an exclusive ``end``; each span is removed along with its trailing whitespace.
    ``gram_words`` and ``bucket_rows`` only affect performance.

    Null text stays null and has a word count of zero. Null and duplicate ids are handled as in
    :func:`~ledgerhound.llm.corpus.deduplicate_by_id`, other columns are ignored, and empty
    input produces an empty result.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    with scratch_scope() as persist_result:
        anchors = _find_shared_anchors(
            docs, min_words, min(gram_words, min_words), bucket_rows
        )
        ranges = persist_result(_find_repeated_ranges(docs, anchors, min_words))
    docs_with_ranges = docs.join(ranges.hint("shuffle_hash"), "doc_id", "left")
    return docs_with_ranges.mapInArrow(
        lambda batches: map(_remove_spans, iter_text_blocks(batches)), RESULT_SCHEMA
    )
