import os
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerhound.llm import queries
from ledgerhound.llm.differencing import balanced_partition, pack_into_windows
from ledgerhound.llm.packing import Encoder, pack_documents
from tests.comparison import collect_sorted_rows
from tests.llm.builders import make_documents_df, prose, read_sample_texts


def vocabulary(filename: str = queries.VOCABULARY_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def validate_and_get_sequence_lengths(
    chunks: list, texts: dict, capacity: int, tokenizer_path: str
) -> list[int]:
    """Check that chunks cover documents and sequences with no gaps or overlaps; return sequence lengths."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    ids_by_doc = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for n, text in texts.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        doc_offsets[chunk.doc_id] += chunk.length
        expected_bytes = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : doc_offsets[chunk.doc_id]], "<u4"
        ).tobytes()
        assert (
            chunk.token_ids == expected_bytes
            if "token_ids" in chunk
            else chunk.ids_crc32 == crc32(expected_bytes)
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_differencing_matches_textbook_partitions():
    assert sorted(weight for weight, _ in balanced_partition([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(weight for weight, _ in balanced_partition([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]
    assert len(pack_into_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_into_windows([8, 7, 6, 5, 4], 15)) == 3


@given(st.lists(st.integers(1, 50), max_size=60))
def test_packs_each_item_once_within_window_capacity(weights):
    windows = pack_into_windows(weights, 50)
    assert sorted(item for items in windows for item in items) == list(
        range(len(weights))
    )
    assert all(0 < sum(weights[item] for item in items) <= 50 for items in windows)


def test_packs_sample_data_with_little_padding(spark, dirty_dir):
    chunks = queries.packed_pieces(spark, dirty_dir).collect()
    lengths = validate_and_get_sequence_lengths(
        chunks, read_sample_texts(dirty_dir), 4096, vocabulary()
    )
    assert np.mean(lengths) > 0.98 * 4096


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_round_trip_through_packing(spark, name, by_word):
    edge_cases = [
        "It's 42 ΟΔΟΣ İ é ́x",
        "a<|endoftext|>b <|endoftext|>",
        "\0 a\x1cb c\x85d 😀",
    ]
    edge_cases += [
        None,
        "",
        " \n\x0b",
        "a " * 63,
        "a " * 64,
        prose(20_000, 0),
        "z" * 3_000,
    ]
    texts = dict(enumerate([*edge_cases, *(prose(n % 9, n % 30) for n in range(100))]))
    docs_df = make_documents_df(spark, texts)
    encoder = Encoder(vocabulary(name), by_word)
    chunks, repartitioned_chunks = (
        pack_documents(df, encoder, 2, capacity=64, group_bytes=30_000).collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert validate_and_get_sequence_lengths(
        chunks, texts, 64, vocabulary(name)
    ) and sorted(chunks) == sorted(repartitioned_chunks)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            queries.build_training_sequences(make_documents_df(spark, {}))
        )
        == []
    )
