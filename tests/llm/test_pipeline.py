import pytest

import corpus_pipeline
from ledgerhound.distributed.scratch import stored
from tests.comparison import collect_sorted_rows
from tests.llm.builders import CLASHING_COLUMNS, make_documents_df, prose, write_corpus
from tests.llm.test_packing import validate_and_get_sequence_lengths, vocabulary

NOTICE = "Subscribe to our made-up newsletter today"
QUESTION = prose(30, 0)
TEXTS = {
    1: f"{prose(120, 1)}\n{NOTICE}",
    2: f"{NOTICE}\n{prose(120, 2)}",
    3: "Too short.",
    4: None,
    5: f"{prose(120, 1)}\n{NOTICE}",
    6: "\n".join(
        " ".join(prose(120, 2).split()[start : start + 30])
        for start in range(0, 120, 30)
    ),
    7: f"{prose(100, 3)} {QUESTION}",
    8: f"{prose(9_000, 4)} {QUESTION}",
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_corpus(
        tmp_path, documents=list(TEXTS.items()), benchmark=[(1, QUESTION)]
    )


def test_each_stage_filters_expected_documents_and_preserves_schema(spark, data_dir):
    docs_df, ids_per_stage = make_documents_df(spark, TEXTS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stored(
            stage(spark, docs_df.union(docs_df), data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        ids_per_stage.append(
            [doc_id for doc_id, in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_per_stage == [
        [1, 2, 5, 6, 7, 8],
        [1, 2, 6, 7, 8],
        [1, 2, 7, 8],
        [1, 2, 8],
    ]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")[1] == (
        2,
        prose(120, 2),
        len(prose(120, 2)),
    )
    assert set(collect_sorted_rows(docs_df, *CLASHING_COLUMNS)) == {
        tuple(CLASHING_COLUMNS)
    }


def test_run_packs_documents_retained_by_all_stages(spark, data_dir):
    expected_texts = {1: TEXTS[1], 2: prose(120, 2), 8: TEXTS[8]}
    assert validate_and_get_sequence_lengths(
        corpus_pipeline.run(spark, data_dir).collect(),
        expected_texts,
        4096,
        vocabulary(),
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
