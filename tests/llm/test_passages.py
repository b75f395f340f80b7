import re
from itertools import groupby
from random import Random

import pytest

from ledgerhound.llm import queries
from ledgerhound.llm.passages import remove_repeated_passages
from tests.comparison import collect_sorted_rows
from tests.llm.builders import make_documents_df, prose, read_sample_texts


def brute_force_passage_dedup(texts: dict, window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            if (window := b" ".join(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        leading_space, *tokens = re.findall(r"^\s*|\S+\s*", text or "", re.ASCII)
        deduped_text = leading_space + "".join(
            token for index, token in enumerate(tokens) if index not in removed
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        results.append((doc_id, text and deduped_text, len(words), len(removed), spans))
    return results


def test_sample_data_matches_brute_force(spark, dirty_dir):
    expected = brute_force_passage_dedup(read_sample_texts(dirty_dir), 50)
    assert collect_sorted_rows(queries.passage_dedup(spark, dirty_dir)) == expected


def test_removes_duplicates_of_at_least_fifty_words_and_keeps_first_occurrence(spark):
    passage = prose(50, 1)
    long_text = prose(60_000, 2)
    texts = {
        1: f"żółć {passage} end",
        2: f" Intro.\n{passage.replace(' ', chr(9))}\nOutro.",
        3: passage.partition(" ")[2],
        4: None,
        5: "",
        6: f"{long_text} {passage}",
        7: long_text,
        8: "again " * 5_000,
    }
    actual = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert actual == brute_force_passage_dedup(texts, 50)
    assert [row[3] for row in actual] == [0, 50, 0, 0, 0, 50, 60_000, 4_999]
    assert actual[1][1] == " Intro.\nOutro."


@pytest.mark.parametrize(
    "bucket_rows", [10_000, 7], ids=["whole_buckets", "salted_buckets"]
)
def test_finds_matches_between_non_adjacent_suffixes(spark, configure, bucket_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = {
        seed: " ".join(Random(seed).choices("ab", k=seed % 70))
        for seed in range(1, 120)
    }
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), 13, 3, bucket_rows
    )
    assert collect_sorted_rows(result_df) == brute_force_passage_dedup(texts, 13)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_repeated_passages(make_documents_df(spark, {})))
        == []
    )
