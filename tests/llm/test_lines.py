from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from ledgerhound.llm import queries
from ledgerhound.llm.lines import LineDedupConfig, remove_repeated_lines
from tests.comparison import collect_sorted_rows
from tests.llm.builders import (
    make_documents_df,
    apply_random_edits,
    prose,
    read_sample_texts,
)


def brute_force_line_dedup(texts: dict, threshold_pct: int) -> list[tuple]:
    inverted_index = defaultdict(list)
    sizes = []
    results = []
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n") if text else []
        removed = []
        for line_no, line in enumerate(lines):
            words = set(line.encode().lower().split())
            overlaps = Counter(
                line_id for word in words for line_id in inverted_index[word]
            )
            if any(
                100 * n >= threshold_pct * (len(words) + sizes[line_id] - n)
                for line_id, n in overlaps.items()
            ):
                removed.append(line_no)
            for word in words:
                inverted_index[word].append(len(sizes))
            sizes.append(len(words))
        deduped_text = "\n".join(np.delete(np.array(lines, object), removed))
        results.append(
            (doc_id, text and deduped_text, len(lines), len(removed), removed)
        )
    return results


def make_edge_case_texts() -> dict:
    rng = Random(0)
    lines = [prose(rng.randint(1, 14), seed, vocabulary=18) for seed in range(900)]
    for num_words in (60, 72, 75, 85, 150, 600, 5_000):
        base = prose(num_words, num_words, vocabulary=10**6)
        lines += [
            apply_random_edits(base, round(num_words * rng.uniform(0.03, 0.13)), seed)
            for seed in range(8)
        ]
        lines += [
            " ".join(base.split()[: round(num_words * fraction)])
            for fraction in (0.8, 1, 0.63)
        ]
    lines += [
        "",
        " \t",
        "All rights reserved",
        "ALL  rights\treserved\r",
        "École",
        "école",
    ] * 30
    rng.shuffle(lines)
    texts = {
        start - 50: "\n".join(lines[start : start + 9])
        for start in range(0, len(lines), 9)
    }
    return texts | {5_000: None, 5_001: "", 2**62: "p q r s\np q r s t\np q r u v"}


def test_sample_data_matches_brute_force(spark, small_dir):
    expected = brute_force_line_dedup(read_sample_texts(small_dir), 80)
    assert collect_sorted_rows(queries.line_dedup(spark, small_dir)) == expected


@pytest.mark.parametrize(
    "matching",
    [LineDedupConfig(), LineDedupConfig(threshold=0.6, rarity_bits=6, list_rows=40)],
    ids=["whole_lists", "split_lists"],
)
def test_lines_near_similarity_threshold_match_brute_force(spark, configure, matching):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    expected = brute_force_line_dedup(
        make_edge_case_texts(), round(100 * matching.threshold)
    )
    result_df = remove_repeated_lines(
        make_documents_df(spark, make_edge_case_texts()), matching
    )
    assert collect_sorted_rows(result_df.drop("row")) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_repeated_lines(make_documents_df(spark, {}))) == []
    )
