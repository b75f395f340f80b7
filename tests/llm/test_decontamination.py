import re
from random import Random

from ledgerhound.llm import queries, queries_sql
from ledgerhound.llm.corpus import TABLE_SCHEMAS
from ledgerhound.llm.decontamination import (
    TERM_PATTERN,
    build_benchmark_windows,
    detect_contamination,
    find_phrase_matches,
    build_positional_index,
)
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.builders import make_documents_df, prose, run_reference_sql


def tokenize(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_contamination(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(window_size, len(item))
        windows = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(hit_positions),
        len(matched_ids),
        sorted(matched_ids),
        20 * len(hit_positions) >= max(len(words), 1),
    )


def test_sample_data_matches_reference_sql(spark, dirty_dir):
    columns, expected = run_reference_sql(
        queries_sql.BENCHMARK_CONTAMINATION, dirty_dir
    )
    assert (
        collect_sorted_rows(queries.benchmark_contamination(spark, dirty_dir), *columns)
        == expected
    )
    assert any(contaminated for *_, contaminated in expected)


def test_edge_case_texts_and_items_match_brute_force(spark):
    question = prose(20, 1)
    items = [
        (2, question),
        (10, question),
        (10, "b b a"),
        (3, "École"),
        (4, ""),
        (5, None),
    ]
    items += [(None, "c c c c"), (6, "a " * 15), (6, "a " * 15), (7, "?!")]
    first_window = " ".join(question.split()[:13])
    texts = {
        1: question.upper().replace(" ", ",\n"),
        2: " ".join(question.split()[:12]),
        3: f"{first_window} {prose(247, 2)}",
        4: f"{prose(248, 3)} {first_window}",
        5: "ÉCOLE école",
        6: None,
        7: "",
        8: "a " * 3_000,
        -9: f"{prose(50_000, 4)} {question}",
    }
    texts |= {20 + n: " ".join(Random(n).choices("abc", k=40)) for n in range(20)}
    result_df = detect_contamination(
        make_documents_df(spark, texts),
        make_df(spark, TABLE_SCHEMAS["benchmark"], items),
    )
    expected = [
        (doc_id, *brute_force_contamination(texts[doc_id], items, 13))
        for doc_id in sorted(texts)
    ]
    assert collect_sorted_rows(result_df.drop("n_near_items")) == expected
    assert [row[-1] for row in expected if row[0] in (3, 4)] == [True, False]


def test_full_index_finds_exact_and_proximity_matches(spark):
    texts = {
        1: "so the rare bird sings",
        2: "the rare old bird sings",
        3: "the rare a b c bird sings",
    }
    texts[4] = "the bird sings " * 3
    index_df = build_positional_index(make_documents_df(spark, texts, untidy=False))
    phrases_df = build_benchmark_windows(
        make_df(spark, TABLE_SCHEMAS["benchmark"], [(0, "the rare bird sings")]), 13
    )
    matches_df = find_phrase_matches(index_df, phrases_df, slop=2)
    assert collect_sorted_rows(
        matches_df, "doc_id", "start", "length", "displacement"
    ) == [(1, 1, 4, 0), (2, 0, 4, 1)]


def test_handles_empty_inputs(spark):
    empty_benchmark_df, benchmark_df = (
        make_df(spark, TABLE_SCHEMAS["benchmark"], rows) for rows in ([], [(1, "a b")])
    )
    assert collect_sorted_rows(
        detect_contamination(make_documents_df(spark, {1: "a b"}), empty_benchmark_df)
    ) == [(1, 2, 0, 0, [], False, 0)]
    assert (
        collect_sorted_rows(
            detect_contamination(make_documents_df(spark, {}), benchmark_df)
        )
        == []
    )
