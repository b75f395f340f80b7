from itertools import combinations, pairwise
from random import Random

import pytest

from ledgerhound.llm import queries
from ledgerhound.llm.minhash import (
    find_duplicate_components,
    find_near_duplicate_groups,
)
from ledgerhound.llm.signatures import SimilarityConfig
from tests.brute_force import find_reachable
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.builders import (
    make_documents_df,
    apply_random_edits,
    prose,
    read_sample_texts,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_near_dedup(texts: dict, threshold_pct: int) -> list[tuple]:
    shingle_sets, edges = {
        doc_id: shingles(text) for doc_id, text in sorted(texts.items())
    }, []
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap):
                edges += [(a, b), (b, a)]
    group_ids = {doc_id: min(find_reachable(edges, doc_id)) for doc_id in shingle_sets}
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in group_ids.items()
    ]


def make_edge_case_texts() -> dict:
    base = prose(104, 1)
    chain = [prose(200, 2)]
    long_text = prose(30_000, 3)
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 3, step))
    texts = [base, " ".join(base.split()[:89]), " ".join(base.split()[-88:]), *chain]
    texts += [
        apply_random_edits(prose(150, 4), 1 + seed % 3, seed) for seed in range(80)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 100, 0),
        apply_random_edits(long_text, 1_000, 1),
        *[prose(40, 5)] * 30,
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "a b c d",
        "a b c d e",
        "É",
        "é",
    ]
    return dict(zip(Random(0).sample(range(-500, 500), len(texts)), texts))


def test_sample_data_matches_brute_force(spark, dirty_dir):
    expected = brute_force_near_dedup(read_sample_texts(dirty_dir), 85)
    assert collect_sorted_rows(queries.near_duplicates(spark, dirty_dir)) == expected


@pytest.mark.parametrize("block_docs", [256, 12], ids=["whole_cells", "split_cells"])
def test_transitive_chains_and_sparse_clusters_match_brute_force(spark, block_docs):
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, make_edge_case_texts()),
        SimilarityConfig(85),
        block_docs,
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_dedup(
        make_edge_case_texts(), 85
    )


def test_connected_components_span_long_chains(spark):
    chain = Random(1).sample(range(60), 60)
    edges_df = make_df(
        spark, "src bigint, dst bigint", [*pairwise(chain), (70, 71), (71, 70)]
    )
    assert collect_sorted_rows(find_duplicate_components(edges_df)) == [
        (doc_id, 0) for doc_id in range(1, 60)
    ] + [(71, 70)]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_documents_df(spark, {})))
        == []
    )
