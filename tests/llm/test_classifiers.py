from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest

from ledgerhound.llm import queries, recurrent
from ledgerhound.llm.corpus import TABLE_SCHEMAS
from ledgerhound.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from ledgerhound.llm.sampling import sample_texts_by_label
from ledgerhound.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.builders import make_df, read_rows
from tests.comparison import collect_sorted_rows
from tests.llm.builders import make_documents_df, prose, write_corpus


def held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 4 == 2


def test_a_sample_keeps_its_bounds_and_ignores_partitioning(spark):
    rows = [(n, "x" * (10 if n % 2 else 100) + str(n), n % 2) for n in range(100, 200)]
    rows += [rows[0], (1, None, 0), (2, "", 0), (None, "x", 0), (3, "x", None)]
    examples = make_df(spark, "doc_id bigint, text string, label int", rows)
    sample = sample_texts_by_label(examples, max_rows=20, max_chars=600)
    assert {label: len(set(texts)) for label, texts in sample.items()} == {0: 3, 1: 10}
    assert sample_texts_by_label(examples.repartition(7), 20, 600) == sample


def test_the_networks_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    net = {
        name: random.normal(0, 0.5, values.shape)
        for name, values in recurrent.init_parameters(3, 2, random).items()
    }
    words = random.normal(size=(4, 3))
    windows = np.array([[0, 1, 2, 1], [3, 0, -1, -1], [-1] * 4])
    by_parameter, by_word = recurrent.compute_gradients(net, words, windows, 1)
    for values, slopes in [
        (words, by_word),
        *((net[name], by_parameter[name]) for name in net),
    ]:
        for place in np.ndindex(values.shape):
            losses = []
            for nudge in (1e-6, -2e-6, 1e-6):
                values[place] += nudge
                losses.append(
                    np.logaddexp(
                        0, -recurrent.predict_log_odds(net, words, windows)
                    ).mean()
                )
            assert slopes[place] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_toxicity_is_learned_for_held_out_documents(spark, large_dir):
    found = collect_sorted_rows(queries.toxicity(spark, large_dir))
    assert all(
        held == held_out(doc_id) and 0 <= score <= 1 for doc_id, held, score, _ in found
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in found)
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    pairs = [
        (labels[doc_id], guess)
        for doc_id, held, _, guess in found
        if held and doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.85


def test_one_insult_is_found_anywhere_in_a_long_text(spark):
    # "blorft" is a made-up insult.
    texts = {
        n: f"{prose(n % 40, n, 300)} {'Blorft!' * (n % 5 == 0)} {prose(9, -n, 300)}"
        for n in range(400)
    }
    labels = [(n, None, int(n % 5 == 0)) for n in texts] + [
        (None, 1, 1),
        (1, 1, None),
        (0, 0, 0),
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, texts), make_df(spark, TABLE_SCHEMAS["labels"], labels)
    )
    long = prose(20_000, 1, 300)
    probes = {
        1: f"{long} BLORFT",
        2: f"blorft {long}",
        3: "blorft",
        4: long,
        5: "",
        6: None,
    }
    scores = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, probes, untidy=False), model)
    )
    assert [score > 0.3 for _, score, _ in scores] == [True] * 3 + [False] * 3
    assert [windows for _, _, windows in scores] == [834, 834, 1, 833, 1, 1]
    assert score_toxicity(make_documents_df(spark, {1: "a"}), model).count() == 4


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_codewords_are_far_apart(languages):
    code = build_codewords(languages)
    assert min((one != other).mean() for one, other in combinations(code, 2)) >= 0.3
    assert all(len(set(bits)) == 2 for bits in code.T)


def test_decoding_corrects_a_wrong_bit_and_trusts_reliable_bits():
    code = build_codewords(4)
    model = LanguageModel(list("abcd"), code, np.zeros(0), np.ones_like(code))
    margins = 3 * code * [-1, 1, 1, 1, 1, 1, 1]
    assert model.decode(margins).argmax(axis=1).tolist() == [0, 1, 2, 3]
    disputed = np.flatnonzero(code[0] != code[1])[:2]
    halfway = 3 * code[:1]
    halfway[0, disputed] *= -1
    assert model.decode(halfway)[0, 0] == pytest.approx(model.decode(halfway)[0, 1])
    model.reliability[0, disputed] = 0.5
    assert model.decode(halfway).argmax() == 0


def test_languages_are_learned_for_held_out_documents(spark, dirty_dir):
    docs = {row["doc_id"]: row for row in read_rows(dirty_dir, "documents")}
    found = collect_sorted_rows(
        queries.languages(spark, dirty_dir), "doc_id", "held_out", "lang_pred", "score"
    )
    assert [(doc_id, held) for doc_id, held, _, _ in found] == [
        (n, held_out(n)) for n in sorted(docs)
    ]
    assert {row[2:] for row in found if docs[row[0]]["text"] is None} == {("und", 0)}
    right = [
        docs[n]["lang"] == lang
        for n, held, lang, _ in found
        if held and None not in docs[n].values()
    ]
    assert np.mean(right) > 0.98


def test_odd_texts_get_a_language_or_none(spark):
    def speech(letters: str, words: int, seed: int) -> str:
        random = Random(seed)
        return " ".join("".join(random.choices(letters, k=4)) for _ in range(words))

    alphabets = {"aa": "abcde", "bb": "жзийк", "cc": "山川日月人"}
    rows = [
        (n, speech(letters, 30, n), lang)
        for lang, letters in alphabets.items()
        for n in range(20)
    ]
    model = fit_language_model(
        make_df(
            spark, TABLE_SCHEMAS["documents"], [*rows, (1, "abc", None), (2, None, "x")]
        )
    )
    long = f"{speech('abcde', 5_000, 0)} {speech('жзийк', 30_000, 1)}"
    texts = {
        1: "ABBA DEAD BEAD",
        2: "山川日月 人山",
        3: long,
        4: "12 ²?",
        5: "",
        6: None,
        7: "ω",
    }
    found = collect_sorted_rows(
        identify_languages(make_documents_df(spark, texts, untidy=False), model)
    )
    assert [lang for _, lang, _, _ in found[:6]] == [
        "aa",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [ambiguous for *_, ambiguous in found] == [False] * 3 + [True] * 4
    assert identify_languages(make_documents_df(spark, {1: "a"}), model).count() == 4


def test_held_out_labels_teach_nothing(spark, tmp_path):
    ids = [n for n in range(40) if held_out(n)]
    docs = [(n, "some text", "en") for n in ids]
    labels = [(n, 1, n % 2) for n in ids]
    data_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert set(
        collect_sorted_rows(queries.languages(spark, data_dir), "lang_pred", "score")
    ) == {("und", 0)}
    assert collect_sorted_rows(queries.toxicity(spark, data_dir), "score") == [
        (pytest.approx(0.1),)
    ] * len(ids)


@pytest.mark.parametrize("query", [queries.languages, queries.toxicity])
def test_an_empty_table_has_no_predictions(spark, tmp_path, query):
    assert collect_sorted_rows(query(spark, write_corpus(tmp_path))) == []
