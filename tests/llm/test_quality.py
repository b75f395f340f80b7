from fractions import Fraction
from itertools import accumulate
from math import comb
from random import Random
from statistics import NormalDist

from ledgerhound.llm import queries, queries_sql
from ledgerhound.llm.corpus import TABLE_SCHEMAS
from ledgerhound.llm.quality import (
    RULES,
    CalibrationGuarantee,
    evaluate_quality_rules,
    compute_max_rejections,
)
from tests.builders import make_df, read_rows
from tests.comparison import collect_sorted_rows
from tests.llm.builders import make_documents_df, prose, run_reference_sql

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_quality_rules_match_reference_sql_and_labels(spark, dirty_dir):
    columns, expected = run_reference_sql(queries_sql.BASE_QUALITY, dirty_dir)
    result_df = queries.quality_rules(spark, dirty_dir)
    assert collect_sorted_rows(result_df, *columns) == expected
    kept_by_doc_id = dict(
        collect_sorted_rows(result_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = [
        row for row in read_rows(dirty_dir, "labels") if row["quality"] is not None
    ]
    assert all(
        kept_by_doc_id[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in kept_by_doc_id
    )


def test_only_base_rules_apply_without_labels(spark):
    repeated_words = " ".join(f"u{n}" for n in range(15))
    unique_words = " ".join(f"v{n}" for n in range(30))
    texts = {
        1: "a b c\n\na b c\n \n \n<é😀>\x0bx y",
        2: None,
        3: "",
        4: f"{repeated_words} {repeated_words} {unique_words}",
        5: f"{repeated_words} {repeated_words} {unique_words[3:]}",
        6: "go " * 100_000,
    }
    result_df = evaluate_quality_rules(
        make_documents_df(spark, texts), make_df(spark, TABLE_SCHEMAS["labels"], [])
    )
    assert collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS, "kept") == [
        (1, 8, 13, 2, 1, 6, False),
        (2, 0, 0, 0, 0, 0, False),
        (3, 0, 0, 0, 0, 0, False),
        (4, 60, 150, 0, 0, 30, True),
        (5, 59, 148, 0, 0, 30, False),
        (6, 100_000, 200_000, 0, 0, 100_000, False),
    ]


def test_max_rejections_match_exact_binomial_distribution(spark):
    risk = Fraction(1, 50)
    sizes = [0, 10, 227, 228, 1_000, 5_000]

    def exact_max_rejections(n: int) -> int:
        pmf = (comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n // 40 + 1))
        return sum(cdf <= Fraction(1, 100) for cdf in accumulate(pmf)) - 1

    holdouts_df = make_df(spark, "stratum bigint, n bigint", [(n, n) for n in sizes])
    expected = [
        (n, exact_max_rejections(n)) for n in sizes if exact_max_rejections(n) >= 0
    ]
    assert (
        collect_sorted_rows(compute_max_rejections(holdouts_df, float(risk), 0.01))
        == expected
    )
    assert expected[0] == (228, 0)


def test_per_stratum_thresholds_bound_false_rejection_rate(spark):
    rng = Random(0)
    docs = []
    labels = [(None, 1, None), (0, None, None)]
    mean_symbols = {"code": 60, "prose": 15, "rare": 15, None: 15}
    for lang, size in zip(mean_symbols, (2_000, 2_000, 20, 20)):
        for _ in range(size):
            is_good = rng.random() < 0.6
            symbols = "#" * round(rng.gauss(mean_symbols[lang] + 12 * (not is_good), 4))
            labels += [(len(docs), int(is_good), None)] * 2
            docs.append((len(docs), f"{prose(60, 0)} {symbols}", lang))
    # The rejection cost is so low that only the false rejection bound constrains the threshold.
    guarantee = CalibrationGuarantee(
        false_rejection=0.05 * len(RULES), rejection_cost=0.01
    )
    input_dfs = make_df(spark, TABLE_SCHEMAS["documents"], docs), make_df(
        spark, TABLE_SCHEMAS["labels"], labels
    )
    rejected_df = evaluate_quality_rules(*input_dfs, guarantee=guarantee).filter(
        "NOT kept"
    )
    min_rejected_symbols = dict(
        collect_sorted_rows(rejected_df.groupBy("stratum").min("n_symbols"))
    )

    assert set(min_rejected_symbols) == {"lang=code", "lang=prose"}
    for lang in ("code", "prose"):
        true_risk = 1 - NormalDist(mean_symbols[lang], 4).cdf(
            min_rejected_symbols[f"lang={lang}"] - 0.5
        )
        assert 0.005 < true_risk <= 0.05


def test_empty_documents_table_returns_no_rows(spark):
    labels_df = make_df(spark, TABLE_SCHEMAS["labels"], [(1, 1, 0)])
    assert (
        collect_sorted_rows(
            evaluate_quality_rules(make_documents_df(spark, {}), labels_df)
        )
        == []
    )
