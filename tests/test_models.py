from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ledgerhound import schemas
from ledgerhound.models import flags, outcomes, peers
from ledgerhound.sources.dataset import load
from tests.builders import make_df, ledger, read_rows, make_transfer
from tests.comparison import connect, collect_sorted_rows

MARCH = datetime(2025, 3, 1)
LATE_APRIL = datetime(2025, 4, 22)


def area_under_roc(probabilities: dict, labels: dict) -> float:
    positive_scores = np.array(
        [probabilities[key] for key, label in labels.items() if label]
    )
    negative_scores = np.array(
        [probabilities[key] for key, label in labels.items() if not label]
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def read_holdout_labels(data_dir: str) -> dict[str, bool]:
    rows = read_rows(data_dir, "transfers")
    return {
        row["txn_id"]: row["flagged"]
        for row in rows
        if row["ts"] and row["ts"] >= MARCH
    }


def test_predicts_holdout_flags_without_label_leakage(spark, sample_dir):
    transfers_df = load(spark, sample_dir, "transfers")
    predictions = flags.predict_transfer_flags(transfers_df, MARCH.date())
    probabilities = dict(collect_sorted_rows(predictions.rows))
    auc = area_under_roc(probabilities, read_holdout_labels(sample_dir))
    assert auc >= 0.8 and predictions.quality.area_under_roc == pytest.approx(
        auc, abs=0.01
    )

    flipped_df = transfers_df.withColumn("flagged", expr("flagged <> (month(ts) >= 3)"))
    probabilities_after_flip = dict(
        collect_sorted_rows(flags.predict_transfer_flags(flipped_df, MARCH.date()).rows)
    )
    assert probabilities_after_flip == pytest.approx(probabilities, rel=1e-9)


def test_edge_case_transfers_get_valid_probabilities(spark, odd_dir):
    predictions = flags.predict_transfer_flags(
        load(spark, odd_dir, "transfers"), date(2025, 3, 29)
    )
    actual = collect_sorted_rows(predictions.rows)
    assert actual and all(0 <= probability <= 1 for _, probability in actual)


def test_single_class_training_data_predicts_base_rate(spark):
    transfers_df = ledger(
        spark,
        [make_transfer(flagged=True), make_transfer("new", ts=MARCH, txn_id="scored")],
    )
    predictions = flags.predict_transfer_flags(transfers_df, MARCH.date())
    assert collect_sorted_rows(predictions.rows) == [("scored", 1.0)]
    assert predictions.quality.area_under_roc is None

    decisions_df = make_df(
        spark, schemas.CASE_DECISIONS, [(1, "A", MARCH, "RESTRICT", None)]
    )
    outcomes_df = outcomes.predict_case_outcomes(
        transfers_df, decisions_df, LATE_APRIL.date()
    ).rows
    assert collect_sorted_rows(outcomes_df) == [
        ("A", "train", 1.0),
        ("new", "unreviewed", 1.0),
    ]


def peer_features(transfers: list[dict]) -> np.ndarray:
    transfers_by_sender = defaultdict(list)
    for row in transfers:
        transfers_by_sender[row["account_from"]].append(row)
    transfers_by_sender.pop(None, None)
    log_features = np.log1p(
        [
            [
                len(rows),
                float(sum(abs(row["amount"] or 0) for row in rows)),
                len({row["account_to"] for row in rows} - {None}),
                len({row["country"] for row in rows} - {None}),
            ]
            for _, rows in sorted(transfers_by_sender.items())
        ]
    )
    return (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)


def best_known_cost(points: np.ndarray, restarts: int = 60) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, 1)
        while len(centroids) < 8:
            min_sq_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = sq_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_identical_senders_share_peer_group(spark):
    actual = collect_sorted_rows(
        peers.assign_peer_groups(
            ledger(spark, [make_transfer(name, "Z") for name in "ABC"])
        )
    )
    assert actual == [(name, 0, 0.0) for name in "ABC"]
