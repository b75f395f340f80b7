"""Boundary tests for the scoring rules, with hand-calculated expected results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from ledgerhound.operators import alerts, score_audit, scoring
from ledgerhound.rules import DEFAULT_RULES
from tests.builders import ledger, make_transfer
from tests.comparison import collect_sorted_rows

# Maps (structuring-band transfer count, country exposure, peak daily count) to the expected row.
SCORING_CASES = {
    (8, None, 5): (
        55,
        "MEDIUM",
        "structuring (8 txn, +40) | velocity (5 txn/day, +15)",
    ),
    (0, "181637", 0): (36, "LOW", "high-risk country (181,637, +36)"),
    (2, None, 4): None,
    (3, None, 0): (15, "LOW", "structuring (3 txn, +15)"),
    (9, None, 0): (40, "MEDIUM", "structuring (9 txn, +40)"),
    (0, "4999.99", 0): (0, "LOW", "high-risk country (5,000, +0)"),
    (0, "199999.99", 0): (39, "LOW", "high-risk country (200,000, +39)"),
    (0, "2500.50", 0): (0, "LOW", "high-risk country (2,500, +0)"),
    (0, "2501.50", 0): (0, "LOW", "high-risk country (2,502, +0)"),
    (0, "0", 0): (0, "LOW", "high-risk country (0, +0)"),
    (0, "-9999.99", 0): (-1, "LOW", "high-risk country (-10,000, +-1)"),
    (0, None, 6): (18, "LOW", "velocity (6 txn/day, +18)"),
    (0, None, 7): (20, "LOW", "velocity (7 txn/day, +20)"),
    (8, "145000", 0): (
        69,
        "MEDIUM",
        "structuring (8 txn, +40) | high-risk country (145,000, +29)",
    ),
    (8, "150000", 0): (
        70,
        "HIGH",
        "structuring (8 txn, +40) | high-risk country (150,000, +30)",
    ),
    (9, "9999999999999999.99", 9): (
        100,
        "HIGH",
        "structuring (9 txn, +40) | high-risk country (10,000,000,000,000,000, +40)"
        " | velocity (9 txn/day, +20)",
    ),
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = []
    for case in SCORING_CASES:
        account, (band_count, exposure, peak_daily_count) = str(case), case
        rows += [
            make_transfer(account, amount=12_000, hours=None) for _ in range(band_count)
        ]
        rows += [make_transfer(account, amount=exposure, hours=48, country="RU")]
        rows += [
            make_transfer(account, account, hours=hour)
            for hour in range(peak_daily_count)
        ]
    return {
        row[0]: row[1:]
        for row in collect_sorted_rows(scoring.compute_risk_scores(ledger(spark, rows)))
    }


@pytest.mark.parametrize("case", SCORING_CASES, ids=str)
def test_score_level_and_audit_trail(scored, case):
    assert scored.get(str(case)) == SCORING_CASES[case]


def test_receive_only_account_is_not_scored(scored):
    assert "B" not in scored


def test_structuring_band_is_inclusive_and_currency_specific(spark):
    rows = [
        make_transfer(amount=amount)
        for amount in ("9999.99", 10_000, 14_999, "14999.01")
    ]
    rows += [
        make_transfer(amount=12_000, currency=code)
        for code in ("EUR", "pln", "PLN ", None)
    ]
    transfers = ledger(spark, rows)
    assert alerts.detect_structuring(transfers).isEmpty()
    alerts_df = alerts.detect_structuring(
        transfers, replace(DEFAULT_RULES, min_band_count=2)
    )
    assert collect_sorted_rows(alerts_df, "txn_count", "total_amount") == [
        (2, Decimal(24_999))
    ]


def test_burst_across_midnight_is_split_by_calendar_day(spark):
    transfers = ledger(
        spark,
        [make_transfer(hours=hour) for hour in (23.7, 23.8, 23.9, 24, 24.1, 24.2)],
    )
    assert alerts.get_top_velocity_alerts(transfers).isEmpty()


def test_velocity_ties_are_broken_by_account_then_day(spark):
    account_hours = [("B", 0), ("A", 48), ("A", 24), ("C", 0), ("C", 0)]
    rows = [
        make_transfer(account, hours=hour)
        for account, hour in account_hours
        for _ in range(5)
    ]
    top_alerts = alerts.get_top_velocity_alerts(ledger(spark, rows), limit=2).collect()
    assert [(row.account_from, row.first_ts.day) for row in top_alerts] == [
        ("C", 1),
        ("A", 2),
    ]


def test_scoring_rules_are_configurable(spark):
    rules = replace(
        DEFAULT_RULES, listed_countries=("PL",), exposure_per_point=1, country_cap=500
    )
    scores = scoring.compute_risk_scores(
        ledger(spark, [make_transfer(amount=300)]), rules
    )
    assert collect_sorted_rows(scores) == [
        ("A", 100, "HIGH", "high-risk country (300, +300)")
    ]


def test_score_history_records_only_score_changes(spark):
    amounts = [100, 100, 200_000, -100_000]
    rows = [
        make_transfer(amount=a, hours=24 * day, country="CY")
        for day, a in enumerate(amounts)
    ]
    assert collect_sorted_rows(
        score_audit.build_score_history(ledger(spark, rows))
    ) == [
        ("A", date(2025, 1, 1), 0, "LOW", None),
        ("A", date(2025, 1, 3), 40, "MEDIUM", 0),
        ("A", date(2025, 1, 4), 20, "LOW", 40),
    ]


def test_audit_trail_keeps_raw_points_when_score_is_clamped_to_int_min(spark):
    refund = make_transfer(amount=-5 * 10**15, country="RU")
    audit_trail = "high-risk country (-5,000,000,000,000,000, +-1000000000000)"
    assert collect_sorted_rows(
        scoring.compute_risk_scores(ledger(spark, [refund]))
    ) == [("A", -(2**31), "LOW", audit_trail)]
