"""Tests for account profiles, trends, flows and approximate aggregates."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerhound.operators import calibration, flows, profiles, scoring, trends
from ledgerhound.queries import activity, risk
from ledgerhound.sources.dataset import load
from tests.builders import ledger, read_rows, make_transfer
from tests.comparison import collect_sorted_rows

MAX_AMOUNT = Decimal("9999999999999999.99")


def test_profile_value_segments_and_daily_rates(spark):
    rows = [make_transfer("A", amount=25_000, hours=hour) for hour in (0, 12)]
    rows += [make_transfer("B", amount=50_000), make_transfer("B", amount=50_000)]
    rows += [
        make_transfer("C", amount="100000.01", hours=None),
        make_transfer("D", amount=None),
    ]
    rows += [
        make_transfer("E", amount=amount, hours=hour)
        for amount, hour in (("0.01", 0), (0, 384))
    ]
    profiles_df = profiles.build_account_profiles(
        profiles.aggregate_sender_activity(ledger(spark, rows))
    )
    columns = (
        "account_from",
        "value_segment",
        "avg_amount",
        "active_days",
        "avg_txn_per_day",
    )
    assert collect_sorted_rows(profiles_df, *columns) == [
        ("A", "STANDARD", 25_000, 0.5, 4),
        ("B", "MEDIUM VALUE", 50_000, 0, 2),
        ("C", "HIGH VALUE", Decimal("100000.01"), None, 1),
        ("D", "STANDARD", None, 0, 1),
        ("E", "STANDARD", Decimal("0.01"), 16, Decimal("0.13")),
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (
            [50, 25, 25, None],
            [
                (1, "50.0%", "50.0%"),
                (2, "25.0%", "75.0%"),
                (2, "25.0%", "100.0%"),
                (4, None, "100.0%"),
            ],
        ),
        ([33, -1], [(1, "103.13%", "103.13%"), (2, "-3.13%", "100.0%")]),
        ([MAX_AMOUNT, "-0.01"], [(1, "100.0%", "100.0%"), (2, "0.0%", "100.0%")]),
        ([5, -5], [(1, None, None), (2, None, None)]),
    ],
)
def test_account_ranks_and_turnover_shares(spark, many_slices, amounts, expected):
    rows = [
        make_transfer(account, amount=amount)
        for account, amount in zip("ABCD", amounts)
    ]
    ranking = profiles.rank_accounts(
        profiles.aggregate_sender_turnover(ledger(spark, rows))
    )
    assert [row[3:] for row in collect_sorted_rows(ranking)] == expected


@pytest.mark.parametrize(
    ("earlier", "last", "round_baseline", "status"),
    [
        ([100] * 6, 240, True, "NORMAL"),
        ([100] * 6, 241, True, "ANOMALY"),
        ([100] * 5 + ["100.04"], "240.02", True, "NORMAL"),
        ([100] * 5 + ["100.04"], "240.02", False, "ANOMALY"),
    ],
)
def test_daily_trend_uses_seven_row_window_regardless_of_date_gaps(
    spark, earlier, last, round_baseline, status
):
    rows = [
        make_transfer(amount=a, hours=240 * day)
        for day, a in enumerate([10**6, *earlier, last])
    ]
    volume = trends.aggregate_daily_volume(ledger(spark, rows))
    assert (
        collect_sorted_rows(
            trends.compute_daily_trend(volume, round_baseline=round_baseline)
        )[-1][-1]
        == status
    )


@pytest.mark.parametrize("tied", [1, None])
def test_top_flows_include_ties_and_largest_flows_truncate_them(spark, tied):
    amounts = [*range(10, 19), *[tied] * 30]
    rows = [make_transfer("A", f"B{i:02d}", amount) for i, amount in enumerate(amounts)]
    matrix = flows.build_flow_matrix(
        ledger(spark, [*rows, make_transfer("A", "A", 10**6)])
    )
    assert [
        row[0] for row in collect_sorted_rows(flows.get_top_flows_with_ties(matrix))
    ] == [*range(1, 10), *[10] * 30]
    assert collect_sorted_rows(
        flows.get_largest_flows(matrix), "flow_rank", "account_to"
    )[9:] == [(10, "B09")]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_active_account_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    dated_rows = [row for row in read_rows(data_dir, "transfers") if row["ts"]]
    accounts_by_day = defaultdict(set)
    for row in dated_rows:
        accounts_by_day[row["ts"].date()] |= {
            row["account_from"],
            row["account_to"],
        } - {None}

    actual = collect_sorted_rows(activity.approx_active_accounts(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == Counter(
        row["ts"].date() for row in dated_rows
    )
    for day, _, daily_estimate, trailing_estimate in actual:
        trailing_accounts = set().union(
            *[accounts_by_day[d] for d in accounts_by_day if 0 <= (day - d).days < 30]
        )
        assert daily_estimate == pytest.approx(
            len(accounts_by_day[day]), rel=0.05, abs=2
        )
        assert trailing_estimate == pytest.approx(
            len(trailing_accounts), rel=0.05, abs=2
        )


def assert_quantiles_within_tolerance(
    actual: list[tuple], transfers: list[dict]
) -> None:
    groups = defaultdict(list)
    for row in transfers:
        if row["amount"] is not None:
            groups[row["currency"], row["channel"]].append(row["amount"])
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for currency, channel, size, *quantiles in actual:
        amounts = sorted(groups[currency, channel])
        tolerance = 0.001 * size + 1
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_sorted_rows(risk.amount_quantiles(spark, data_dir))
    assert_quantiles_within_tolerance(actual, read_rows(data_dir, "transfers"))


def test_quantiles_handle_extreme_amounts(spark):
    rows = [
        make_transfer(amount=a) for a in (-MAX_AMOUNT, "1234567890123.45", MAX_AMOUNT)
    ]
    assert_quantiles_within_tolerance(
        collect_sorted_rows(calibration.compute_amount_quantiles(ledger(spark, rows))),
        rows,
    )


def test_review_sample_has_exact_stratum_sizes_and_is_deterministic_per_seed(
    spark, sample_dir
):
    transfers = load(spark, sample_dir, "transfers")
    senders = {row["account_from"] for row in read_rows(sample_dir, "transfers")} - {
        None
    }
    level_by_account = dict(
        collect_sorted_rows(scoring.compute_risk_scores(transfers), "account", "level")
    )
    stratum_sizes = Counter(
        level_by_account.get(account, "NO ALERT") for account in senders
    )

    sample = collect_sorted_rows(risk.review_sample(spark, sample_dir))
    assert Counter(row[1] for row in set(sample)) == {
        k: min(100, n) for k, n in stratum_sizes.items()
    }
    for account, level, size, weight in sample:
        assert account in senders and level == level_by_account.get(account, "NO ALERT")
        assert (size, weight) == (
            stratum_sizes[level],
            stratum_sizes[level] / min(100, stratum_sizes[level]),
        )
    assert (
        collect_sorted_rows(
            calibration.sample_senders_for_review(transfers.repartition(7))
        )
        == sample
    )
    assert (
        collect_sorted_rows(calibration.sample_senders_for_review(transfers, seed=1))
        != sample
    )


def test_quantiles_preserve_decimal_precision(spark):
    amounts = [
        Decimal("9999999999999999.00") + Decimal(cents) / 100 for cents in range(100)
    ]
    median = Decimal("1234567890123456.78")
    rows = [make_transfer(amount=amount, currency=None) for amount in amounts]
    rows += [make_transfer(amount=amount) for amount in (1, median, 2 * median)]
    assert collect_sorted_rows(
        calibration.compute_amount_quantiles(ledger(spark, rows)), "p50", "p90", "p99"
    ) == [
        (median, 2 * median, 2 * median),
        (amounts[49], amounts[89], amounts[98]),
    ]
