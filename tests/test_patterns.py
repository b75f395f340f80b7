from datetime import timedelta
from itertools import pairwise

import pytest

from ledgerhound import schemas
from ledgerhound.graph.reach import trace_funds
from ledgerhound.graph.rings import detect_laundering_rings
from ledgerhound.operators import cycles, patterns
from ledgerhound.queries import patterns as pattern_queries
from ledgerhound.queries.activity import account_ranking
from ledgerhound.queries.ledger import feed_file_audit
from ledgerhound.queries.network import percentile_roles
from tests.builders import hours_after_start, make_df, ledger, make_transfer
from tests.comparison import collect_sorted_rows

ONE_MICROSECOND = timedelta(microseconds=1)


def test_sliding_window_spans_midnight_and_excludes_lower_bound(spark):
    rows = [make_transfer("A", hours=hour) for hour in (22, 23, 23.5, 25, 25)]
    rows += [make_transfer("B", hours=hour) for hour in (0, 1, 2, 3, 24)]
    rows += [
        make_transfer("C", amount=None, hours=hour)
        for hour in (1, 1, 1, 1, 1, 99, 99, 99, 99, 99)
    ]
    assert collect_sorted_rows(
        patterns.detect_rolling_velocity_breaches(ledger(spark, rows))
    ) == [
        ("A", 5, hours_after_start(25), 500, True),
        ("C", 5, hours_after_start(1), None, False),
    ]


def test_pass_through_matches_only_latest_strictly_earlier_receipt(spark):
    rows = [
        make_transfer("X", "A", 500, 0, txn_id="older"),
        make_transfer("X", "A", 700, 1, txn_id="in 1"),
        make_transfer("X", "A", 100, 1, txn_id="in 2"),
        make_transfer("X", "A", 97, 2, txn_id="other currency", currency="EUR"),
        make_transfer("A", "Y", 500, 1, txn_id="at the same time"),
        make_transfer("A", "Y", 500, 3, txn_id="matches a superseded receipt"),
        make_transfer("A", "Y", 97, 25, txn_id="on both limits"),
        make_transfer("A", "Y", "96.99", 3, txn_id="too little"),
        make_transfer("A", "Y", "100.01", 3, txn_id="too much"),
        make_transfer(
            "A", "Y", 100, txn_id="too late", ts=hours_after_start(25) + ONE_MICROSECOND
        ),
    ]
    result_df = patterns.detect_pass_through_transfers(ledger(spark, rows))
    expected = [("at the same time", "older"), ("on both limits", "in 2")]
    assert collect_sorted_rows(result_df, "out_txn_id", "in_txn_id") == expected


def test_trace_funds_follows_longer_path_with_earlier_arrival(spark):
    hops = [("S", "C", 9), ("S", "A", 1), ("A", "B", 2), ("B", "C", 3), ("C", "D", 4)]
    hops += [("C", "simultaneous", 3), ("D", "S", 5)]
    rows = [make_transfer(src, dst, hours=hour) for src, dst, hour in hops]
    scores = make_df(spark, schemas.SCORES, [("S", 70, "HIGH", "")])
    traced = trace_funds(
        ledger(spark, [*rows, make_transfer("S", "refunded", -5)]), scores
    )
    assert collect_sorted_rows(traced, "account", "reached_ts", "via_account") == [
        ("A", hours_after_start(1), "S"),
        ("B", hours_after_start(2), "A"),
        ("C", hours_after_start(3), "B"),
        ("D", hours_after_start(4), "C"),
    ]


def make_transfer_chain(
    accounts: list[str], hours_apart: int = 5, kept: float = 0.98
) -> list[dict]:
    return [
        make_transfer(src, dst, round(40_000 * kept**step), hours_apart * step)
        for step, (src, dst) in enumerate(pairwise(accounts))
    ]


def test_rings_are_traced_through_splits_and_not_merged_at_shared_exits(spark):
    split_and_rejoin = [
        make_transfer("source", "r1", 100_000, 0),
        make_transfer("r1", "r2 left", 60_000, 5),
        make_transfer("r1", "r2 right", 39_000, 6),
        make_transfer("r2 left", "r3", 59_000, 20),
        make_transfer("r2 right", "r3", 38_000, 30),
        make_transfer("r3", "exchange", 95_000, 40),
    ]
    unrelated = [
        make_transfer("employer", "r3", 9_000, 500),
        make_transfer("r3", "shop", 40, 35),
    ]
    too_short = make_transfer_chain(["a", "b", "c", "d"])
    too_slow = make_transfer_chain(["e", "f", "g", "h", "i"], hours_apart=100)
    low_pass_through = make_transfer_chain(["j", "k", "l", "m", "n"], kept=0.6)
    rows = split_and_rejoin + unrelated + too_short + too_slow + low_pass_through
    rows += make_transfer_chain(["other", "x1", "x2", "x3", "x4", "exchange"])
    scores = make_df(
        spark, schemas.SCORES, [("source", 80, "HIGH", ""), ("r1", 5, "LOW", "")]
    )

    rings = detect_laundering_rings(ledger(spark, rows), scores)
    summary_columns = "ring_id", "ring_layers", "ring_inflow", "ring_risky_members"
    assert set(collect_sorted_rows(rings, *summary_columns)) == {
        ("r1", 3, 100_000, 1),
        ("x1", 4, 40_000, 0),
    }
    first_ring = rings.filter("ring_id = 'r1'")
    assert collect_sorted_rows(
        first_ring, "layer", "account", "role", "received", "sent"
    ) == [
        (0, "source", "SOURCE", 0, 100_000),
        (1, "r1", "RELAY", 100_000, 99_000),
        (2, "r2 left", "RELAY", 60_000, 59_000),
        (2, "r2 right", "RELAY", 39_000, 38_000),
        (3, "r3", "RELAY", 97_000, 95_000),
        (4, "exchange", "EXIT", 95_000, 0),
    ]


def test_ring_can_exit_at_its_first_relay(spark):
    cyclic_transfers = ledger(
        spark, make_transfer_chain(["source", "a", "b", "c", "a"])
    )
    rings = detect_laundering_rings(
        cyclic_transfers, make_df(spark, schemas.SCORES, [])
    )
    assert collect_sorted_rows(rings, "layer", "account", "role") == [
        (0, "source", "SOURCE"),
        (1, "a", "RELAY"),
        (2, "b", "RELAY"),
        (3, "c", "RELAY"),
        (4, "a", "EXIT"),
    ]


def test_ring_is_traced_through_fan_out_into_small_transfers(spark):
    rows = [
        make_transfer("source", "a", 38_000, 0),
        make_transfer("z", "exit", 37_000, 30),
    ]
    for mule in range(20):
        route = pairwise(["a", f"m{mule}", f"n{mule}", "z"])
        rows += [
            make_transfer(*pair, 1_900, 5 * step) for step, pair in enumerate(route, 1)
        ]
    low_value_chain = [
        make_transfer(*pair, 50, step) for step, pair in enumerate(pairwise("pqrst"))
    ]
    rings = detect_laundering_rings(
        ledger(spark, rows + low_value_chain), make_df(spark, schemas.SCORES, [])
    )
    assert (
        collect_sorted_rows(rings, "ring_id", "ring_layers", "ring_inflow")
        == [("a", 4, 38_000)] * 44
    )


def test_reused_relay_account_does_not_shorten_or_merge_rings(spark):
    def make_shifted_chain(weeks: int, accounts: str) -> list[dict]:
        return [
            row | {"ts": row["ts"] + timedelta(weeks=weeks)}
            for row in make_transfer_chain(list(accounts))
        ]

    rows = (
        make_shifted_chain(0, "sabcx")
        + make_shifted_chain(6, "pcq")
        + make_shifted_chain(9, "saefgx")
    )
    rings = detect_laundering_rings(
        ledger(spark, rows), make_df(spark, schemas.SCORES, [])
    )
    assert set(collect_sorted_rows(rings, "ring_id", "ring_layers")) == {
        ("a", 3),
        ("a #2", 4),
    }


def test_sample_data_ring_relays_forward_most_of_their_inflow(spark, sample_dir):
    relays = pattern_queries.laundering_ring_discovery(spark, sample_dir).filter(
        "role = 'RELAY'"
    )
    flows = collect_sorted_rows(relays, "sent", "received")
    assert flows and all(0.9 <= sent / received <= 1 for sent, received in flows)


def test_high_volume_pair_with_late_returns_has_no_round_trip_candidates(spark):
    rows = [
        make_transfer(*pair, 60_000, hours)
        for pair, hours in [("AB", 0), ("BA", 30)] * 30_000
    ]
    assert cycles._get_candidate_legs(
        ledger(spark, rows), cycles.DEFAULT_ROUND_TRIP_RULES
    ).isEmpty()
    return_within_window = make_transfer("B", "A", 59_000, 24)
    assert (
        cycles.find_round_trips(ledger(spark, [*rows, return_within_window])).count()
        == 30_000
    )


def test_empty_ledger_has_no_rings(spark, empty_dir):
    assert pattern_queries.laundering_ring_discovery(spark, empty_dir).collect() == []
