"""Synthetic low-cardinality bank data with many ties, boundary values, nulls and duplicates."""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import make_feed_file, make_feed_record, make_transfer

HOT_ACCOUNT = "PL11000000000000000000000001"
ACCOUNTS = [
    HOT_ACCOUNT,
    HOT_ACCOUNT + " ",
    HOT_ACCOUNT.lower(),
    HOT_ACCOUNT + "/SUB-ACCOUNT-WITH-A-LONG-NAME",
    "PL22 0000 0000 0000 0000 0000 0002",
    "../../KASA/ŻÓŁĆ",
    'it\'s "quoted" \\ 100%',
    "",
    " ",
    "\uffee",
    "\U0001f4b0",
    "DE33000000000000003\n",
    *[f"PL44{number:024d}" for number in range(10)],
]
AMOUNTS = [
    *[
        None,
        0,
        "-0.30",
        -7500,
        "0.01",
        "0.50",
        97,
        100,
        100,
        100,
        "2500.50",
        "4999.99",
        8000,
    ],
    *[
        "9999.99",
        10_000,
        10_000,
        12_000,
        14_999,
        "14999.01",
        48_500,
        50_000,
        50_000,
        100_000,
    ],
]
INVALID_FIELD_OVERRIDES = [
    {"txn_id": None},
    {"timestamp": "2025-02-30T00:00:00"},
    {"amount": "n/a"},
    {"flagged": None},
]
RISK_LEVELS = ["HIGH", "MEDIUM", "MEDIUM", "LOW", "high"]
# Daylight saving time starts here in the test session's time zone, so the next hour is skipped.
DST_TRANSITION = datetime(2025, 3, 30, 2, 0)


def _random_transfer(rng: Random, max_offset_hours: int = 72) -> dict:
    def random_account() -> str | None:
        return HOT_ACCOUNT if rng.random() < 0.33 else rng.choice([None, *ACCOUNTS])

    offset = timedelta(
        hours=rng.randrange(-max_offset_hours, max_offset_hours),
        microseconds=rng.choice([0, 0, 1]),
    )
    return make_transfer(
        random_account(),
        random_account(),
        rng.choice(AMOUNTS),
        txn_id=f"{rng.getrandbits(48):012x}",
        ts=None if rng.random() < 0.05 else DST_TRANSITION + offset,
        currency=rng.choice(["PLN"] * 12 + ["EUR", "pln", "", None]),
        country=rng.choice(
            ["PL"] * 6 + ["RU", "CY", "KP", "ru", " CY", "PL\n", "", None]
        ),
        channel=rng.choice(
            ["ONLINE", "WIRE", "ATM,BRANCH", "ż" * 300, " \t", "", None]
        ),
        flagged=rng.random() < 0.1,
    )


def _random_deliveries(
    rng: Random, existing_transfers: list[dict], count: int
) -> list[tuple[int, datetime, dict]]:
    """Generate new transfers and exact or conflicting duplicates, with IDs out of arrival order."""
    transfers = []
    for _ in range(count):
        new_transfer = _random_transfer(rng, 96)
        duplicate = rng.choice(existing_transfers[:40] + transfers)
        conflicting_duplicate = new_transfer | {"txn_id": duplicate["txn_id"]}
        transfers.append(
            rng.choice([new_transfer] * 6 + [duplicate, conflicting_duplicate])
        )
    arrival_times = [
        DST_TRANSITION + timedelta(hours=rng.randrange(-48, 48, 6)) for _ in transfers
    ]
    return list(zip(rng.sample(range(count), count), arrival_times, transfers))


def _random_feed_line(rng: Random, row: dict) -> str | None:
    # The malformed payloads are synthetic test data.
    valid_json = json.dumps(make_feed_record(row))
    malformed = [
        None,
        "",
        valid_json[:-9],
        "[]",
        "{}",
        json.dumps(make_feed_record(row, **rng.choice(INVALID_FIELD_OVERRIDES))),
    ]
    return valid_json if rng.random() < 0.8 else rng.choice(malformed)


def _random_feed_file(rng: Random, rows: list[dict]) -> str | None:
    # The malformed file bodies are synthetic test data.
    valid_json = make_feed_file(*rows)
    malformed = [
        None,
        "",
        "[]",
        valid_json[:-3],
        valid_json[:-1] + ", 17, null]",
        json.dumps(make_feed_record(rows[0])),
    ]
    return valid_json if rng.random() < 0.6 else rng.choice(malformed)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)

    def with_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 10)

    transfers = [_random_transfer(rng) for _ in range(700)]
    transfers += [row | {"txn_id": row["txn_id"][::-1]} for row in transfers[:30]]
    file_deliveries = _random_deliveries(rng, transfers, 120)
    signals = [
        "velocity (5 txn/day, +15)",
        "velocity | structuring",
        "high-risk country",
        "Other",
    ]
    roles = ["HUB", "CENTRAL", "CONSOLIDATOR", "DISTRIBUTOR", "STANDARD", "hub"]
    raw_account_ids = [
        None,
        "unknown",
        f"\u00a0\t{HOT_ACCOUNT}\u2003\n",
        f"\u200b{HOT_ACCOUNT}",
        *ACCOUNTS,
    ]
    return {
        "transfers": transfers,
        "pending_transfers": with_duplicates(
            [
                {"arrival_id": arrival_id, "received_at": received_at, **row}
                for arrival_id, received_at, row in _random_deliveries(
                    rng, transfers, 300
                )
            ]
        ),
        "feed_lines": with_duplicates(
            [
                (n, received_at, _random_feed_line(rng, row))
                for n, received_at, row in _random_deliveries(rng, transfers, 150)
            ]
        ),
        "feed_files": [
            (
                *file_deliveries[start][:2],
                _random_feed_file(
                    rng, [row for _, _, row in file_deliveries[start : start + 4]]
                ),
            )
            for start in range(0, len(file_deliveries), 4)
        ],
        "stored_scores": [
            (account, rng.randrange(101), level, rng.choice(signals))
            for account, level in zip(ACCOUNTS[1:17], RISK_LEVELS * 4)
        ],
        "stored_metrics": [
            {
                "account": account,
                "degree_centrality": 0.5,
                "in_degree": rng.randrange(6),
                "out_degree": rng.randrange(6),
                "pagerank": rng.choice([0.0314615, 0.25, rng.random()]),
                "betweenness": rng.choice([0, 0, 0.03125]),
                "community_id": rng.randrange(4),
                "network_role": rng.choice(roles),
                "risk_score": 0,
                "risk_level": rng.choice(["NO ALERT", "LOW"]),
            }
            for account in ACCOUNTS[:9] + ACCOUNTS[13:]
        ],
        "lookup_requests": with_duplicates(
            [
                (n, DST_TRANSITION, endpoint, rng.choice(raw_account_ids))
                for n, endpoint in enumerate(
                    ["analyze", "graph", "account", "Graph", None] * 60
                )
            ]
        ),
        "case_decisions": with_duplicates(
            [
                (
                    decision_id,
                    rng.choice([None, "closed", *ACCOUNTS]),
                    rng.choice(
                        [None, datetime(2025, 4, 21, 23, 59), datetime(2025, 4, 22)]
                    ),
                    rng.choice(["SUBMIT_SAR", "RESTRICT", "ESCALATE", "NO_SAR", None]),
                    None,
                )
                for decision_id in range(50)
            ]
        ),
    }
