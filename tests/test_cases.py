from datetime import datetime

import pytest

from ledgerhound import schemas
from ledgerhound.operators import cases
from ledgerhound.plans.reports import draft_cases
from ledgerhound.sources.dataset import get_table_path
from tests.builders import make_df, ledger, make_transfer, write_dataset
from tests.comparison import collect_sorted_rows

RUN_TIME = datetime(2025, 5, 4, 20, 13)
ACCOUNT_WITH_SPACES = "PL22 0000 0000 0000 0000 0000 0002/SUB"


def test_typologies_are_numbered_consecutively_in_fixed_order(spark):
    signals_by_account = {
        "A": "velocity | structuring | velocity",
        "B": "high-risk country",
        "C": "Velocity",
    }
    candidates = [
        (account, 50, "MEDIUM", signals)
        for account, signals in signals_by_account.items()
    ]
    actual = collect_sorted_rows(
        cases.extract_case_typologies(make_df(spark, schemas.SCORES, candidates))
    )
    assert [row[:3] for row in actual] == [
        ("A", 1, "STRUCTURING"),
        ("A", 2, "VELOCITY ANOMALY"),
        ("B", 1, "HIGH-RISK JURISDICTION EXPOSURE"),
    ]
    assert all(narrative for *_, narrative in actual)


def test_draft_renders_fields_in_order(spark):
    signals = "structuring (8 txn, +40) | velocity (5 txn/day, +15)"
    rows = [
        make_transfer(
            ACCOUNT_WITH_SPACES, amount="14638.9", ts=datetime(2025, 3, 30, 2, 19, 59)
        ),
        make_transfer(
            ACCOUNT_WITH_SPACES,
            amount=1_234_567_890,
            currency="EUR",
            country="CY",
            channel="WIRE",
        ),
        make_transfer(
            ACCOUNT_WITH_SPACES,
            amount=None,
            hours=None,
            currency=None,
            country=None,
            channel=None,
        ),
    ]
    candidates_df = make_df(
        spark, schemas.SCORES, [(ACCOUNT_WITH_SPACES, 55, "MEDIUM", signals)]
    )
    (draft,) = cases.render_case_drafts(
        ledger(spark, rows), candidates_df, RUN_TIME
    ).collect()
    assert draft.reference == "SAR-DRAFT-PL220000-20250504"
    assert draft.filename == "SAR_DRAFT_PL22_0000_0000_0000_.txt"
    expected_fragments = [
        *[
            "2025-05-04 20:13",
            "DRAFT",
            draft.reference,
            ACCOUNT_WITH_SPACES[:34] + "\n",
            "55/100",
            "MEDIUM",
        ],
        *[signals, ": 3\n", "1,234,582,528.90", "2025-01-01", "2025-03-30"],
        *["EUR,PLN", "CY,PL", "ONLINE,WIRE"],
        "\n  2025-01-01T00:00  1,234,567,890.00 EUR  CY  WIRE",
        "\n  2025-03-30T02:19     14,638.90 PLN  PL  ONLINE",
        "\n  n/a           n/a n/a  n/a  n/a",
        *["1. STRUCTURING: ", "2. VELOCITY ANOMALY: ", "Regulatory", "[ ]"],
    ]
    remaining = draft.content
    for fragment in expected_fragments:
        assert fragment in remaining
        remaining = remaining.split(fragment, 1)[1]


def test_draft_uses_custom_template(spark):
    candidates_df = make_df(spark, schemas.SCORES, [("idle", 70, "HIGH", "")])
    template = "{total_txn} {total_amount}"
    drafts_df = cases.render_case_drafts(
        ledger(spark, []), candidates_df, RUN_TIME, template
    )
    assert collect_sorted_rows(drafts_df, "content") == [("0 n/a",)]


def test_writes_no_output_without_candidates(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, transfers=[make_transfer()], stored_scores=[("A", 39, "LOW", "")]
    )
    table_paths = get_table_path(data_dir, "transfers"), get_table_path(
        data_dir, "stored_scores"
    )
    report = draft_cases(spark, *table_paths, str(tmp_path / "drafts"), RUN_TIME)
    assert report.count == 0 and not (tmp_path / "drafts").exists()
