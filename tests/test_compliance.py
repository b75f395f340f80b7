"""Tests for case handovers, mandatory filings, dossiers and account aliases."""

from datetime import date, datetime
from pathlib import Path

from ledgerhound import schemas
from ledgerhound.operators.aliases import find_account_aliases
from ledgerhound.plans.filings import file_large_transfers
from ledgerhound.plans.handover import hand_over_cases
from ledgerhound.sources.dataset import get_table_path
from ledgerhound.sources.outputs import Output
from tests.builders import (
    hours_after_start,
    ledger,
    make_transfer,
    write_dataset,
    write_table,
)
from tests.comparison import collect_sorted_rows
from tests.interruptions import stopped_at


def test_drafts_get_unique_filenames_and_are_replaced_on_rerun(spark, tmp_path):
    output_path = str(tmp_path / "handover")
    transfers = [make_transfer("a/b", "a b")]
    for run, accounts in enumerate([["gone"], ["a/b", "A.B", "a b", "żółć"]]):
        scores = [(account, 70, "HIGH", "") for account in accounts]
        data_dir = write_dataset(
            tmp_path / str(run), transfers=transfers, stored_scores=scores
        )
        table_paths = get_table_path(data_dir, "transfers"), get_table_path(
            data_dir, "stored_scores"
        )
        index_df = hand_over_cases(
            spark, *table_paths, output_path, datetime(2025, 4, 1)
        )

    assert collect_sorted_rows(index_df, "account", "draft_file") == [
        ("A.B", "SAR_DRAFT_A_B.txt"),
        ("a b", "SAR_DRAFT_a_b-2.txt"),
        ("a/b", "SAR_DRAFT_a_b-3.txt"),
        ("żółć", "SAR_DRAFT_____.txt"),
    ]
    current_dir = Path(
        Output(spark, output_path).current_folder().removeprefix("file:")
    )
    assert len(list(current_dir.glob("texts/*/*"))) == 4
    for case in index_df.collect():
        assert (current_dir / case.draft).name == case.draft_file
        assert f"Account: {case.account}\n" in (current_dir / case.draft).read_text(
            encoding="utf-8"
        )
        statements = [
            name for name in case.statement_files or [] if (current_dir / name).exists()
        ]
        assert len(statements) == (case.account in ("a/b", "a b"))


def test_filings_resume_after_failure_log_empty_days_and_are_immutable(spark, tmp_path):
    def make_arrival(txn_id: str, amount: int, day: int) -> dict:
        return make_transfer(
            amount=amount,
            txn_id=txn_id,
            arrival_id=amount,
            received_at=hours_after_start(24 * day),
        )

    transfers = [
        make_transfer(amount=15_000, txn_id="old"),
        make_transfer(amount="14999.99"),
    ]
    ledger_path = write_table(tmp_path / "ledger.parquet", schemas.TRANSFERS, transfers)
    arrivals = [
        make_arrival("small", 5, 1),
        make_arrival("small", 90_000, 2),
        make_arrival("new", 20_000, 2),
    ]
    pending_path = write_table(
        tmp_path / "pending.parquet", schemas.PENDING_TRANSFERS, arrivals
    )
    job_args = spark, ledger_path, pending_path, str(tmp_path / "filings")
    with stopped_at("filings", write=2):
        file_large_transfers(*job_args)
    assert file_large_transfers(*job_args, until=date(2025, 1, 2)).log.count() == 2
    file_large_transfers(*job_args)

    arrivals += [make_arrival("overlooked", 30_000, 1), make_arrival("old", 40_000, 5)]
    write_table(pending_path, schemas.PENDING_TRANSFERS, arrivals)
    for _ in range(2):
        report = file_large_transfers(*job_args)
        expected_lines = [(0, 1, "old"), (2, 1, "new"), (3, 1, "overlooked")]
        assert (
            collect_sorted_rows(report.lines, "filing_no", "line_no", "txn_id")
            == expected_lines
        )
        assert collect_sorted_rows(report.log) == [
            (0, None, 1, 15_000),
            (1, "2025-01-02", 0, 0),
            (2, "2025-01-03", 1, 20_000),
            (3, "2025-01-06", 1, 30_000),
        ]


def test_aliases_are_aggregated_before_applying_thresholds(spark):
    aliases = ["PL 1", "pl1", "P L1", "PL1​"]
    rows = [make_transfer(sender, "pl1", 12_000) for sender in aliases] + [
        make_transfer("", " ")
    ]
    assert collect_sorted_rows(find_account_aliases(ledger(spark, rows))) == [
        (account, "PL1", 3, usage_count, 0, "NO ALERT", 15, "LOW")
        for account, usage_count in [("PL 1", 1), ("P L1", 1), ("pl1", 4)]
    ]
