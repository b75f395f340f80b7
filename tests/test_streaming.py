from datetime import timedelta

import pytest

from ledgerhound import schemas
from ledgerhound.plans.monitoring import open_store
from ledgerhound.queries import ledger_sql, risk_sql, streams_sql
from ledgerhound.sources.bundles import load_graph
from ledgerhound.sources.dataset import TABLES, get_table_path
from ledgerhound.sources.tables import Table
from ledgerhound.streaming import tables
from ledgerhound.streaming.alerts import BurstStream, StructuringStream, VelocityStream
from ledgerhound.streaming.reports import EdgeStream
from ledgerhound.streaming.runner import create_stream_job
from tests.builders import (
    hours_after_start,
    make_df,
    read_rows,
    make_transfer,
    write_table,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.interruptions import stopped_at

# Per job: the input feed, the table after whose write a failure is injected, and the expected-result SQL.
JOBS = {
    "ledger": ("feed_lines", "quarantine", streams_sql.LEDGER_WITH_LINES),
    "screening": ("pending_transfers", "hits", streams_sql.SCREENING_HITS),
    "structuring": ("transfers", "senders", streams_sql.RAISED_STRUCTURING_ALERTS),
    "jurisdiction": ("pending_transfers", "exposure", streams_sql.FEED_EXPOSURE),
    "velocity": ("transfers", "alerts", risk_sql.DAILY_VELOCITY_BREACHES),
    "bursts": ("pending_transfers", "runs", streams_sql.ACTIVITY_BURSTS),
    "scores": ("transfers", "scores", risk_sql.RISK_SCORES),
    "trend": ("transfers", "report", streams_sql.DAILY_REPORT),
    "edges": ("pending_transfers", "edges", streams_sql.EDGES_WITH_FEED),
}


def deliver_and_process(job, input_dir, rows) -> None:
    write_table(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.input_schema, rows
    )
    job.catch_up(str(input_dir))


@pytest.mark.parametrize("name", JOBS)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, odd_dir, tmp_path, name
):
    feed, interrupted_table, expected_sql = JOBS[name]
    rows = read_rows(odd_dir, feed)
    redelivered_count = 20 if "received_at" in TABLES[feed] else 0
    if redelivered_count:
        rows.sort(
            key=lambda row: (
                row["received_at"],
                row.get("arrival_id", row.get("line_id")),
            )
        )
    store_dir = str(tmp_path / "store")
    input_dir = tmp_path / "inbox"
    midpoint = len(rows) // 2
    source_paths = [
        get_table_path(odd_dir, t)
        for t in ("transfers", "stored_scores", "stored_metrics")
    ]
    open_store(spark, store_dir, *source_paths)

    job = create_stream_job(spark, name, store_dir)
    deliver_and_process(job, input_dir, rows[:midpoint][::-1])
    with stopped_at(interrupted_table, after=True):
        deliver_and_process(job, input_dir, rows[midpoint - redelivered_count :][::-1])
    restarted_job = create_stream_job(spark, name, store_dir)
    restarted_job.catch_up(str(input_dir))
    assert_matches_sql(restarted_job.result(), expected_sql, odd_dir)

    if name == "ledger":
        rejected_sql = (
            "SELECT line_id::VARCHAR AS delivery_id, reject_reason AS reason "
            f"FROM {ledger_sql.VALIDATED_LINES} WHERE reason IS NOT NULL"
        )
        quarantined = restarted_job.quarantine.read().select("delivery_id", "reason")
        assert_matches_sql(quarantined, rejected_sql, odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"ledger"}))
def test_micro_batch_does_not_read_previous_job_output(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    source_paths = [
        get_table_path(odd_dir, t)
        for t in ("transfers", "stored_scores", "stored_metrics")
    ]
    open_store(spark, str(tmp_path), *source_paths)
    job = create_stream_job(spark, name, str(tmp_path))
    input_dir = tmp_path / "inbox"
    read_locations = []
    deliver_and_process(job, input_dir, read_rows(odd_dir, JOBS[name][0]))

    def spy_read_folders(table, folders, read_folders=Table.read_folders):
        read_locations.append(table.location)
        return read_folders(table, folders)

    monkeypatch.setattr(Table, "read_folders", spy_read_folders)
    event = make_transfer(
        amount=12_000, country="RU", arrival_id=0, received_at=hours_after_start(1)
    )
    write_table(input_dir / "one.parquet", job.input_schema, [event])
    query = job.watch(str(input_dir), availableNow=True)
    query.awaitTermination()
    (progress,) = query.recentProgress
    assert progress.numInputRows == 1 and not any(
        "/streams/" in location for location in read_locations
    )
    assert {state.numRowsUpdated for state in progress.stateOperators} == {1}


def test_velocity_alert_is_emitted_immediately_and_updated_by_late_data(
    spark, tmp_path
):
    job = VelocityStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    deliver_and_process(
        job, input_dir, [make_transfer(hours=hour) for hour in range(5, 10)]
    )
    assert collect_sorted_rows(job.result(), "txn_count", "first_ts") == [
        (5, hours_after_start(5))
    ]
    deliver_and_process(job, input_dir, [make_transfer(hours=2000)])
    deliver_and_process(job, input_dir, [make_transfer(hours=1)])
    assert collect_sorted_rows(job.result(), "txn_count", "first_ts") == [
        (6, hours_after_start(1))
    ]


def test_third_transfer_triggers_structuring_alert_and_late_data_updates_timestamp(
    spark, tmp_path
):
    job = StructuringStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for hours, expected in [
        ([9, 8], []),
        ([None], [(3, None)]),
        ([1, 1], [(5, hours_after_start(8))]),
    ]:
        deliver_and_process(
            job, input_dir, [make_transfer(amount=12_000, hours=hour) for hour in hours]
        )
        assert collect_sorted_rows(job.result(), "txn_count", "third_ts") == expected


def test_late_transfer_merges_sessions_only_within_allowed_lateness(spark, tmp_path):
    def make_event(hours, received_at, sender="A"):
        return make_transfer(sender, hours=hours, arrival_id=0, received_at=received_at)

    job = BurstStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    deliver_and_process(
        job,
        input_dir,
        [make_event(hour, hours_after_start(10)) for hour in (0, 1, 7, 8)],
    )
    assert job.result().isEmpty()
    too_late = make_event(4, hours_after_start(28) + timedelta(microseconds=1))
    invalid_events = [
        make_event(None, hours_after_start(29)),
        make_event(9, hours_after_start(29), sender=None),
    ]
    deliver_and_process(
        job,
        input_dir,
        [make_event(4, hours_after_start(28)), too_late, *invalid_events],
    )
    assert collect_sorted_rows(job.result()) == [
        ("A", hours_after_start(0), hours_after_start(8), 5, 500)
    ]
    assert collect_sorted_rows(job.set_aside.read(), "reason") == [
        ("late",),
        ("no_sender",),
        ("no_time",),
    ]


def test_streamed_edges_can_be_saved_as_graph(spark, tmp_path):
    existing_transfer = make_transfer("A", "B", 100)
    ledger_path = write_table(
        tmp_path / "ledger.parquet", schemas.TRANSFERS, [existing_transfer]
    )
    job = EdgeStream(spark, str(tmp_path / "job"), ledger_path)
    events = [
        existing_transfer,
        make_transfer("A", "B", 50),
        make_transfer("B", "C", None),
    ]
    deliver_and_process(job, tmp_path / "inbox", events)
    job.save(
        make_df(spark, schemas.SCORES, [("C", 70, "HIGH", "")]), str(tmp_path / "graph")
    )

    vertices, edges = load_graph(spark, str(tmp_path / "graph"))
    assert collect_sorted_rows(vertices) == [
        ("A", 0, "NO ALERT"),
        ("B", 0, "NO ALERT"),
        ("C", 70, "HIGH"),
    ]
    assert collect_sorted_rows(edges) == [
        ("A", "B", 150, 2, 75),
        ("B", "C", None, 1, None),
    ]


def test_upsert_table_compacts_folders_and_keeps_latest_row_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
    upsert_table = tables.UpsertTable(spark, str(tmp_path), schemas.SCORES, ["account"])
    for batch_id in range(9):
        rows = [(account, batch_id, "LOW", "") for account in (None, str(batch_id % 3))]
        upsert_table.add(make_df(spark, schemas.SCORES, rows), batch_id)
    assert collect_sorted_rows(upsert_table.read(), "account", "score") == [
        (None, 8),
        ("0", 6),
        ("1", 7),
        ("2", 8),
    ]
    assert len(upsert_table.table.manifest().folders) == 2
    assert upsert_table.table.read().count() == 6
