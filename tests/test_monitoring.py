"""End-to-end tests for the monitoring pipeline and the CLI."""

import json

import pytest

from ledgerhound import cli
from ledgerhound.plans.monitoring import open_store, run_monitoring
from ledgerhound.queries import ledger_sql
from ledgerhound.sources.bundles import read_from_bundle
from ledgerhound.sources.tables import read_table
from tests import brute_force
from tests.builders import make_feed_file, read_rows, make_transfer
from tests.comparison import connect, collect_sorted_rows


@pytest.fixture(scope="module")
def loaded_graph(small_dir):
    loaded_ledger = connect(small_dir).sql(ledger_sql.LOADED_LEDGER)
    return brute_force.build_graph(
        [dict(zip(loaded_ledger.columns, row)) for row in loaded_ledger.fetchall()]
    )


def test_cli_runs_jobs(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        cli.main(command.replace("@", f"{tmp_path}/").split(), spark)
        return capsys.readouterr().out

    feed_json = make_feed_file(*[make_transfer(amount=14_000) for _ in range(8)])
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "day.json").write_text(feed_json)
    (tmp_path / "rules.json").write_text(json.dumps({"high_from": 60}))

    assert "ledger_count: 8" in run_cli(
        "load --feed @feed --ledger @ledger --quarantine @refused"
    )
    assert "score: 1" in run_cli(
        "score --ledger @ledger --scores @scores --rules @rules.json"
    )
    drafts_output = run_cli(
        "drafts --ledger @ledger --scores @scores --output @drafts --run-time 2025-01-02"
    )
    assert "HIGH" in drafts_output and "SAR-DRAFT-A-20250102" in drafts_output
    assert "NO ALERT" in run_cli(
        "graph --ledger @ledger --scores @scores --graph @graph"
    )


def test_cli_runs_query(spark, small_dir, tmp_path):
    options = [
        "--name",
        "ledger_count",
        "--data-dir",
        small_dir,
        "--output",
        str(tmp_path),
    ]
    cli.main(["query", *options], spark)
    expected_count = len(read_rows(small_dir, "transfers"))
    assert collect_sorted_rows(
        read_from_bundle(spark, str(tmp_path), "ledger_count")
    ) == [(expected_count,)]
