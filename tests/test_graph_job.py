from ledgerhound.plans import network
from ledgerhound.sources.dataset import get_table_path
from tests.builders import make_transfer, write_dataset
from tests.comparison import collect_sorted_rows


def test_graph_reports_do_not_rescan_edges(spark, tmp_path, monkeypatch):
    data_dir = write_dataset(
        tmp_path, transfers=[make_transfer("A", "B"), make_transfer("A", "C")]
    )
    tables_reading_edges = []
    original_publish = network.publish_bundle

    def publish_spy(session, location, tables):
        edge_files = set(tables["edges"].inputFiles())
        tables_reading_edges.extend(
            name for name, df in tables.items() if edge_files & set(df.inputFiles())
        )
        return original_publish(session, location, tables)

    monkeypatch.setattr(network, "publish_bundle", publish_spy)
    ledger_path = get_table_path(data_dir, "transfers")
    scores_path = get_table_path(data_dir, "stored_scores")
    report = network.build_graph(
        spark, ledger_path, scores_path, str(tmp_path / "graph")
    )
    assert collect_sorted_rows(report.summary) == [(3, 2, 0.3333)]
    assert collect_sorted_rows(report.top_connected, "account", "degree") == [
        ("A", 2),
        ("B", 1),
        ("C", 1),
    ]
    assert tables_reading_edges == ["edges"]
