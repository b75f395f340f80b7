"""Jobs that build the flow graph and refresh the network metrics table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.distributed.ordering import sort_by_measures_desc
from ledgerhound.distributed.scratch import scratch_scope, stored
from ledgerhound.graph import build
from ledgerhound.graph.metrics import compute_graph_metrics
from ledgerhound.operators.network_review import (
    find_network_blind_spots,
    compute_role_distribution,
)
from ledgerhound.rules import DEFAULT_ROLE_RULES, RoleRules
from ledgerhound.sources.bundles import load_graph, publish_bundle
from ledgerhound.sources.tables import Table, read_table


@dataclass(frozen=True)
class GraphReport:
    """Size and density of a saved graph, with its highest-degree and alerted accounts."""

    summary: DataFrame
    top_connected: DataFrame
    alerted_vertices: DataFrame


def build_graph(
    spark: SparkSession, ledger: str, scores: str, graph: str
) -> GraphReport:
    """Build the flow graph with each account's stored risk score, replacing the previous graph.

    The report tables are published alongside the graph under their ``GraphReport`` field names.
    """
    risk_scores = read_table(spark, scores, schemas.SCORES)
    with scratch_scope():
        edges = stored(build.build_edges(read_table(spark, ledger, schemas.TRANSFERS)))
        vertices = stored(build.attach_risk(build.build_vertices(edges), risk_scores))
        degrees = stored(build.compute_degrees(edges))
        report_tables = {
            "summary": build.summarize_graph(edges, degrees),
            "top_connected": build.top_connected(edges, risk_scores, counted=degrees),
            "alerted_vertices": build.alerted_vertices(vertices),
        }
        published = publish_bundle(
            spark, graph, {"vertices": vertices, "edges": edges, **report_tables}
        )
    return GraphReport(*map(published.get, report_tables))


@dataclass(frozen=True)
class MetricsReport:
    """Metrics from one run, sorted by descending PageRank, with role counts and blind spots."""

    metrics: DataFrame
    role_counts: DataFrame
    blind_spots: DataFrame


def refresh_metrics(
    spark: SparkSession,
    graph: str,
    metrics: str,
    role_rules: RoleRules = DEFAULT_ROLE_RULES,
) -> MetricsReport:
    """Compute and upsert the metrics and network role of every account in the saved graph.

    This run's ``role_counts`` and ``blind_spots`` are published to the table's ``_report`` folder.
    """
    table = Table(spark, metrics, schemas.METRICS)
    with scratch_scope():
        upserted = table.upsert(
            compute_graph_metrics(*load_graph(spark, graph), role_rules), "account"
        )
    report_tables = {
        "role_counts": compute_role_distribution(upserted),
        "blind_spots": find_network_blind_spots(upserted),
    }
    published = publish_bundle(spark, f"{table.location}/_report", report_tables)
    return MetricsReport(sort_by_measures_desc(upserted, "pagerank"), **published)
