"""End-to-end monitoring pipeline, from feed ingestion to network role classification."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerhound import schemas
from ledgerhound.functions.conditions import is_blind_spot
from ledgerhound.operators.lookups import UNSCORED
from ledgerhound.plans.loading import FeedLayout, load_ledger
from ledgerhound.plans.network import build_graph, refresh_metrics
from ledgerhound.plans.reports import draft_cases, run_alerts, run_analysis
from ledgerhound.plans.scores import refresh_scores
from ledgerhound.plans.store import Store
from ledgerhound.rules import DEFAULT_ROLE_RULES, DEFAULT_RULES, RoleRules, Rules
from ledgerhound.sources.drafts import read_index
from ledgerhound.sources.outputs import Output
from ledgerhound.sources.tables import Table, read_table

logger = logging.getLogger(__name__)


def open_store(
    spark: SparkSession,
    store: str,
    ledger: str | None = None,
    scores: str | None = None,
    metrics: str | None = None,
) -> None:
    """Initialize a new store from existing Parquet tables without copying or modifying them."""
    paths = Store(store)
    for source, location, schema in (
        (ledger, paths.ledger, schemas.TRANSFERS),
        (scores, paths.scores, schemas.SCORES),
        (metrics, paths.metrics, schemas.METRICS),
    ):
        if source:
            Table(spark, location, schema).start_from(source)


def _run_pending_stages(
    run_log: Output, stages: dict[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run the stages in order, skipping those with a recorded result, and return all results."""
    manifest = run_log.manifest()
    for name, stage in stages.items():
        if name not in manifest.notes:
            manifest = run_log.publish(manifest, [], {name: stage()})
        logger.info("%s: %s", name, manifest.notes[name])
    return dict(manifest.notes)


def build_account_overview(
    scores: DataFrame, metrics: DataFrame, draft_index: DataFrame
) -> DataFrame:
    """Return the risk, network role and draft status of each account with a score or metrics."""
    draft_flags = draft_index.select("account", lit(True).alias("has_draft"))
    network_metrics = metrics.select(
        "account", "in_degree", "out_degree", "network_role"
    )
    return (
        scores.join(draft_flags, "account", "left")
        .join(network_metrics, "account", "full")
        .fillna({**UNSCORED, "has_draft": False})
        .withColumn("blind_spot", is_blind_spot())
    )


def run_monitoring(
    spark: SparkSession,
    feed: str,
    store: str,
    run_time: datetime,
    layout: FeedLayout = "arrays",
    rules: Rules = DEFAULT_RULES,
    role_rules: RoleRules = DEFAULT_ROLE_RULES,
) -> DataFrame:
    """Run the monitoring pipeline and return an account overview.

    The stages are load, alerts, scores, drafts, reports, graph and metrics. ``run_time``
    identifies the run. Each stage records its result on completion, so restarting the same run
    resumes from the first incomplete stage.
    """
    paths = Store(store)

    def run_graph_stage() -> dict[str, Any]:
        return (
            build_graph(spark, paths.ledger, paths.scores, paths.graph)
            .summary.first()
            .asDict()
        )

    def run_metrics_stage() -> dict[str, int]:
        return dict(
            refresh_metrics(
                spark, paths.graph, paths.metrics, role_rules
            ).role_counts.collect()
        )

    def run_reports_stage() -> dict[str, int]:
        control_totals = run_analysis(
            spark, paths.ledger, paths.scores, paths.reports, rules
        )
        return dict(control_totals.select("report", "row_count").collect())

    stage_results = _run_pending_stages(
        Output(spark, f"{paths.runs}/{run_time:%Y%m%dT%H%M%S}"),
        {
            "load": lambda: asdict(
                load_ledger(spark, feed, paths.ledger, paths.quarantine, layout)
            ),
            "alerts": lambda: run_alerts(
                spark, paths.ledger, paths.alerts, rules
            ).count(),
            "scores": lambda: refresh_scores(spark, paths.ledger, paths.scores, rules),
            "drafts": lambda: draft_cases(
                spark, paths.ledger, paths.scores, paths.drafts, run_time
            ).folder,
            "reports": run_reports_stage,
            "graph": run_graph_stage,
            "metrics": run_metrics_stage,
        },
    )
    return build_account_overview(
        read_table(spark, paths.scores, schemas.SCORES),
        read_table(spark, paths.metrics, schemas.METRICS),
        read_index(spark, stage_results["drafts"]),
    )
