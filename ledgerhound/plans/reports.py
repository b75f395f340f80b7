"""Jobs that publish alerts, reports, drafts and lookup results. Each run replaces prior output."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from ledgerhound import schemas
from ledgerhound.distributed.ordering import sort_by_measures_desc
from ledgerhound.distributed.scratch import checkpointed
from ledgerhound.operators import alerts, cases, flows, lookups, profiles, trends
from ledgerhound.rules import DEFAULT_RULES, Rules
from ledgerhound.sources import drafts
from ledgerhound.sources.bundles import publish_bundle
from ledgerhound.sources.outputs import Output
from ledgerhound.sources.tables import read_table

# The count and amount columns used to reconcile each analyst report with the ledger.
CONTROL_COLUMNS = {
    "account_profiles": ("total_txn", "total_amount"),
    "account_ranking": ("txn_count", "total_amount"),
    "daily_trend": ("daily_txn", "daily_amount"),
    "top_flows": ("txn_count", "total_flow"),
    "account_risk_view": ("total_txn", "total_amount"),
}


def run_alerts(
    spark: SparkSession, ledger: str, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the three alert tables, most urgent first, and return the combined alert queue."""
    transfers = read_table(spark, ledger, schemas.TRANSFERS)
    structuring = alerts.detect_structuring(transfers, rules)
    jurisdiction = alerts.detect_jurisdiction_exposure(transfers, rules)
    alert_tables = {
        "structuring_alerts": sort_by_measures_desc(structuring, "txn_count"),
        "jurisdiction_alerts": sort_by_measures_desc(jurisdiction, "total_amount"),
        "velocity_alerts": alerts.get_top_velocity_alerts(transfers, rules),
    }
    return alerts.combine_alerts(
        *publish_bundle(spark, output, alert_tables).values(), rules
    )


def _compute_control_totals(report_name: str, report: DataFrame) -> DataFrame:
    count_col, amount_col = CONTROL_COLUMNS[report_name]
    return report.select(
        lit(report_name).alias("report"),
        F.count("*").alias("row_count"),
        coalesce(F.sum(count_col), lit(0)).alias("txn_count"),
        F.sum(amount_col).cast(schemas.TOTAL).alias("total_amount"),
    )


def run_analysis(
    spark: SparkSession,
    ledger: str,
    scores: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the five analyst reports from one ledger snapshot and return their control totals."""
    transfers = read_table(spark, ledger, schemas.TRANSFERS)
    activity = checkpointed(profiles.aggregate_sender_activity(transfers, rules))
    risk_view = profiles.build_account_risk_view(
        activity, read_table(spark, scores, schemas.SCORES)
    )
    reports = {
        "account_profiles": sort_by_measures_desc(
            profiles.build_account_profiles(activity), "total_amount"
        ),
        "account_ranking": sort_by_measures_desc(
            profiles.rank_accounts(activity), "total_amount"
        ),
        "daily_trend": trends.compute_daily_trend(
            trends.aggregate_daily_volume(transfers)
        ).orderBy("txn_date"),
        "top_flows": flows.get_largest_flows(flows.build_flow_matrix(transfers)),
        "account_risk_view": sort_by_measures_desc(
            risk_view, "risk_score", "total_amount"
        ),
    }
    published = publish_bundle(spark, output, reports)
    return reduce(
        DataFrame.union,
        [_compute_control_totals(name, df) for name, df in published.items()],
    )


@dataclass(frozen=True)
class DraftReport:
    """Drafts written by a run. ``folder`` is ``None`` if no account required a draft."""

    count: int
    folder: str | None
    index: DataFrame


def draft_cases(
    spark: SparkSession, ledger: str, scores: str, output: str, run_time: datetime
) -> DraftReport:
    """Write a draft suspicious activity report for every HIGH or MEDIUM account."""
    candidates = cases.select_case_candidates(read_table(spark, scores, schemas.SCORES))
    transfers = read_table(spark, ledger, schemas.TRANSFERS)
    candidate_count, folder = candidates.count(), None
    if candidate_count:
        with Output(spark, output).replacement() as folder:
            drafts.write_drafts(
                cases.render_case_drafts(transfers, candidates, run_time), folder
            )
    return DraftReport(
        candidate_count,
        folder,
        sort_by_measures_desc(drafts.read_index(spark, folder), "score"),
    )


def answer_request_log(
    spark: SparkSession,
    requests: str,
    scores: str,
    metrics: str,
    output: str | None = None,
) -> DataFrame:
    """Resolve logged account lookups against the stored tables, publishing to ``output`` if set."""
    responses = lookups.answer_requests(
        read_table(spark, requests, schemas.LOOKUP_REQUESTS),
        read_table(spark, scores, schemas.SCORES),
        read_table(spark, metrics, schemas.METRICS),
    )
    return (
        publish_bundle(spark, output, {"answers": responses})["answers"]
        if output
        else responses
    )
