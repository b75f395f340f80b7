"""Queries for alerts, risk scores and rule calibration."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.distributed.ordering import sort_by_measures_desc
from ledgerhound.distributed.scratch import new_scratch_path
from ledgerhound.operators import alerts, aliases, calibration, score_audit, scoring
from ledgerhound.plans.reports import run_alerts
from ledgerhound.plans.scores import refresh_scores, rescore_delivery
from ledgerhound.sources.dataset import load, get_table_path, create_working_copy

logger = logging.getLogger(__name__)


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect senders with repeated transfers just under the reporting threshold."""
    return sort_by_measures_desc(
        alerts.detect_structuring(load(spark, data_dir, "transfers")), "txn_count"
    )


def jurisdiction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's exposure to high-risk countries, by country and currency."""
    exposures = alerts.detect_jurisdiction_exposure(load(spark, data_dir, "transfers"))
    return sort_by_measures_desc(exposures, "total_amount")


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten daily velocity breaches by transfer count."""
    return alerts.get_top_velocity_alerts(load(spark, data_dir, "transfers"))


def alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three detectors, publish their alerts and return the combined alert queue."""
    return run_alerts(
        spark, get_table_path(data_dir, "transfers"), new_scratch_path(spark, "alerts")
    )


def structuring_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-band transfers of each sender that triggers the structuring rule."""
    return scoring.compute_structuring_signal(load(spark, data_dir, "transfers"))


def jurisdiction_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's total exposure to high-risk countries."""
    return scoring.compute_jurisdiction_signal(load(spark, data_dir, "transfers"))


def velocity_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak daily transfer count of each sender that triggers the velocity rule."""
    return scoring.compute_velocity_signal(load(spark, data_dir, "transfers"))


def account_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alerted sender's raw signals and points per rule."""
    return scoring.compute_account_signals(load(spark, data_dir, "transfers"))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account risk scores with their contributing signals, highest score first."""
    return sort_by_measures_desc(
        scoring.compute_risk_scores(load(spark, data_dir, "transfers")), "score"
    )


def score_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed scores into a copy of the score table and return it."""
    scores_table = create_working_copy(spark, data_dir, "stored_scores")
    scored_count = refresh_scores(
        spark, get_table_path(data_dir, "transfers"), scores_table.location
    )
    logger.info("Scored %d accounts", scored_count)
    return scores_table.read()


def incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the senders affected by the pending transfers and return all scores."""
    ledger = create_working_copy(spark, data_dir, "transfers")
    pending_path = get_table_path(data_dir, "pending_transfers")
    return rescore_delivery(
        spark, pending_path, ledger.location, new_scratch_path(spark, "scores")
    )


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and stored scores to identify new alerts, score changes and stale rows."""
    current_scores = scoring.compute_risk_scores(load(spark, data_dir, "transfers"))
    return score_audit.compare_scores(
        load(spark, data_dir, "stored_scores"), current_scores
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account and date on which its score changed."""
    return score_audit.build_score_history(load(spark, data_dir, "transfers"))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers that contribute to each signal."""
    return score_audit.collect_alert_evidence(load(spark, data_dir, "transfers"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by risk level for 27 threshold combinations."""
    return calibration.sweep_thresholds(load(spark, data_dir, "transfers"))


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate and coverage of each rule and risk level from analyst decisions."""
    decisions = load(spark, data_dir, "case_decisions")
    return calibration.compute_rule_effectiveness(
        load(spark, data_dir, "transfers"), decisions
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 100 senders per risk level."""
    return calibration.sample_senders_for_review(load(spark, data_dir, "transfers"))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of amounts per currency and channel."""
    return calibration.compute_amount_quantiles(load(spark, data_dir, "transfers"))


def account_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account IDs that normalize to the same value, with individual and merged risk scores."""
    return aliases.find_account_aliases(load(spark, data_dir, "transfers"))
