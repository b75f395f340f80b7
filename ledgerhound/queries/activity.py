"""Queries for account profiles, volume trends and money flows."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.distributed.ordering import sort_by_measures_desc
from ledgerhound.distributed.scratch import new_scratch_path
from ledgerhound.operators import flows, profiles, trends
from ledgerhound.plans.reports import run_analysis
from ledgerhound.sources.dataset import load, get_table_path


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five analyst reports and return their control totals."""
    ledger_path = get_table_path(data_dir, "transfers")
    scores_path = get_table_path(data_dir, "stored_scores")
    return run_analysis(
        spark, ledger_path, scores_path, new_scratch_path(spark, "reports")
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's activity metrics and value segment."""
    activity = profiles.aggregate_sender_activity(load(spark, data_dir, "transfers"))
    return sort_by_measures_desc(
        profiles.build_account_profiles(activity), "total_amount"
    )


def account_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all senders by turnover, with their share and cumulative share of the total."""
    return profiles.rank_accounts(
        profiles.aggregate_sender_turnover(load(spark, data_dir, "transfers"))
    )


def account_risk_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sender's activity metrics with its stored risk score."""
    activity = profiles.aggregate_sender_activity(load(spark, data_dir, "transfers"))
    risk_view = profiles.build_account_risk_view(
        activity, load(spark, data_dir, "stored_scores")
    )
    return sort_by_measures_desc(risk_view, "risk_score", "total_amount")


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer count and total amount per day."""
    return trends.aggregate_daily_volume(load(spark, data_dir, "transfers"))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily volume with its moving average and flag anomalous days."""
    return trends.compute_daily_trend(daily_volume(spark, data_dir)).orderBy("txn_date")


def account_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a sender's volume exceeds twice its own moving average."""
    return trends.detect_account_daily_anomalies(load(spark, data_dir, "transfers"))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active accounts per day and over the trailing 30 days."""
    return trends.estimate_active_accounts(load(spark, data_dir, "transfers"))


def corridor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume by month, country, currency and channel, with subtotals."""
    scores = load(spark, data_dir, "stored_scores")
    return trends.build_corridor_rollup(load(spark, data_dir, "transfers"), scores)


def flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the money flow for each directed pair of accounts."""
    return flows.build_flow_matrix(load(spark, data_dir, "transfers"))


def top_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest flows, including ties."""
    return flows.get_top_flows_with_ties(flow_matrix(spark, data_dir))


def largest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest flows, limited to ten rows even if there are ties."""
    return flows.get_largest_flows(flow_matrix(spark, data_dir))


def mutual_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both directions of each account pair into one row with the net flow."""
    return flows.compute_mutual_flows(load(spark, data_dir, "transfers"))


def counterparty_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts each account sends to and receives from risky counterparties."""
    scores = load(spark, data_dir, "stored_scores")
    return flows.compute_counterparty_risk_exposure(
        load(spark, data_dir, "transfers"), scores
    )
