"""Aggregate money flows between pairs of distinct accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    greatest,
    least,
    lit,
    when,
)

from ledgerhound.distributed.joins import skew_join
from ledgerhound.functions.conditions import is_between_distinct_accounts, is_risky
from ledgerhound.functions.money import rounded_mean, sum_or_zero
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.rules import NO_ALERT
from ledgerhound.schemas import TOTAL


def build_flow_matrix(transfers: DataFrame) -> DataFrame:
    """Compute the transfer count, total, mean and date range for each directed account pair."""
    return (
        transfers.filter(is_between_distinct_accounts())
        .groupBy("account_from", "account_to")
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("amount").alias("total_flow"),
            rounded_mean(F.sum("amount"), F.count("amount")).alias("avg_flow"),
            to_calendar_day(F.min("ts")).alias("first_flow"),
            to_calendar_day(F.max("ts")).alias("last_flow"),
        )
    )


def _rank_top_flows(flows: DataFrame, count: int) -> DataFrame:
    total_flow_desc = desc_nulls_last("total_flow")
    rank = F.rank().over(Window.orderBy(total_flow_desc)).cast("bigint")
    # Sort by all columns to avoid column pruning, which would prevent shuffle reuse.
    top_flows = flows.orderBy(total_flow_desc, *flows.columns).limit(count)
    return top_flows.select(rank.alias("flow_rank"), "*")


def get_largest_flows(flows: DataFrame, count: int = 10) -> DataFrame:
    """Return at most ``count`` ranked rows of :func:`build_flow_matrix`, breaking ties by account."""
    return _rank_top_flows(flows.drop("first_flow", "last_flow"), count)


def get_top_flows_with_ties(flows: DataFrame, count: int = 10) -> DataFrame:
    """Return the rows of :func:`build_flow_matrix` ranked ``count`` or better, including all ties.

    The top totals are computed first and then joined back to the flows. Both steps reuse the
    same shuffle, so the ledger is aggregated only once.
    """
    top_totals = (
        _rank_top_flows(flows, count)
        .selectExpr("flow_rank", "total_flow AS leading_total")
        .distinct()
    )
    ranked_flows = flows.join(
        broadcast(top_totals), expr("total_flow <=> leading_total")
    )
    return ranked_flows.select("flow_rank", *flows.columns)


def compute_mutual_flows(transfers: DataFrame) -> DataFrame:
    """Merge both directions of each pair into one row with its net flow; ``account_a`` is the lower id."""
    is_forward = col("account_from") < col("account_to")
    a_to_b = sum_or_zero(when(is_forward, col("amount")))
    b_to_a = sum_or_zero(when(~is_forward, col("amount")))
    return (
        transfers.filter(is_between_distinct_accounts())
        .groupBy(
            least("account_from", "account_to").alias("account_a"),
            greatest("account_from", "account_to").alias("account_b"),
        )
        .agg(
            F.count("*").alias("txn_count"),
            a_to_b.alias("a_to_b"),
            b_to_a.alias("b_to_a"),
            (a_to_b - b_to_a).cast(TOTAL).alias("net_flow"),
            (bool_or(is_forward) & bool_or(~is_forward)).alias("two_way"),
        )
    )


def compute_counterparty_risk_exposure(
    transfers: DataFrame, scores: DataFrame
) -> DataFrame:
    """Sum the amounts sent to and received from risky counterparties, for each account that has any."""
    counterparty_flows = compute_mutual_flows(transfers).selectExpr("""stack(2,
            account_a, account_b, a_to_b, b_to_a,
            account_b, account_a, b_to_a, a_to_b
        ) AS (account, counterparty, sent, received)""")
    risky_accounts = scores.filter(is_risky()).selectExpr(
        "account AS counterparty", "true AS risky"
    )
    risky_flag = col("risky")
    exposure = (
        skew_join(counterparty_flows, risky_accounts, "counterparty", "left")
        .groupBy("account")
        .agg(
            F.count("*").alias("counterparties"),
            F.count(risky_flag).alias("risky_counterparties"),
            sum_or_zero(when(risky_flag, col("sent"))).alias("sent_to_risky"),
            sum_or_zero(when(risky_flag, col("received"))).alias("received_from_risky"),
        )
        .filter("risky_counterparties > 0")
    )
    own_level = coalesce("level", lit(NO_ALERT)).alias("own_level")
    return exposure.join(scores, "account", "left").select(
        "account", own_level, *exposure.columns[1:]
    )
