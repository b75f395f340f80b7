"""Detect money laundering patterns that the three per-sender rules do not cover."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    struct,
    unix_date,
    when,
)

from ledgerhound.distributed.joins import semi_join
from ledgerhound.distributed.ordering import forward_fill, with_running_totals
from ledgerhound.distributed.scratch import checkpointed
from ledgerhound.functions.conditions import (
    is_between_distinct_accounts,
    is_in_structuring_band,
)
from ledgerhound.functions.times import to_calendar_day, to_interval
from ledgerhound.operators.scoring import aggregate_sender_days
from ledgerhound.rules import DEFAULT_RULES, Rules
from ledgerhound.schemas import TOTAL


def detect_smurfing_collectors(
    transfers: DataFrame, min_senders: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return accounts receiving structuring-band transfers from at least ``min_senders`` others."""
    return (
        transfers.filter(is_between_distinct_accounts() & is_in_structuring_band(rules))
        .groupBy("account_to")
        .agg(
            count_distinct("account_from").alias("sender_count"),
            count("*").alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            to_calendar_day(F.min("ts")).alias("first_date"),
            to_calendar_day(F.max("ts")).alias("last_date"),
        )
        .filter(col("sender_count") >= min_senders)
    )


def _get_candidate_peak_days(transfers: DataFrame, rules: Rules) -> DataFrame:
    """Return the sender-days that could overlap a peak 24-hour window above the velocity limit.

    The peak window's count is at least the sender's maximum daily count and at most the
    combined count of two adjacent days.
    """
    sender_window = Window.partitionBy("account")
    date_window = sender_window.orderBy(unix_date("txn_date"))
    txn_count = F.sum("dated_count")
    max_two_day_count = greatest(
        txn_count.over(date_window.rangeBetween(-1, 0)),
        txn_count.over(date_window.rangeBetween(0, 1)),
    )
    sender_days = aggregate_sender_days(transfers, rules).select(
        "account",
        "txn_date",
        max_two_day_count.alias("most"),
        F.max("dated_count").over(sender_window).alias("max_daily"),
    )
    return sender_days.filter(
        expr("most >= max_daily") & (col("most") > rules.max_per_day)
    )


def detect_rolling_velocity_breaches(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest peak window of each sender exceeding the limit in any rolling 24 hours.

    Each transfer emits a +1 event at its timestamp and a -1 event 24 hours later. Each sender's
    events sum to zero, so one global running sum gives the totals for every window, and a
    skewed sender can be split across many tasks.
    """
    dated_transfers = transfers.filter(col("ts").isNotNull())
    candidate_days = checkpointed(_get_candidate_peak_days(dated_transfers, rules))
    keyed_transfers = dated_transfers.withColumns(
        {"account": col("account_from"), "txn_date": to_calendar_day("ts")}
    )
    candidate_transfers = semi_join(
        keyed_transfers, candidate_days, ["account", "txn_date"]
    )
    events = checkpointed(
        candidate_transfers.select("account", "ts", "amount")
    ).selectExpr(
        "account",
        "amount",
        "monotonically_increasing_id() AS tie",
        "stack(2, ts, 1, ts + INTERVAL 24 HOURS, -1) AS (ts, step)",
    )
    window_deltas = {
        "peak_count": col("step"),
        "amounts": expr("IF(amount IS NULL, 0, step)"),
        "total": expr("IF(step > 0, amount, -amount)"),
    }
    peaks = (
        with_running_totals(events, ["account", "ts", "step", "tie"], window_deltas)
        .filter((col("step") > 0) & (col("peak_count") > rules.max_per_day))
        .groupBy("account")
        .agg(F.min(struct(-col("peak_count"), "ts", *window_deltas)).alias("peak"))
    )
    return peaks.join(
        candidate_days.select("account", "max_daily").distinct(), "account"
    ).select(
        col("account").alias("account_from"),
        "peak.peak_count",
        col("peak.ts").alias("window_end"),
        expr("IF(peak.amounts > 0, peak.total, NULL)")
        .cast(TOTAL)
        .alias("window_amount"),
        (col("max_daily") <= rules.max_per_day).alias("missed_by_daily_rule"),
    )


def detect_pass_through_transfers(
    transfers: DataFrame,
    max_delay: timedelta = timedelta(hours=24),
    min_share: Decimal = Decimal("0.97"),
) -> DataFrame:
    """Return transfers that forward nearly all of the sender's latest receipt in that currency.

    The as-of join is implemented as a forward fill over each account's sorted payments and
    receipts, which avoids a pairwise join. A receipt must be strictly earlier than the payment.
    """
    is_eligible = expr("ts IS NOT NULL AND currency IS NOT NULL AND amount > 0")
    events = transfers.filter(is_between_distinct_accounts() & is_eligible).selectExpr(
        "stack(2, account_from, false, account_to, true) AS (account, incoming)",
        "currency",
        "ts",
        "txn_id",
        "amount",
    )
    receipt = when(col("incoming"), struct("txn_id", "ts", "amount"))
    sort_keys = ["ts", "incoming", "txn_id"]
    received_amount = col("receipt.amount")
    return (
        forward_fill(events, ["account", "currency"], sort_keys, receipt, "receipt")
        .filter("NOT incoming")
        .filter(col("ts") <= col("receipt.ts") + to_interval(max_delay))
        .filter(col("amount").between(received_amount * min_share, received_amount))
        .selectExpr(
            "txn_id AS out_txn_id",
            "receipt.txn_id AS in_txn_id",
            "account",
            "receipt.amount AS in_amount",
            "amount AS out_amount",
            "receipt.ts AS in_ts",
            "ts AS out_ts",
        )
    )
