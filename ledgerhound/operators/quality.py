"""Data quality checks for ledger and feed issues that silently distort alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from ledgerhound.distributed.joins import semi_join, skew_join
from ledgerhound.distributed.ordering import first_per_key
from ledgerhound.distributed.scratch import checkpointed
from ledgerhound.functions.text import full_match, matching_condition_names
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.operators.ingest import ARRIVAL_ORDER, select_new_transfers
from ledgerhound.rules import DEFAULT_RULES, Rules
from ledgerhound.schemas import TOTAL, TRANSFER_COLUMNS

# Valid formats and allowed values for ledger columns.
ACCOUNT_PATTERN = "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"
COUNTRY_PATTERN = "[A-Z]{2}"
CURRENCIES = ("PLN", "USD", "EUR", "CHF")
CHANNELS = ("ONLINE", "BRANCH", "ATM", "WIRE")

# Business key of a payment: transfers that match on all of these columns are duplicates.
PAYMENT_KEY_COLUMNS = ("ts", "account_from", "account_to", "amount", "currency")


def profile_ledger_quality(transfers: DataFrame) -> DataFrame:
    """Count null and invalid values per ledger column in a single scan."""
    validity_checks = {
        "ts": lit(True),
        "account_from": full_match(col("account_from"), ACCOUNT_PATTERN),
        "account_to": full_match(col("account_to"), ACCOUNT_PATTERN),
        "amount": col("amount") > 0,
        "currency": col("currency").isin(*CURRENCIES),
        "country": full_match(col("country"), COUNTRY_PATTERN),
        "channel": col("channel").isin(*CHANNELS),
    }
    row_count = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("null_count"),
            count_if(~is_valid).alias("invalid_count"),
        )
        for name, is_valid in validity_checks.items()
    ]
    return transfers.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def find_duplicate_postings(transfers: DataFrame) -> DataFrame:
    """Return transfers that duplicate a payment posted under a lower ``txn_id``.

    Only an 8-byte hash per transfer is shuffled to find candidates. Candidates are then
    compared on the full payment key, so hash collisions cannot affect the result.
    """
    payments = (
        transfers.select("txn_id", *PAYMENT_KEY_COLUMNS)
        .dropna(subset=list(PAYMENT_KEY_COLUMNS))
        .withColumn("fingerprint", xxhash64(*PAYMENT_KEY_COLUMNS))
    )
    duplicate_hashes = payments.groupBy("fingerprint").count().filter("count > 1")
    candidates = checkpointed(semi_join(payments, duplicate_hashes, "fingerprint"))
    originals = candidates.groupBy(*PAYMENT_KEY_COLUMNS).agg(
        F.min("txn_id").alias("original_txn_id"), count("*").alias("postings")
    )
    return (
        skew_join(candidates, originals, PAYMENT_KEY_COLUMNS)
        .filter("txn_id <> original_txn_id")
        .select("txn_id", "original_txn_id", "account_from", "amount", "postings")
    )


def find_resend_conflicts(pending: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return deliveries that differ from the ledger row or, for new transfers, the first arrival."""
    value_columns = [name for name in TRANSFER_COLUMNS if name != "txn_id"]
    ledger_matches = semi_join(ledger, pending, "txn_id").withColumn(
        "kept_in", lit("ledger")
    )
    versions = pending.withColumn("kept_in", lit("feed")).unionByName(
        ledger_matches, allowMissingColumns=True
    )
    # Ledger rows take precedence because their arrival columns are null and nulls sort first.
    canonical_versions = first_per_key(versions, ["txn_id"], ARRIVAL_ORDER).select(
        "txn_id", "kept_in", struct(*value_columns).alias("kept")
    )
    changed_fields = matching_condition_names(
        {name: expr(f"{name} IS DISTINCT FROM kept.{name}") for name in value_columns}
    )
    return (
        skew_join(pending, canonical_versions, "txn_id")
        .filter(struct(*value_columns) != col("kept"))
        .select(
            "arrival_id",
            "txn_id",
            "kept_in",
            array_join(changed_fields, ",").alias("changed_fields"),
            expr("amount - kept.amount").cast(TOTAL).alias("amount_change"),
        )
        .distinct()
    )


def compute_late_day_restatement(
    pending: DataFrame, ledger: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute how late-arriving transfers change daily totals up to the ledger's latest date."""
    columns = ["account_from", "ts", "amount"]
    arrivals = pending.select("txn_id", *ARRIVAL_ORDER, *columns)
    new_transfers = select_new_transfers(ledger, arrivals, ARRIVAL_ORDER).selectExpr(
        *columns, "false AS reported"
    )
    is_reported = col("reported")
    sender_days = (
        ledger.selectExpr(*columns, "true AS reported")
        .union(new_transfers)
        .filter(col("ts").isNotNull())
        .groupBy(to_calendar_day("ts").alias("txn_date"), "account_from")
        .agg(
            count_if(is_reported).alias("old_txn"),
            F.sum(when(is_reported, col("amount"))).alias("old_amount"),
            count("*").alias("new_txn"),
            F.sum("amount").alias("new_amount"),
        )
    )
    is_new_velocity_alert = (col("old_txn") <= rules.max_per_day) & (
        col("new_txn") > rules.max_per_day
    )
    daily_totals = sender_days.groupBy("txn_date").agg(
        F.sum("old_txn").alias("old_txn"),
        F.sum("old_amount").cast(TOTAL).alias("old_amount"),
        F.sum("new_txn").alias("new_txn"),
        F.sum("new_amount").cast(TOTAL).alias("new_amount"),
        count(when(is_new_velocity_alert, col("account_from"))).alias(
            "new_velocity_alerts"
        ),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    reported_since = F.sum("old_txn").over(Window.orderBy(desc("txn_date")))
    return (
        daily_totals.withColumn("reported_since", reported_since)
        .filter("reported_since > 0 AND new_txn > old_txn")
        .drop("reported_since")
    )
