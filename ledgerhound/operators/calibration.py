"""Rule calibration: threshold sweeps, hit rates, review samples and amount distributions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from ledgerhound.distributed.joins import broadcast_if_small, skew_join
from ledgerhound.distributed.ordering import first_per_key, top_n_per_key
from ledgerhound.distributed.scratch import checkpointed
from ledgerhound.functions.conditions import (
    has_sender,
    is_in_structuring_band,
    is_to_high_risk_country,
)
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.operators import scoring
from ledgerhound.rules import DEFAULT_RULES, HIGH, LOW, MEDIUM, NO_ALERT, Rules
from ledgerhound.schemas import AMOUNT

# Analyst decisions that count as a confirmed case.
CONFIRMING_DECISIONS = ("SUBMIT_SAR", "RESTRICT")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sweep_thresholds(
    transfers: DataFrame,
    band_lows: Sequence[int] = (8_000, 10_000, 12_000),
    min_counts: Sequence[int] = (2, 3, 5),
    daily_limits: Sequence[int] = (3, 4, 6),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count alerts by risk level for every combination of the given thresholds.

    The ledger is scanned once; only the per-sender totals are replicated for each combination.
    """
    band_rules = {
        f"band_{i}": replace(rules, band_low=low) for i, low in enumerate(band_lows)
    }
    sender_totals = (
        transfers.filter(has_sender())
        .groupBy("account_from", to_calendar_day("ts"))
        .agg(
            count("ts").alias("dated_count"),
            F.sum(when(is_to_high_risk_country(rules), col("amount"))).alias(
                "exposure"
            ),
            *[
                count_if(is_in_structuring_band(band)).alias(name)
                for name, band in band_rules.items()
            ],
        )
        .groupBy("account_from")
        .agg(
            F.max("dated_count").alias("max_daily"),
            *[F.sum(name).alias(name) for name in ("exposure", *band_rules)],
        )
    )
    # An all-null row never alerts, but ensures every combination appears even for an empty ledger.
    placeholder_row = transfers.sparkSession.range(1).select()
    band_counts = [
        struct(lit(band.band_low).alias("band_low"), col(name).alias("in_band_count"))
        for name, band in band_rules.items()
    ]
    threshold_grid = (
        sender_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .select("exposure", "max_daily", inline(array(*band_counts)))
        .withColumn("min_count", explode(lit(list(min_counts))))
        .withColumn("max_per_day", explode(lit(list(daily_limits))))
    )
    signals = scoring.apply_thresholds(
        threshold_grid, col("min_count"), col("max_per_day")
    )
    return (
        scoring.with_points(signals, rules)
        .withColumn("level", when(scoring.has_signal(), scoring.risk_level(rules)))
        .groupBy("band_low", "min_count", "max_per_day")
        .agg(
            count("level").alias("alerted"),
            *[
                count_if(col("level") == level).alias(f"{level.lower()}_count")
                for level in (HIGH, MEDIUM, LOW)
            ],
        )
    )


def get_latest_case_outcomes(decisions: DataFrame) -> DataFrame:
    """Return each account's latest complete decision as ``account, decided_at, confirmed``."""
    complete_decisions = decisions.select(
        "account", "decided_at", "decision_id", "decision"
    ).dropna()
    latest = first_per_key(
        complete_decisions, ["account"], [desc("decided_at"), desc("decision_id")]
    )
    is_confirmed = col("decision").isin(*CONFIRMING_DECISIONS)
    return latest.select("account", "decided_at", is_confirmed.alias("confirmed"))


def compute_rule_effectiveness(
    transfers: DataFrame, decisions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the hit rate (precision) and confirmed-case coverage (recall) per rule and level."""
    signals = scoring.compute_account_signals(transfers, rules)
    account_levels = signals.withColumn("level", scoring.risk_level(rules))
    segment_conditions = {
        "structuring": col("in_band_count").isNotNull(),
        "jurisdiction": col("exposure").isNotNull(),
        "velocity": col("max_daily").isNotNull(),
        **{level: col("level") == level for level in (HIGH, MEDIUM, LOW)},
        NO_ALERT: col("level").isNull(),
    }
    segment_counts = [
        struct(
            lit(name).alias("segment"),
            count_if(in_segment).alias("reviewed"),
            count_if(in_segment & col("confirmed")).alias("confirmed"),
        )
        for name, in_segment in segment_conditions.items()
    ]
    return (
        get_latest_case_outcomes(decisions)
        .join(account_levels, "account", "left")
        .agg(
            array(*segment_counts).alias("segments"),
            count_if("confirmed").alias("all_confirmed"),
        )
        .select(inline("segments"), "all_confirmed")
        .withColumns(
            {
                "hit_rate": try_divide("confirmed", "reviewed"),
                "coverage": try_divide("confirmed", "all_confirmed"),
            }
        )
        .drop("all_confirmed")
    )


def sample_senders_for_review(
    transfers: DataFrame, size: int = 100, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Draw a reproducible stratified sample of up to ``size`` senders per risk level.

    Senders without an alert form their own stratum. Selection is ordered by a seeded hash.
    ``sample_weight`` is the number of senders that each sampled row represents.
    """
    sender_totals = scoring.aggregate_sender_totals(
        scoring.aggregate_sender_days(transfers, rules)
    )
    signals = scoring.apply_thresholds(
        sender_totals, rules.min_band_count, rules.max_per_day
    )
    level = when(scoring.has_signal(), scoring.risk_level(rules)).otherwise(NO_ALERT)
    senders = scoring.with_points(signals, rules).select(
        "account", level.alias("level")
    )

    sampled = top_n_per_key(
        senders, ["level"], [xxhash64(lit(seed), "account"), "account"], size
    )
    level_sizes = senders.groupBy("level").agg(count("*").alias("level_size"))
    weight = col("level_size") / least("level_size", lit(size))
    return sampled.join(broadcast(level_sizes), "level").select(
        "account", "level", "level_size", weight.alias("sample_weight")
    )


def _resolve_exact_amounts(amounts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Resolve each estimate to the ``exact`` amount nearest its ``position`` that rounds to ``found``.

    At most a few hundred amounts round to the same double, which bounds each window partition.
    """
    matching_amount = when(expr("double(amount) = found"), col("amount")).alias("exact")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group", "quantile").orderBy("exact")
    )
    return (
        skew_join(amounts, broadcast_if_small(estimates), "group")
        .filter("double(amount) <= found")
        .groupBy("group", "quantile", "position", matching_amount)
        .count()
        .withColumn("reached", cumulative_count)
        .groupBy("group", "quantile")
        .agg(
            expr(
                "nvl(min(exact) FILTER (WHERE reached >= position), max(exact)) AS exact"
            )
        )
    )


def compute_amount_quantiles(transfers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate amount quantiles per currency and channel.

    Each quantile is an actual amount from the group, with a relative rank error of at most
    ``1 / accuracy``. The sketch stores doubles, so amounts with over 15 digits need a second pass.
    """
    keys = ["currency", "channel"]
    probabilities = array(*map(lit, QUANTILES.values()))
    group_key = to_json(struct(*keys)).alias("group")
    amounts = transfers.filter(col("amount").isNotNull())
    sketches = amounts.groupBy(*keys).agg(
        count("*").alias("txn_count"),
        percentile_approx(col("amount").cast("double"), probabilities, accuracy).alias(
            "sketch"
        ),
    )
    estimates = checkpointed(
        sketches.select(
            *keys,
            "txn_count",
            group_key,
            posexplode("sketch").alias("quantile", "found"),
        )
    )
    target_rank = (get(probabilities, "quantile") * col("txn_count")).alias("position")
    imprecise = estimates.filter("abs(found) >= 1e13").select(
        "group", "quantile", "found", target_rank
    )
    amount = col("found").try_cast(AMOUNT)
    if not imprecise.isEmpty():
        exact_amounts = _resolve_exact_amounts(
            amounts.select(group_key, "amount"), imprecise
        )
        estimates = estimates.join(exact_amounts, ["group", "quantile"], "left")
        amount = coalesce("exact", amount)
    return estimates.groupBy(*keys, "txn_count").agg(
        *[
            F.max(when(col("quantile") == i, amount)).alias(q)
            for i, q in enumerate(QUANTILES)
        ]
    )
