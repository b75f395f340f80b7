"""Reports built on the persisted network metrics table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.ordering import sort_by_measures_desc, with_running_totals
from ledgerhound.functions.conditions import is_blind_spot, is_prominent, is_risky
from ledgerhound.functions.money import sum_or_zero
from ledgerhound.graph.metrics import first_matching_role
from ledgerhound.operators.scoring import compute_scores_for_accounts
from ledgerhound.rules import (
    DEFAULT_ROLE_RULES,
    DEFAULT_RULES,
    NO_ALERT,
    UNKNOWN,
    Rules,
)


def compute_role_distribution(metrics: DataFrame) -> DataFrame:
    """Count accounts per observed network role, most common first."""
    role_counts = metrics.groupBy("network_role").agg(count("*").alias("accounts"))
    return sort_by_measures_desc(role_counts, "accounts")


def find_network_blind_spots(metrics: DataFrame) -> DataFrame:
    """Return prominent accounts that had no alert when the metrics were computed."""
    unalerted = metrics.filter(is_prominent() & (col("risk_level") == NO_ALERT))
    return unalerted.select("account", "network_role", "pagerank")


def detect_cross_signal_alerts(
    metrics: DataFrame, transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return prominent accounts that score LOW or have no score on the current ledger."""
    prominent_accounts = metrics.filter(is_prominent())
    return (
        prominent_accounts.join(
            compute_scores_for_accounts(transfers, prominent_accounts, rules),
            "account",
            "left",
        )
        .fillna({"score": 0, "level": UNKNOWN})
        .filter(is_blind_spot())
        .select("account", "score", "level", "network_role", "pagerank", "betweenness")
    )


def _compute_percent_ranks(metrics: DataFrame, measure: str) -> DataFrame:
    """Compute each distinct value's percent rank: the fraction of other rows with a lower value."""
    cumulative_counts = with_running_totals(
        metrics.groupBy(measure).count(), [measure], {"rows": col("count")}
    )
    percent_rank = expr("coalesce(try_divide(rows - count, rows_overall - 1), 0)")
    return cumulative_counts.select(measure, percent_rank.alias(f"{measure}_standing"))


def assign_percentile_roles(
    metrics: DataFrame, min_percent_rank: float = 0.95
) -> DataFrame:
    """Assign network roles by percent rank across all accounts.

    The mean PageRank is 1/N for N accounts, so fixed thresholds classify almost every account in a
    large graph as STANDARD. Here a measure is high if its percent rank reaches ``min_percent_rank``.
    """
    ranked = metrics
    for measure in ("pagerank", "betweenness"):
        ranked = skew_join(ranked, _compute_percent_ranks(metrics, measure), measure)
    has_high_pagerank = col("pagerank_standing") >= min_percent_rank
    role = first_matching_role(
        consolidator=has_high_pagerank,
        distributor=has_high_pagerank,
        hub=col("betweenness_standing") >= min_percent_rank,
        central=has_high_pagerank,
        degree_ratio=DEFAULT_ROLE_RULES.degree_ratio,
    )
    return ranked.select(
        "account",
        "pagerank_standing",
        "betweenness_standing",
        role.alias("relative_role"),
    )


def build_community_risk_profile(
    metrics: DataFrame, scores: DataFrame, edges: DataFrame
) -> DataFrame:
    """Aggregate member risk, internal flow, outflow and inflow for each persisted community.

    Accounts missing from ``metrics`` are treated as external to every community.
    """
    for endpoint in ("src", "dst"):
        membership = metrics.selectExpr(
            f"account AS {endpoint}", f"community_id AS {endpoint}_community"
        )
        edges = skew_join(edges, membership, endpoint, "left")
    flows = edges.selectExpr(
        "src_community <=> dst_community AS internal",
        "weight",
        "stack(2, src_community, true, dst_community, false) AS (community_id, sent)",
    )
    members = metrics.select("account", "community_id").join(scores, "account", "left")
    is_outgoing = col("sent")
    is_internal = col("internal")
    weight = col("weight")
    return (
        members.unionByName(
            flows.filter("community_id IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("community_id")
        .agg(
            count("account").alias("members"),
            count_if(is_risky()).alias("risky_members"),
            F.max("score").alias("max_score"),
            sum_or_zero(when(is_outgoing & is_internal, weight)).alias("internal_flow"),
            sum_or_zero(when(is_outgoing & ~is_internal, weight)).alias("outflow"),
            sum_or_zero(when(~is_outgoing & ~is_internal, weight)).alias("inflow"),
        )
    )
