"""Detect money-laundering rings made up of sources, layers of relays and exits.

A relay is identified by flow conservation rather than by matching individual transfers: within
a short episode (a session of account activity) it forwards nearly everything it received. This
also holds when funds are split or merged, and for accounts with legitimate activity at other
times. Episodes connected by transfers form a ring, so an account can belong to several rings.
Sources and exits do not connect rings, so a popular exchange cannot merge them all into one.
"""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    expr,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.scratch import scratch_scope, stored
from ledgerhound.functions.conditions import is_between_distinct_accounts, is_risky
from ledgerhound.functions.money import sum_or_zero
from ledgerhound.functions.times import to_interval
from ledgerhound.graph.adjacency import Adjacency
from ledgerhound.graph.components import find_connected_components
from ledgerhound.graph.propagation import propagate_minimum
from ledgerhound.operators.episodes import (
    aggregate_fragments,
    time_bucket,
    assign_episodes,
)
from ledgerhound.rules import NO_ALERT


@dataclass(frozen=True)
class RingRules:
    """Thresholds for detecting relays and rings."""

    # Inactivity gap after which an account's episode ends.
    quiet_gap: timedelta = timedelta(hours=48)
    longest_episode: timedelta = timedelta(days=10)
    # Small payments can obscure a busy account's episode boundaries, so episodes are computed
    # twice: over all transfers, and over transfers of at least this amount.
    large_amount: int = 2_000
    # Minimum fraction of its inflow that a relay must forward.
    min_share: Decimal = Decimal("0.9")
    # Minimum number of consecutive relays. Must be at least 2.
    min_layers: int = 3
    # Minimum total inflow to a ring, regardless of how many transfers it is split into.
    min_inflow: int = 2_000


DEFAULT_RING_RULES = RingRules()


def _find_payout_episodes(edges: DataFrame, rules: RingRules) -> DataFrame:
    """Return the buckets and total ``sent`` of each short episode that starts with an inflow."""
    keys = ["account", "currency", "floor"]
    events = (
        edges.selectExpr("*", "stack(2, src, true, dst, false) AS (account, paying)")
        .selectExpr(
            "*", f"explode(array_distinct(array(0, {rules.large_amount}))) AS floor"
        )
        .filter("amount >= floor")
    )
    payment_aggs = {
        "sent": expr("sum(amount) FILTER (WHERE paying)"),
        "first_sent": expr("min(ts) FILTER (WHERE paying)"),
        "last_sent": expr("max(ts) FILTER (WHERE paying)"),
    }
    fragments = assign_episodes(
        aggregate_fragments(events, keys, rules.quiet_gap, payment_aggs),
        keys,
        rules.quiet_gap,
    )
    episode_window = Window.partitionBy(*keys, "episode")
    episode_start = col("episode")
    episodes = fragments.select(
        *keys,
        "episode",
        "bucket",
        F.sum("sent").over(episode_window).alias("sent"),
        F.min("first_sent").over(episode_window).alias("first_sent"),
        F.max("last_sent").over(episode_window).alias("last_sent"),
    )
    is_short = col("last_sent") <= episode_start + to_interval(rules.longest_episode)
    return episodes.filter((col("first_sent") > episode_start) & is_short)


def _relay_buckets(edges: DataFrame, rules: RingRules) -> DataFrame:
    """Return the one or two ``relays`` active in each ``account, currency, bucket``.

    A relay is an episode that forwards its inflow. Funds received after the last outgoing payment,
    such as at the end of a cycle, are excluded. The relay computed over all transfers sorts first.
    """
    episodes = stored(_find_payout_episodes(edges, rules))
    bucket_keys = ["account", "currency", "bucket"]
    episode_keys = ["account", "currency", "episode", "floor"]
    received = col("received")
    balanced_episodes = (
        skew_join(edges.withColumnRenamed("dst", "account"), episodes, bucket_keys)
        .filter("ts < last_sent AND amount >= floor")
        .groupBy(*episode_keys, "sent")
        .agg(F.sum("amount").alias("received"))
        .filter(col("sent").between(received * rules.min_share, received))
    )
    relay = struct("floor", "last_sent", to_json(struct(*episode_keys)).alias("name"))
    relays_by_bucket = episodes.join(
        balanced_episodes, episode_keys, "left_semi"
    ).groupBy(*bucket_keys)
    return relays_by_bucket.agg(sort_array(collect_list(relay)).alias("relays"))


def _ring_transfers(transfers: DataFrame, rules: RingRules) -> DataFrame:
    """Return transfers with a relay at either end, identified by ``src_relay`` and ``dst_relay``.

    If a relay's large transfers balance on their own, its small payments to non-relay accounts
    are treated as routine spending and filtered out.
    """
    edges = (
        transfers.filter(is_between_distinct_accounts() & (col("amount") > 0))
        .selectExpr(
            "account_from AS src", "account_to AS dst", "currency", "ts", "amount"
        )
        .dropna()
        .withColumn("bucket", time_bucket(rules.quiet_gap))
    )
    relay_buckets = stored(_relay_buckets(edges, rules))
    for endpoint, comparison_op in (("src", "<="), ("dst", "<")):
        matching_relays = (
            f"filter(relays, r -> amount >= r.floor AND ts {comparison_op} r.last_sent)"
        )
        join_keys = [endpoint, "currency", "bucket"]
        edges = (
            skew_join(
                edges,
                relay_buckets.withColumnRenamed("account", endpoint),
                join_keys,
                "left",
            )
            .withColumn(f"{endpoint}_relay", expr(f"get({matching_relays}, 0).name"))
            .withColumnRenamed("relays", f"{endpoint}_relays")
        )
    is_routine_spending = (
        "dst_relay IS NULL AND exists(src_relays, r -> amount < r.floor)"
    )
    edges = edges.filter(f"({is_routine_spending}) IS NOT TRUE").drop(
        "src_relays", "dst_relays"
    )
    return edges.dropna(how="all", subset=["src_relay", "dst_relay"]).drop("bucket")


def _assign_relay_layers(edges: DataFrame) -> DataFrame:
    """Assign each ``relay`` its ``ring`` and its ``layer`` on the longest path from a source.

    Transfers along a path must be in time order, and path length is capped at the ring size.
    """
    relay_edges = edges.selectExpr(
        "src_relay AS src", "dst_relay AS dst", "ts"
    ).dropna()
    components = stored(
        find_connected_components(relay_edges).toDF("relay", "ring", "size")
    )
    inflows_by_relay = edges.filter("src_relay IS NULL").groupBy(
        expr("dst_relay AS id")
    )
    arrivals = inflows_by_relay.agg(lit(1).alias("layer"), F.min("ts").alias("value"))
    with Adjacency(
        stored(
            skew_join(relay_edges, components.selectExpr("relay AS src", "size"), "src")
        )
    ) as adjacency:

        def expand_frontier(state: DataFrame) -> DataFrame:
            next_edges = adjacency.follow(state.filter("fresh")).filter(
                "ts > value AND layer < size"
            )
            return next_edges.selectExpr(
                "dst AS id", "layer + 1 AS layer", "ts AS value"
            )

        arrivals = propagate_minimum(arrivals, expand_frontier, keys=("id", "layer"))
    layers = arrivals.groupBy(expr("id AS relay")).agg(F.max("layer").alias("layer"))
    return components.drop("size").join(layers, "relay")


def _aggregate_ring_members(edges: DataFrame, relays: DataFrame) -> DataFrame:
    """Aggregate the transfers to and from each ring's relays by account and role."""
    keyed_edges = edges.withColumn("relay", coalesce("src_relay", "dst_relay"))
    endpoints = skew_join(keyed_edges, relays, "relay").selectExpr(
        "ring",
        "ts",
        """stack(2,
            src, nvl2(src_relay, 'RELAY', 'SOURCE'), nvl2(src_relay, layer, 0), NULL, amount,
            dst, nvl2(dst_relay, 'RELAY', 'EXIT'), nvl2(dst_relay, 1, layer + 1), amount, NULL
        ) AS (account, role, layer, received, sent)""",
    )
    return endpoints.groupBy("ring", "account", "role").agg(
        F.max("layer").alias("layer"),
        sum_or_zero("received").alias("received"),
        sum_or_zero("sent").alias("sent"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _summarize_rings(members: DataFrame, rules: RingRules) -> DataFrame:
    rings = members.groupBy("ring").agg(
        expr("min(account) FILTER (WHERE role = 'RELAY') AS smallest"),
        F.min("first_ts").alias("start"),
        expr("max(layer) FILTER (WHERE role = 'RELAY') AS ring_layers"),
        sum_or_zero(expr("IF(role = 'SOURCE', sent, NULL)")).alias("ring_inflow"),
        count_distinct(when(is_risky("risk_level"), col("account"))).alias(
            "ring_risky_members"
        ),
    )
    ring_number = row_number().over(
        Window.partitionBy("smallest").orderBy("start", "ring")
    )
    return (
        rings.filter(
            f"ring_layers >= {rules.min_layers} AND ring_inflow >= {rules.min_inflow}"
        )
        .withColumn("ring_id", concat_ws(" #", "smallest", nullif(ring_number, lit(1))))
        .drop("smallest", "start")
    )


def detect_laundering_rings(
    transfers: DataFrame, scores: DataFrame, rules: RingRules = DEFAULT_RING_RULES
) -> DataFrame:
    """Return one row per ring, account and role (SOURCE, RELAY or EXIT).

    The ring ID is the smallest relay account ID, suffixed with `` #2`` and so on for that
    account's later rings. Each row contains the member's layer, amounts received and sent within
    the ring, first and last timestamps and stored risk level. The ring's relay layer count, total
    inflow and risky member count are repeated on every row.
    """
    with scratch_scope() as persist_result:
        edges = stored(_ring_transfers(transfers, rules))
        members = _aggregate_ring_members(edges, _assign_relay_layers(edges))
        risk_levels = scores.selectExpr("account", "level AS risk_level")
        scored = persist_result(
            skew_join(members, risk_levels, "account", "left").fillna(
                {"risk_level": NO_ALERT}
            )
        )
    ring_members = skew_join(scored, _summarize_rings(scored, rules), "ring")
    return ring_members.selectExpr("ring_id", "* EXCEPT (ring, ring_id)")
