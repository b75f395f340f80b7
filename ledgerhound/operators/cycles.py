"""Detect round trips: large amounts that return almost in full to their origin in 2-4 transfers.

A naive forward traversal would join every incoming transfer of a high-degree account with every
outgoing one. Instead, each cycle is built from its highest-degree account, the pivot, by joining
an outbound and an inbound path of at most two legs each (after Chiba and Nishizeki, 1985). An
account is therefore only traversed for a pivot that ranks higher by degree. Legs are joined on
coarse time and amount buckets, and the exact conditions are checked once a cycle is closed.
"""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    struct,
    zip_with,
)

from ledgerhound.distributed.concurrency import run_concurrently
from ledgerhound.distributed.joins import blocked_join, skew_join
from ledgerhound.distributed.scratch import scratch_scope, stored
from ledgerhound.functions.conditions import is_between_distinct_accounts
from ledgerhound.functions.times import to_interval, to_micros
from ledgerhound.operators.episodes import time_bucket

_MAX_LEGS = 4


@dataclass(frozen=True)
class RoundTripRules:
    """Minimum first-leg amount, minimum share of it in later legs, and maximum gap between legs."""

    min_amount: int = 50_000
    min_share: Decimal = Decimal("0.97")
    max_stop: timedelta = timedelta(hours=24)


DEFAULT_ROUND_TRIP_RULES = RoundTripRules()


def _flag_connected_legs(legs: DataFrame, rules: RoundTripRules) -> DataFrame:
    """Flag legs with a successor (``continued``) or predecessor (``continuing``) within ``max_stop``.

    Time buckets are ``max_stop`` wide, so an account's min and max timestamps in two adjacent
    buckets give an exact result without a pairwise self-join of the legs.
    """
    max_gap = to_interval(rules.max_stop)
    for flag, join_key, neighbor_key, step in (
        ("continued", "dst", "src", 1),
        ("continuing", "src", "dst", -1),
    ):
        bucket_bounds = legs.groupBy(
            col(neighbor_key).alias(join_key), "currency", "time_cell"
        ).agg(array(F.min("ts"), F.max("ts")).alias("times"))
        neighbor_times = (
            bucket_bounds.withColumn(
                "time_cell", expr(f"explode(array(time_cell, time_cell - {step}))")
            )
            .groupBy(join_key, "currency", "time_cell")
            .agg(flatten(collect_list("times")).alias("times"))
        )
        gaps = expr(f"transform(times, time -> (time - ts) * {step})")
        has_neighbor = exists(gaps, lambda gap: (gap > max_gap * 0) & (gap <= max_gap))
        legs = skew_join(
            legs, neighbor_times, [join_key, "currency", "time_cell"], "left"
        )
        legs = stored(
            legs.withColumn(flag, coalesce(has_neighbor, lit(False))).drop("times")
        )
    return legs


def _get_candidate_legs(transfers: DataFrame, rules: RoundTripRules) -> DataFrame:
    """Return the transfers that could be part of a round trip, with the degree of each endpoint.

    Both endpoints must send and receive large amounts. ``size`` is the log amount, scaled so that
    the legs of one round trip differ by less than 0.5.
    """
    is_large = col("amount") >= rules.min_amount * rules.min_share
    log_amount_range = max(-log(rules.min_share), 1e-6)
    bucket_width = max(rules.max_stop, timedelta(microseconds=1))
    eligible = transfers.filter(is_between_distinct_accounts() & is_large).dropna(
        subset=["ts", "currency"]
    )
    legs = eligible.select(
        col("account_from").alias("src"),
        col("account_to").alias("dst"),
        "currency",
        "ts",
        call_function(
            "div", time_bucket(bucket_width), lit(to_micros(bucket_width))
        ).alias("time_cell"),
        (F.log("amount") / (2.02 * log_amount_range)).alias("size"),
        array(struct("ts", "txn_id", "account_from", "amount")).alias("path"),
    )
    legs = _flag_connected_legs(stored(legs), rules).filter("continued OR continuing")
    degrees = (
        legs.selectExpr("stack(2, src, true, dst, false) AS (account, sending)")
        .groupBy("account")
        .agg(count("*").alias("legs"), count_if("sending").alias("sent"))
        .filter("0 < sent AND sent < legs")
        .select("account", struct("legs", "account"))
    )
    for endpoint in ("src", "dst"):
        legs = skew_join(legs, degrees.toDF(endpoint, f"{endpoint}_traffic"), endpoint)
    return stored(legs)


def _join_nearby_paths(
    left: DataFrame, right: DataFrame, on: list[str], offsets_expr: str
) -> DataFrame:
    """Join paths of similar amount at the given time bucket offsets; the right path becomes ``other``."""
    left = left.withColumn("ahead", expr(f"explode({offsets_expr})")).withColumn(
        "size_cell", expr("explode(array(floor(size - 0.5), floor(size - 0.5) + 1))")
    )
    left = left.selectExpr("* EXCEPT (ahead)", "time_cell + ahead AS cell")
    right = right.selectExpr(
        "* EXCEPT (time_cell, size, path)",
        "time_cell AS cell",
        "floor(size) AS size_cell",
        "path AS other",
    )
    return blocked_join(left, right, [*on, "currency", "cell", "size_cell"]).drop(
        "cell", "size_cell"
    )


def _is_within_max_stop(prev_leg: Column, leg: Column, rules: RoundTripRules) -> Column:
    return (leg["ts"] > prev_leg["ts"]) & (
        leg["ts"] <= prev_leg["ts"] + to_interval(rules.max_stop)
    )


def _retains_amount(leg: Column, first_leg: Column, rules: RoundTripRules) -> Column:
    initial_amount = first_leg["amount"]
    return (initial_amount >= rules.min_amount) & leg["amount"].between(
        initial_amount * rules.min_share, initial_amount
    )


def _can_precede(prefix_col: str, suffix_col: str, rules: RoundTripRules) -> Column:
    """Check whether one path can precede another, mid-trip or wrapping from the last leg to the first."""
    last_leg = element_at(prefix_col, -1)
    next_leg = element_at(suffix_col, 1)
    wraps_around = (next_leg["ts"] < last_leg["ts"]) & _retains_amount(
        last_leg, next_leg, rules
    )
    return _is_within_max_stop(last_leg, next_leg, rules) | wraps_around


def _build_half_paths(
    legs: DataFrame, rules: RoundTripRules, outward: bool
) -> DataFrame:
    """Build one- and two-leg paths from or to a ``pivot``, visiting only accounts ranked lower by degree."""
    near_end, far_end = ("src", "dst") if outward else ("dst", "src")
    prefix_col, suffix_col = ("path", "other") if outward else ("other", "path")
    common_cols = ["currency", "time_cell", "size", "path"]
    one_hop = legs.filter(f"{near_end}_traffic > {far_end}_traffic").selectExpr(
        f"{near_end} AS pivot",
        f"{near_end}_traffic AS pivot_traffic",
        f"{far_end} AS meeting",
        *common_cols,
    )
    next_hops = legs.selectExpr(
        f"{near_end} AS via",
        f"{far_end} AS meeting",
        f"{far_end}_traffic",
        *common_cols,
    )
    max_pivot_degrees = one_hop.groupBy(expr("meeting AS via")).agg(
        expr("max(pivot_traffic) AS limit")
    )
    next_hops = (
        skew_join(next_hops, max_pivot_degrees, "via")
        .filter(f"{far_end}_traffic < limit")
        .drop("limit")
    )
    # The next leg is at most one bucket later, unless it is the trip's first leg, several buckets earlier.
    offsets_expr = (
        f"sequence({1 - _MAX_LEGS}, 1)" if outward else f"sequence(-1, {_MAX_LEGS - 1})"
    )
    two_hop = (
        _join_nearby_paths(
            one_hop.withColumnRenamed("meeting", "via"),
            next_hops,
            ["via"],
            offsets_expr,
        )
        .filter(
            expr(f"pivot_traffic > {far_end}_traffic")
            & _can_precede(prefix_col, suffix_col, rules)
        )
        .withColumn("path", concat(prefix_col, suffix_col))
    )
    return stored(one_hop.union(two_hop.select(*one_hop.columns)).drop("pivot_traffic"))


def _is_round_trip(path: Column, rules: RoundTripRules) -> Column:
    def is_valid_hop(prev_leg: Column, leg: Column) -> Column:
        return leg.isNull() | (
            _is_within_max_stop(prev_leg, leg, rules)
            & _retains_amount(leg, path[0], rules)
        )

    all_hops_valid = array_min(
        zip_with(path, F.slice(path, 2, _MAX_LEGS), is_valid_hop)
    )
    return all_hops_valid & (size(array_distinct(path["account_from"])) == size(path))


def find_round_trips(
    transfers: DataFrame, rules: RoundTripRules = DEFAULT_ROUND_TRIP_RULES
) -> DataFrame:
    """Find all single-currency round trips through distinct senders, with transfer ids joined by ``>``."""
    with scratch_scope() as retain:
        legs = _get_candidate_legs(transfers, rules)
        path_tasks = [
            partial(_build_half_paths, legs, rules, outward)
            for outward in (True, False)
        ]
        outbound, inbound = map(
            retain, run_concurrently(legs.sparkSession, *path_tasks)
        )
    # Require the outbound path to be at least as long as the inbound one to avoid duplicate three-leg cycles.
    inbound_length = explode(sequence(lit(1), size("path")))
    outbound = outbound.withColumn("legs_back", inbound_length)
    inbound = inbound.withColumn("legs_back", size("path"))
    offsets_expr = "sequence(1 - size(path) - legs_back, size(path) + legs_back - 1)"
    start_index_expr = "int(array_position(cycle.ts, array_min(cycle.ts)))"
    rotated_cycle_expr = f"slice(concat(cycle, cycle), {start_index_expr}, size(cycle))"
    return (
        _join_nearby_paths(
            outbound, inbound, ["pivot", "meeting", "legs_back"], offsets_expr
        )
        .filter(
            _can_precede("path", "other", rules) & _can_precede("other", "path", rules)
        )
        .selectExpr("concat(path, other) AS cycle")
        # explode() stops the optimizer from inlining the rotation into every predicate of the filter.
        .selectExpr(f"explode(array({rotated_cycle_expr})) AS path")
        .filter(_is_round_trip(col("path"), rules))
        .selectExpr(
            "array_join(path.txn_id, '>') AS txn_path",
            "path[0].account_from AS origin",
            "size(path) AS legs",
            "path[0].ts AS start_ts",
            "element_at(path, -1).ts AS end_ts",
            "path[0].amount AS amount_out",
            "element_at(path, -1).amount AS amount_back",
        )
    )
