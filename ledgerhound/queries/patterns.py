"""Queries for laundering patterns not covered by the three sender rules."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.graph.rings import detect_laundering_rings
from ledgerhound.operators import cycles, patterns, similarity
from ledgerhound.sources.dataset import load


def rolling_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect senders that exceed the daily limit in any rolling 24-hour window."""
    return patterns.detect_rolling_velocity_breaches(load(spark, data_dir, "transfers"))


def smurfing_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that receive transfers in the structuring band from several senders."""
    return patterns.detect_smurfing_collectors(load(spark, data_dir, "transfers"))


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers that forward nearly all of an incoming amount within 24 hours."""
    return patterns.detect_pass_through_transfers(load(spark, data_dir, "transfers"))


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfer cycles that return nearly all of a large amount to the originating account."""
    return cycles.find_round_trips(load(spark, data_dir, "transfers"))


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of senders whose recipient sets have high Jaccard similarity."""
    return similarity.find_similar_accounts(load(spark, data_dir, "transfers"))


def laundering_ring_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multi-layer laundering rings and return their source, relay and exit accounts."""
    scores = load(spark, data_dir, "stored_scores")
    return detect_laundering_rings(load(spark, data_dir, "transfers"), scores)
