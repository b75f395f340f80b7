"""Cluster senders into peer groups with similar behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from ledgerhound.functions.conditions import has_sender
from ledgerhound.models.clustering import (
    centres,
    clustered,
    length,
    offsets,
    standardised,
)

FEATURES = {
    "transfers": "count(*)",
    "volume": "coalesce(sum(abs(amount)), 0)",
    "payees": "count(DISTINCT account_to)",
    "countries": "count(DISTINCT country)",
}


def assign_peer_groups(
    transfers: DataFrame, num_groups: int = 8, seed: int = 0
) -> DataFrame:
    """Return each sender's ``peer_group`` and its ``distance`` from that group's centroid.

    Senders are clustered on the log-transformed, standardised :data:`FEATURES`.
    """
    sender_features = (
        transfers.filter(has_sender())
        .groupBy(col("account_from").alias("account"))
        .agg(
            *[expr(f"log1p({agg_sql}) AS {name}") for name, agg_sql in FEATURES.items()]
        )
    )
    assignments = clustered(
        standardised(sender_features, list(FEATURES)), num_groups, seed
    )
    centroids = centres(assignments, len(FEATURES))
    return assignments.join(broadcast(centroids), "cluster").select(
        "account",
        col("cluster").alias("peer_group"),
        length(offsets(col("centre"))).alias("distance"),
    )
