"""Blocking for pairwise comparisons within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, pmod, when, xxhash64

from ledgerhound.distributed.joins import BROADCAST_LIMIT_BYTES, skew_join

_BYTES_PER_KEY = 96


def assign_comparison_blocks(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    id_cols: Sequence[str],
    row_weight: Column,
    max_keys: int,
) -> DataFrame:
    """Replicate rows so that each probe-target pair with the same key shares exactly one ``block``.

    Each side is hash-partitioned by ``id_cols`` into buckets with a total ``row_weight`` of about
    1, and a block contains one bucket from each side. The ``probing`` column is true for probe
    rows. Keys missing from either side are dropped.

    The key must be an integer column with at most ``max_keys`` distinct values among the probes.
    If that is small enough to broadcast, blocks are assigned without shuffling the rows.
    """
    combined = probes.withColumn("probing", lit(True)).unionByName(
        targets.withColumn("probing", lit(False))
    )
    is_probe = col("probing")
    bucket_counts = combined.groupBy(key).agg(
        ceil(F.sum(when(is_probe, row_weight))).alias("probe_parts"),
        ceil(F.sum(when(~is_probe, row_weight))).alias("target_parts"),
    )
    if max_keys * _BYTES_PER_KEY <= BROADCAST_LIMIT_BYTES:
        bucket_counts = broadcast(bucket_counts)
    own_bucket = pmod(
        xxhash64(*id_cols), expr("if(probing, probe_parts, target_parts)")
    )
    other_bucket = expr(
        "explode(sequence(0L, if(probing, target_parts, probe_parts) - 1))"
    )
    block_id = expr(
        "if(probing, own * target_parts + other, other * target_parts + own)"
    )
    return (
        skew_join(combined, bucket_counts.dropna(), key)
        .select("*", own_bucket.alias("own"), other_bucket.alias("other"))
        .select(*combined.columns, block_id.alias("block"))
    )
