"""Join strategies for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from ledgerhound.distributed.partitions import get_shuffle_partitions
from ledgerhound.distributed.scratch import checkpointed, run_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 24


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys in ``fact_df``.

    Spark leaves a hot key in one task if the join shares its partitioning with an adjacent
    aggregation, window or join. Adding the key's hash to the join keys gives this join a
    distinct partitioning, and adjacent operators keep their partial aggregation.
    """
    keys = _normalize_join_keys(on)
    dtypes = [dict(df.dtypes) for df in (fact_df, lookup_df)]
    if mismatched_keys := [key for key in keys if dtypes[0][key] != dtypes[1][key]]:
        raise TypeError(
            f"Join keys {mismatched_keys} differ in type, so equal values would hash apart"
        )
    key_hash = xxhash64(*keys)
    return (
        fact_df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def _checkpoint_with_size(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and estimate the size in bytes of the given non-nested columns."""
    row_bytes = octet_length(concat_ws("", *columns)) + _BYTES_PER_VALUE * len(columns)
    df, metrics = run_with_metrics(checkpointed, df, bytes=F.sum(row_bytes))
    return df, metrics["bytes"] or 0


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its size is within ``limit_bytes``."""
    df, size_bytes = _checkpoint_with_size(df, df.columns)
    return broadcast(df) if size_bytes <= limit_bytes else df


def semi_join(
    fact_df: DataFrame,
    filter_df: DataFrame,
    on: str | Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the rows of ``fact_df`` whose join key appears in ``filter_df``.

    If the keys fit within ``limit_bytes``, they are broadcast to avoid shuffling ``fact_df``.
    Otherwise both sides are shuffled.
    """
    keys = _normalize_join_keys(on)
    keys_df, size_bytes = _checkpoint_with_size(filter_df.select(*keys), keys)
    if size_bytes <= limit_bytes:
        return fact_df.join(broadcast(keys_df), keys, "left_semi")
    return skew_join(fact_df, keys_df.distinct(), keys, "left_semi")


def anti_join(
    fact_df: DataFrame,
    exclude_df: DataFrame,
    key: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return rows whose key is not in ``exclude_df``, broadcasting the keys if small enough."""
    keys_df, size_bytes = _checkpoint_with_size(
        exclude_df.select(key).distinct(), [key]
    )
    if size_bytes <= limit_bytes:
        return fact_df.join(broadcast(keys_df), key, "left_anti")
    return skew_join(fact_df, keys_df, key, "left_anti")


def split_duplicate_candidates(
    df: DataFrame, key: str, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique key and possible duplicates.

    Reads ``df`` three times but shuffles only key hashes. If the duplicate hashes are too large
    to broadcast, splitting would shuffle full rows, so all rows are treated as possible duplicates.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(key))
    duplicate_hashes = (
        hashed_df.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    duplicate_hashes, size_bytes = _checkpoint_with_size(
        duplicate_hashes, ["_key_hash"]
    )
    if size_bytes > limit_bytes:
        return df.limit(0), df
    unique_df, candidates_df = (
        hashed_df.join(broadcast(duplicate_hashes), "_key_hash", how).drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_df, candidates_df


def anti_join_history(
    batch_df: DataFrame,
    history_df: DataFrame,
    key: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the rows of a batch (unique by key) whose key is not in a much larger history.

    An anti-join cannot broadcast its left side. If the batch's keys fit within ``limit_bytes``,
    a broadcast semi-join prefilters the history, which avoids shuffling it in full.
    """
    batch_df, size_bytes = _checkpoint_with_size(batch_df, [key])
    existing_keys = history_df.select(key)
    if size_bytes <= limit_bytes:
        existing_keys = existing_keys.join(
            broadcast(batch_df.select(key)), key, "left_semi"
        )
    return batch_df.join(existing_keys, key, "left_anti")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, block_rows: int = 1_000
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Reads ``right`` twice.

    The cost of a hot key is the product of its row counts, which AQE cannot detect from input
    sizes. Its right rows are therefore salted into blocks, and each block is joined separately.
    """
    block_counts = right.groupBy(on).agg(ceil(count("*") / block_rows).alias("_blocks"))
    salt = pmod(xxhash64(*right.columns), col("_blocks"))
    all_salts = expr("explode(sequence(0L, _blocks - 1))")
    salted_right = (
        skew_join(right, block_counts, on).withColumn("_block", salt).drop("_blocks")
    )
    replicated_left = (
        skew_join(left, block_counts, on)
        .withColumn("_block", all_salts)
        .drop("_blocks")
    )
    return skew_join(replicated_left, salted_right, [on, "_block"]).drop("_block")


def blocked_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = 1_000
) -> DataFrame:
    """Inner join small tables whose keys may have a very large fan-out. Reads both twice.

    Both sides of a hot key are salted into blocks, and each pair of blocks is joined separately.
    The partition count is fixed, since AQE would otherwise coalesce partitions by input size.
    """
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    block_counts = tagged_keys.groupBy(*on).agg(
        expr(f"ceil(count_if(_left) / {block_rows}) AS _rows"),
        expr(f"ceil(count_if(NOT _left) / {block_rows}) AS _columns"),
    )
    block_counts, keys = block_counts.filter("_rows > 0 AND _columns > 0"), [
        "_block_hash",
        "_block",
    ]

    def partition_by_block(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(f"{salt_col}s")).alias(salt_col)
        replicas = expr(f"explode(sequence(0L, {replica_col}s - 1))").alias(replica_col)
        salted_df = skew_join(df, block_counts, on).select(*df.columns, salt, replicas)
        # Pack the keys into a struct: a constant key or a cast in the join would lose the partitioning.
        key_schema = salted_df.select(*on, "_row", "_column").schema
        block = struct(*key_schema.names).cast(key_schema.toNullable())
        salted_df = salted_df.select(
            *df.columns, xxhash64(block).alias(keys[0]), block.alias(keys[1])
        )
        return salted_df.repartition(get_shuffle_partitions(df.sparkSession), *keys)

    salted_right = partition_by_block(right, "_column", "_row").drop(*on).hint("merge")
    joined_df = partition_by_block(left, "_row", "_column").join(salted_right, keys)
    return joined_df.select(*on, *joined_df.drop(*on, *keys).columns)
