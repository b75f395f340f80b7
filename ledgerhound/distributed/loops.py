"""Spark sessions with static query plans for iterative algorithms.

Adaptive query execution (AQE) replans after every shuffle, and checkpointing its result loses the
output partitioning. Algorithms that handle their own skew gain nothing from it. With AQE disabled,
each iteration is one job, and state that is already partitioned is not shuffled again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def create_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session on the same cluster with fixed shuffle partitions and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    # An isolated session has its own class loader, which makes executors recompile every step.
    session.conf.set("spark.sql.artifact.isolation.enabled", "false")
    session.conf.set("spark.sql.codegen.useIdInClassName", "false")
    # Each iteration's inputs are materialized, so inferred filters would only add planning time.
    session.conf.set("spark.sql.constraintPropagation.enabled", "false")
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` so that subsequent operations are planned with ``session``'s configuration."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return session.range(1).select(*null_columns).limit(0).union(df)
