"""SparkSession builders with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins on account numbers rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Graph algorithms checkpoint every few iterations; let Spark clean up obsolete checkpoints.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Graph iterations repeat the same plan, so cache its generated code to avoid recompiling.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the history, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master and resource settings to ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgerhound")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def build_local_session(
    cores: int, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for small datasets."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            **(conf or {}),
        }
    )
