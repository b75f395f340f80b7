"""Access to the bank's tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.distributed.scratch import new_scratch_path
from ledgerhound.sources.tables import Table

TABLES = {
    "transfers": schemas.TRANSFERS,
    "pending_transfers": schemas.PENDING_TRANSFERS,
    "feed_files": schemas.FEED_FILES,
    "feed_lines": schemas.FEED_LINES,
    "stored_scores": schemas.SCORES,
    "stored_metrics": schemas.METRICS,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "case_decisions": schemas.CASE_DECISIONS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def create_working_copy(spark: SparkSession, data_dir: str, table_name: str) -> Table:
    """Create a scratch copy of a table that can be modified without affecting the source."""
    table = Table(spark, new_scratch_path(spark, table_name), TABLES[table_name])
    return table.start_from(get_table_path(data_dir, table_name))
