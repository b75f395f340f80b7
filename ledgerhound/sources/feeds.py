"""Read JSON transfer feeds and export the ledger in the same formats."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    try_validate_utf8,
    unix_micros,
    xxhash64,
)

from ledgerhound import schemas
from ledgerhound.distributed.files import list_input_files
from ledgerhound.distributed.joins import broadcast_if_small
from ledgerhound.functions.records import FEED_KEYS
from ledgerhound.functions.times import from_epoch_micros

RECORDS_PER_ARRAY = 20_000
# Each task builds its JSON arrays in memory, so limit it to roughly this many.
_ARRAYS_PER_TASK = 8
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _to_utc_timestamp_ntz(timestamp_col: str) -> Column:
    return from_epoch_micros(unix_micros(timestamp_col))


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON array files as ``file_id, received_at, body``.

    ``file_id`` is the file's path and ``received_at`` is its modification time. ``body`` is
    null if the file is empty or not valid UTF-8.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    scanned_df = files_df.select(
        col("_metadata.file_path").alias("file_id"),
        _to_utc_timestamp_ntz("modificationTime").alias("received_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )
    # Spark lists empty files but does not scan them. Add them back so every file is accounted for.
    listed_df = list_input_files(files_df).toDF("file_id")
    empty_files_df = listed_df.join(
        scanned_df.select("file_id"), "file_id", "left_anti"
    )
    return scanned_df.unionByName(empty_files_df, allowMissingColumns=True)


def read_feed_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet archive of feed files, with one row per file."""
    return spark.read.schema(schemas.FEED_FILES).parquet(location)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder as ``payload``, which is null for invalid UTF-8."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    return lines_df.select(try_validate_utf8("value").alias("payload"))


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON Lines files as ``line_id, received_at, payload``.

    ``line_id`` combines the file path and line number. Large files are split across tasks, so
    a first pass counts the lines in each split.
    """
    lines_df = read_payloads(spark, folder).select(
        "payload",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        _to_utc_timestamp_ntz("_metadata.file_modification_time").alias("received_at"),
        monotonically_increasing_id().alias("serial"),
    )
    split_stats_df = lines_df.groupBy("file", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    offset = F.sum("lines").over(Window.partitionBy("file").orderBy("split")) - col(
        "last"
    )
    offsets_df = broadcast_if_small(
        split_stats_df.select("file", "split", offset.alias("shift"))
    )
    line_id = format_string("%s:%012d", "file", col("serial") + col("shift"))
    with_offsets_df = lines_df.join(offsets_df, ["file", "split"])
    return with_offsets_df.select(line_id.alias("line_id"), "received_at", "payload")


def _transfer_to_json() -> Column:
    fields = [
        col(name).alias(key) for name, key in zip(schemas.TRANSFER_COLUMNS, FEED_KEYS)
    ]
    return to_json(struct(*fields), _JSON_OPTIONS)


def write_feed_lines(transfers_df: DataFrame, folder: str) -> None:
    """Write transfers to a new folder as JSON Lines, preserving null fields and full precision."""
    transfers_df.select(_transfer_to_json()).write.text(folder)


def write_feed_files(
    transfers_df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_ARRAY
) -> None:
    """Write transfers to a new folder as JSON arrays of about ``records_per_file`` records."""
    num_files = max(1, ceil(transfers_df.count() / records_per_file))
    json_records = array_join(collect_list(_transfer_to_json()), ",\n")
    parallelism = transfers_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_files, parallelism), ceil(num_files / _ARRAYS_PER_TASK)
    )
    # Shuffle before serializing to JSON, which makes the rows several times larger.
    bucketed_df = transfers_df.withColumn(
        "file", pmod(xxhash64("txn_id"), lit(num_files))
    )
    body = concat(lit("[\n"), json_records, lit("\n]")).alias("body")
    # Range partitioning never leaves the first partition empty, which would produce an empty file.
    arrays_df = (
        bucketed_df.repartitionByRange(num_partitions, "file").groupBy("file").agg(body)
    )
    arrays_df.select("body").write.option("maxRecordsPerFile", 1).text(folder)
