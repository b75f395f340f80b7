"""Read and write draft reports as named UTF-8 text files with a Parquet index.

Executors write the files, sharded across at most 256 folders. Readers look up paths in the index,
so no directory listing is needed.
"""

from collections.abc import Iterator
from posixpath import dirname

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    sha2,
    substring,
)

from ledgerhound.distributed.files import HadoopFileSystem
from ledgerhound.distributed.task_files import resolve_file_system
from ledgerhound.schemas import parse_column_types
from ledgerhound.sources.tables import create_empty_df

INDEX_SCHEMA = "account string, score int, level string, reference string, filename string, draft string"

Batches = Iterator[pa.RecordBatch]


def file_stem() -> Column:
    """Return the file name prefix for ``account``. It is safe on any file system, but not unique."""
    sanitized_account = regexp_replace(substring("account", 1, 20), "[^A-Za-z0-9]", "_")
    return concat(lit("SAR_DRAFT_"), sanitized_account)


def write_drafts(
    drafts_df: DataFrame, folder: str, filename: Column | None = None
) -> None:
    """Write each row's ``content`` to a file in a new folder, along with an ``index`` table.

    The index stores each file's relative path in ``draft``. ``filename`` must be unique per
    account. By default it ends in a hash of the account.
    """
    folder = HadoopFileSystem(drafts_df.sparkSession, folder).absolute(folder)
    account_hash = sha2("account", 256)
    if filename is None:
        filename = format_string("%s-%s.txt", file_stem(), account_hash.substr(1, 32))

    def write_partition(batches: Batches) -> Batches:
        fs, root = resolve_file_system(folder)
        for batch in batches:
            for draft_path, content in zip(
                batch["draft"].to_pylist(), batch["content"].to_pylist()
            ):
                fs.create_dir(shard_dir := dirname(f"{root}/{draft_path}"))
                # Use a temporary path, since another attempt of this task may be writing the same file.
                temp_path = f"{shard_dir}/_{TaskContext.get().taskAttemptId()}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.encode())
                fs.move(temp_path, f"{root}/{draft_path}")
            yield batch.drop_columns("content")

    with_paths_df = drafts_df.withColumn(
        "draft", concat_ws("/", lit("texts"), account_hash.substr(1, 2), filename)
    )
    index_df = with_paths_df.select(
        *parse_column_types(INDEX_SCHEMA), "content"
    ).mapInArrow(write_partition, INDEX_SCHEMA)
    index_df.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str | None) -> DataFrame:
    """Read the draft index. It is empty if ``folder`` is ``None``, meaning the run wrote no drafts."""
    return (
        spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
        if folder
        else create_empty_df(spark, INDEX_SCHEMA)
    )


def read_drafts(spark: SparkSession, folder: str | None) -> DataFrame:
    """Read the draft index and load each account's file into a ``content`` column."""
    location = folder and HadoopFileSystem(spark, folder).absolute(folder)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            (fs, root), contents = resolve_file_system(location), []
            for draft_path in batch["draft"].to_pylist():
                with fs.open_input_stream(f"{root}/{draft_path}") as file:
                    contents.append(file.read())
            yield batch.append_column("content", pa.array(contents, pa.string()))

    return (
        read_index(spark, folder)
        .mapInArrow(read_partition, f"{INDEX_SCHEMA}, content string")
        .drop("draft")
    )
