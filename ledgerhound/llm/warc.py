"""Read and write web archives (WARC) as a table of record chunks.

Each record is a sequence of rows keyed by ``record_id, chunk_no``, so neither the writer nor the
reader holds a whole payload in memory. Executors open the archives directly, at any URI that
``pyarrow.fs`` supports, such as ``file:``, ``hdfs:``, ``s3:`` or ``gs:``.
"""

import io
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    md5,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhound.distributed.files import HadoopFileSystem
from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.partitions import get_shuffle_partitions
from ledgerhound.llm.arrays import iter_text_blocks
from ledgerhound.llm.corpus import deduplicate_by_id, settled
from ledgerhound.llm.warc_format import (
    REVISIT_PROFILE,
    Chunk,
    encode_base32,
    read_chunks,
    write_record,
)

CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_no bigint, is_last boolean, data binary, "
    "bytes_so_far bigint, digest_so_far string, headers map<string, string>"
)
CHUNK_BYTES = 2**16

_PAGE_ID_HEADER = "Page-ID"
_BATCH_BYTES = 2**22
_BYTES_PER_ROW = 1_000

Batches = Iterator[pa.RecordBatch]


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _record_id(page_id_col: str, captured_at: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(" ", lit(captured_at), page_id_col, F.hex("sha1")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def build_page_chunks(
    pages: DataFrame,
    captured_at: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert pages to WARC chunk rows, keeping each record's rows contiguous and in order.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` becomes the response and
    the others become revisits, which store no payload. Spaces and control characters in a URL
    become ``%20``, and a null URL omits the header. Null and duplicate ids are handled as in
    :func:`~ledgerhound.llm.corpus.deduplicate_by_id`, and other columns are ignored.
    """
    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"),
        expr("binary(nvl(html, '')) AS payload"),
    )
    payloads = payloads.selectExpr(
        "*", "unhex(sha1(payload)) AS sha1", "length(payload) AS size"
    )
    # SHA-1 collisions can be crafted, so payloads must also match on a second hash.
    digests = settled(
        payloads.where(col("size") >= min_revisit_bytes).select(
            "page_id", "url", "sha1", xxhash64("payload").alias("check")
        )
    )
    responses = digests.groupBy("sha1", "check").agg(
        F.max(struct("page_id", "url")).alias("first")
    )
    revisits = skew_join(digests, responses, ["sha1", "check"]).where(
        "page_id <> first.page_id"
    )
    records = payloads.join(
        revisits.select("page_id", "first").hint("shuffle_hash"), "page_id", "left"
    )

    is_revisit = col("first").isNotNull()
    last_chunk_sql = (
        f"if(first IS NULL, greatest(length(payload) - 1, 0) DIV {chunk_bytes}, 0)"
    )
    chunk_data_sql = f"substring(payload, int(chunk_no * {chunk_bytes} + 1), if(first IS NULL, {chunk_bytes}, 0))"
    return (
        records.sortWithinPartitions("page_id")
        .withColumn("chunk_no", expr(f"explode(sequence(0L, {last_chunk_sql}))"))
        .select(
            _record_id("page_id", captured_at).alias("record_id"),
            "chunk_no",
            expr(chunk_data_sql).alias("data"),
            *("page_id", "url", "sha1", "size"),
            lit(captured_at).alias("captured_at"),
            when(is_revisit, _record_id("first.page_id", captured_at)).alias(
                "refers_to"
            ),
            col("first.url").alias("refers_to_url"),
        )
    )


def _write_page(sink: io.IOBase, chunks: Iterator[dict]) -> None:
    row = next(chunks)
    is_revisit = row["refers_to"] is not None
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['size']}\r\n\r\n"
    ).encode()
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["captured_at"],
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(row['sha1'])}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": row["refers_to"],
        "WARC-Refers-To-Target-URI": row["refers_to_url"],
        "WARC-Refers-To-Date": row["captured_at"] if is_revisit else None,
        _PAGE_ID_HEADER: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (0 if is_revisit else row["size"]),
    }
    write_record(
        sink,
        warc_headers,
        chain([http_headers, row["data"]], map(itemgetter("data"), chunks)),
    )


def write_archives(
    chunks: DataFrame, output_dir: str, archive_bytes: int = 2**30
) -> DataFrame:
    """Write :func:`build_page_chunks` rows to a new directory and return ``archive, bytes`` per file.

    Each task rolls over to a new file once the current one reaches ``archive_bytes``. Files are
    written under a temporary name and renamed when complete, and a retried task produces the same
    files. Empty input produces no files.
    """
    hadoop_fs = HadoopFileSystem(chunks.sparkSession, output_dir)
    if hadoop_fs.exists(output_dir):
        raise FileExistsError(output_dir)
    hadoop_fs.make_folder(output_dir)
    output_dir = hadoop_fs.absolute(output_dir)

    def write_partition(batches: Batches) -> Batches:
        task_context, (file_system, path) = TaskContext.get(), _resolve_file_system(
            output_dir
        )
        rows = (
            row
            for block in iter_text_blocks(batches, "data")
            for row in block.to_pylist()
        )
        records = (
            record_rows for _, record_rows in groupby(rows, itemgetter("record_id"))
        )
        for file_no, first_record in zip(count(), records):
            file_name = f"pages-{task_context.partitionId():05d}-{file_no:05d}.warc.gz"
            temp_path = f"{path}/_{file_name}.{task_context.taskAttemptId()}"
            with file_system.open_output_stream(
                temp_path, None, buffer_size=2**20
            ) as sink:
                for record in chain([first_record], records):
                    _write_page(sink, record)
                    if (size := sink.tell()) >= archive_bytes:
                        break
            file_system.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch(
                {"archive": [f"{output_dir}/{file_name}"], "bytes": [size]}
            )

    return settled(chunks.mapInArrow(write_partition, "archive string, bytes bigint"))


def find_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``archive`` path of each ``*.warc`` or ``*.warc.gz`` file without reading it."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(input_dir).selectExpr(
        "url_decode(replace(path, '+', '%2B')) AS archive"
    )


def _chunk_to_row(archive: str, chunk: Chunk) -> dict:
    return {
        "archive": basename(archive),
        "record_id": chunk.headers.get("warc-record-id"),
        "chunk_no": chunk.number,
        **chunk._asdict(),
        "headers": chunk.headers if chunk.is_last else None,
    }


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream each ``archive`` into rows of at most ``chunk_bytes`` of payload ``data``.

    Every row carries the running length and base32 SHA-1 of its payload. The ``is_last`` row
    therefore describes the full payload, and also holds the ``headers``, keyed by lower-case name.
    A corrupt or truncated archive raises an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            file_system, path = _resolve_file_system(archive)
            with io.BufferedReader(
                file_system.open_input_stream(path), 2**18
            ) as source:
                for chunk in read_chunks(source, chunk_bytes):
                    rows.append(_chunk_to_row(archive, chunk))
                    if (
                        buffered_bytes := buffered_bytes
                        + len(chunk.data)
                        + _BYTES_PER_ROW
                    ) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    repartitioned = archives.select("archive").repartition(
        get_shuffle_partitions(archives.sparkSession), "archive"
    )
    return repartitioned.mapInArrow(read_partition, CHUNK_SCHEMA)


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Summarise :func:`read_archives` output as one row per response or revisit record.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes actually read. A revisit
    takes them from the response whose page it ``refers_to``; they are null if that response is
    missing. A record is ``intact`` if the digest in its header matches the computed one.
    """
    records = settled(
        chunks.where(
            "is_last AND headers['warc-type'] IN ('response', 'revisit')"
        ).selectExpr(
            f"try_cast(headers['{_PAGE_ID_HEADER.lower()}'] AS bigint) AS page_id",
            "headers['warc-type'] AS record_type",
            "headers['warc-payload-digest'] AS stated_digest",
            "nvl(headers['warc-refers-to'], record_id) AS holder",
            "bytes_so_far",
            "digest_so_far",
        )
    )
    responses = records.where("record_type = 'response'").selectExpr(
        "holder",
        "page_id AS owner",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
    )
    return skew_join(records, responses, "holder", "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', owner, NULL) AS refers_to",
        "nvl(stated_digest = 'sha1:' || payload_digest, false) AS intact",
    )
