import gzip
import io
import tracemalloc
from base64 import b32encode
from hashlib import sha1
from itertools import repeat

import pytest

from ledgerhound.llm import queries, warc, warc_format
from ledgerhound.llm.corpus import TABLE_SCHEMAS
from tests.builders import make_df, read_rows
from tests.comparison import collect_sorted_rows
from tests.llm.builders import prose, with_clashing_columns, write_corpus


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def expected_records(html_by_page_id: dict, min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in sorted(html_by_page_id.items())
    }
    canonical_ids = {
        data: page_id
        for page_id, data in payloads.items()
        if len(data) >= min_revisit_bytes
    }
    return [
        (page_id, len(data), digest(data))
        + (
            ("response", None)
            if canonical_ids.get(data, page_id) == page_id
            else ("revisit", canonical_ids[data])
        )
        + (True,)
        for page_id, data in payloads.items()
    ]


def test_round_trip_preserves_sample_pages(spark, dirty_dir):
    html_by_page_id = {
        row["page_id"]: row["html"] for row in read_rows(dirty_dir, "pages")
    }
    assert collect_sorted_rows(
        queries.archive_round_trip(spark, dirty_dir)
    ) == expected_records(html_by_page_id)


def test_chunks_have_running_digests_and_reassemble_into_payloads(spark, tmp_path):
    long_html = "żółć " + prose(20_000, 1)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    html_by_page_id = {
        1: long_html,
        2: fake_header,
        3: long_html,
        4: None,
        5: "",
        6: "x" * 1_000,
        -7: long_html,
        8: fake_header,
    }
    rows = [
        (n, None if n == 3 else "http://a.example/x y\r\nPage-ID: 9", html)
        for n, html in html_by_page_id.items()
    ]
    pages_df = with_clashing_columns(
        make_df(spark, TABLE_SCHEMAS["pages"], [*rows, rows[0], (None, "u", long_html)])
    )
    archive_dir = tmp_path / "web archives+"
    page_chunks_df = warc.build_page_chunks(
        pages_df, "2025-01-01T00:00:00Z", min_revisit_bytes=1, chunk_bytes=333
    )
    assert warc.write_archives(
        page_chunks_df, str(archive_dir), archive_bytes=1
    ).count() == len(html_by_page_id)
    with pytest.raises(FileExistsError):
        warc.write_archives(page_chunks_df, str(archive_dir))
    for archive in archive_dir.iterdir():
        record = gzip.decompress(archive.read_bytes())
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: re") and record.endswith(
            b"\r\n\r\n"
        )

    chunks_df = warc.read_archives(
        warc.find_archives(spark, str(archive_dir)), chunk_bytes=500
    )
    assert collect_sorted_rows(
        warc.summarize_archived_pages(chunks_df)
    ) == expected_records(html_by_page_id, min_revisit_bytes=1)
    payloads = {}
    for chunk in chunks_df.orderBy("chunk_no").collect():
        data = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (len(data), digest(data))
        assert len(chunk.data) <= 500
    assert set(payloads.values()) == {
        (html or "").encode() for html in html_by_page_id.values()
    }


def test_large_record_is_streamed_with_bounded_memory():
    archive, size = io.BytesIO(), 2**26
    tracemalloc.start()
    warc_format.write_record(
        archive, {"Content-Length": size}, repeat(bytes(2**16), size // 2**16)
    )
    archive.seek(0)
    bytes_read = sum(
        len(chunk.data) for chunk in warc_format.read_chunks(gzip.open(archive), 2**16)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < size / 20


# These archives are intentionally malformed.
@pytest.mark.parametrize(
    "damaged",
    [b"<html>", b"WARC/1.1\r\nA: b", b"WARC/1.0\r\nContent-Length: 9\r\n\r\nab"],
)
def test_malformed_archive_raises_value_error(damaged):
    with pytest.raises(ValueError, match="record"):
        list(warc_format.read_chunks(io.BytesIO(damaged), 4))


def test_empty_pages_table_returns_no_records(spark, tmp_path):
    assert (
        collect_sorted_rows(queries.archive_round_trip(spark, write_corpus(tmp_path)))
        == []
    )
