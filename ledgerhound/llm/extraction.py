"""Main text extraction from web pages using per-host voting on DOM paths.

Pages on the same site share templates. Each page votes for the path of its highest-scoring
container, and is then extracted using its host's top-voted paths. This corrects pages whose own
best container is wrong, such as a short article above a long, unmarked comment thread.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from ledgerhound.distributed.joins import broadcast_if_small, skew_join
from ledgerhound.distributed.scratch import scratch_scope
from ledgerhound.llm.arrays import iter_text_blocks
from ledgerhound.llm.corpus import settled
from ledgerhound.llm.markup import Page

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"

Batches = Iterator[pa.RecordBatch]


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def _emit_path_votes(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, "html"):
        best_containers = (
            Page(html).best_container() for html in block["html"].to_pylist()
        )
        paths = pa.array([node and node.path for node in best_containers], pa.string())
        yield pa.record_batch({"host": block["host"], "path": paths})


def count_path_votes(pages: DataFrame) -> DataFrame:
    """Count the pages per host that score each path highest, as ``host, path, votes``."""
    valid_pages = pages.select(extract_host(col("url")).alias("host"), "html").dropna()
    page_votes = valid_pages.mapInArrow(
        _emit_path_votes, "host string, path string"
    ).dropna()
    return page_votes.groupBy("host", "path").agg(count("*").alias("votes"))


def select_top_paths(
    votes: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return each host's qualifying ``paths``, newline-separated, by descending votes and then path."""
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    has_enough_votes = col("votes") >= greatest(
        lit(min_votes), min_share * col("total")
    )
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    top_paths = skew_join(votes, totals, "host").filter(has_enough_votes)
    return top_paths.groupBy("host").agg(
        array_join(ranked["path"], "\n").alias("paths")
    )


def _extract_page(html: str | None, winners: str | None) -> tuple[str, str | None]:
    page = Page(html or "")
    candidates = map(page.find, [] if winners is None else winners.split("\n"))
    container = (
        next((node for node in candidates if node and node.prose), None)
        or page.best_container()
    )
    return (page.text(container), container.path) if container else ("", None)


def _extract_batches(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, "html"):
        texts, paths = zip(
            *map(_extract_page, block["html"].to_pylist(), block["paths"].to_pylist())
        )
        extracted = {
            "text": pa.array(texts, pa.string()),
            "path": pa.array(paths, pa.string()),
        }
        yield pa.record_batch(
            {"page_id": block["page_id"], "url": block["url"], **extracted}
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id, url``, main ``text``, and the ``path`` it was extracted from.

    Each page uses the first of its host's top paths that contains non-link text, falling back
    to its own best container. The fallback also applies when the URL is null or has no host.
    HTML character references are decoded and whitespace is collapsed. If the HTML is null or
    has no non-link text, the text is empty and the path is null.

    Rows are not deduplicated by id: each one votes and produces one output row. Other columns
    are ignored, and empty input gives an empty result. Pages are shuffled only if the host
    table's measured size is too large to broadcast, in which case skewed hosts are split.
    """
    with scratch_scope():
        top_paths = broadcast_if_small(
            select_top_paths(settled(count_path_votes(pages)))
        )
    pages_with_host = pages.select(
        col("page_id").cast("bigint"),
        "url",
        "html",
        extract_host(col("url")).alias("host"),
    )
    joined = skew_join(pages_with_host, top_paths, "host", "left")
    return joined.mapInArrow(
        _extract_batches, "page_id bigint, url string, text string, path string"
    )
