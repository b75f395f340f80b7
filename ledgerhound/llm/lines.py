"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

A line's tokens are its distinct words after ASCII lowercasing. Lines are ordered by document
id and then by line number. Matches are found with an exact set-similarity join, using the
filters in :mod:`ledgerhound.llm.set_filters`.

A single match is enough to remove a line, so each line is first checked against its two most
likely candidates, and only unresolved lines are checked against more. This avoids generating
all pairs within a large group of similar lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.scratch import run_with_metrics, scratch_scope
from ledgerhound.llm import set_filters
from ledgerhound.llm.arrays import iter_text_blocks, rebatch_by_group
from ledgerhound.llm.blocking import assign_comparison_blocks
from ledgerhound.llm.corpus import (
    WORD_PATTERN,
    ascii_lower,
    deduplicate_by_id,
    settled,
    select_id_and_text,
    join_annotations,
    extract_words,
)

_LINE_KEY = ["doc_id", "line_no"]
_CELLS_PER_PAGE = 2**14
_CANDIDATE_GROWTH_FACTOR = 64

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LineDedupConfig:
    """Matching and performance settings. Only the threshold affects the result."""

    threshold: float = 0.8
    """Minimum Jaccard similarity for two lines to match."""
    rarity_bits: int = 22
    """Tokens are counted in a hash table of ``2**rarity_bits`` cells, broadcast as one byte each."""
    list_rows: int = 2_000
    """A token's posting list is sharded if it may exceed this many rows."""

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, to avoid floating-point rounding errors."""
        return Fraction(self.threshold).limit_denominator(10_000)


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` containing a word, with its first ``doc_id, line_no``."""
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return (
        lines.filter(col("line").rlike(WORD_PATTERN))
        .groupBy(xxhash64("line"), "line")
        .agg(F.min(struct(*_LINE_KEY)).alias("first"))
        .select("first.*", "line")
    )


def _build_rarity_table(lines: DataFrame, num_cells: int) -> np.ndarray:
    """Return the log-scaled token count of each hash cell across all lines."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(num_cells, np.int64)
        for block in iter_text_blocks(batches, "line"):
            _, tokens = set_filters.tokenize_lines(block["line"])
            np.add.at(counts, set_filters.rarity_cells(tokens, num_cells), 1)
        pages = counts.reshape(-1, min(num_cells, _CELLS_PER_PAGE))
        nonzero_indices = [np.flatnonzero(page).astype(np.int16) for page in pages]
        nonzero_counts = [
            page[indices] for page, indices in zip(pages, nonzero_indices)
        ]
        yield pa.record_batch(
            {
                "page": range(len(pages)),
                "places": nonzero_indices,
                "counts": nonzero_counts,
            }
        )

    def merge_counts(key: tuple[pa.Scalar], batches: Batches) -> Batches:
        totals = np.zeros(min(num_cells, _CELLS_PER_PAGE), np.int64)
        for batch in batches:
            np.add.at(
                totals,
                *(batch[name].flatten().to_numpy() for name in ("places", "counts")),
            )
        levels = np.ceil(
            set_filters.RARITY_STEPS_PER_DOUBLING * np.log2(np.maximum(totals, 1))
        )
        packed = np.minimum(levels, 255).astype(np.uint8).tobytes()
        yield pa.record_batch({"page": [key[0].as_py()], "levels": [packed]})

    partial_counts = lines.select("line").mapInArrow(
        count_tokens, "page bigint, places array<smallint>, counts array<bigint>"
    )
    pages = (
        partial_counts.groupBy("page")
        .applyInArrow(merge_counts, "page bigint, levels binary")
        .collect()
    )
    return np.frombuffer(
        b"".join(page.levels for page in sorted(pages)) or bytes(num_cells), np.uint8
    )


def _build_postings(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    rarity_table = _build_rarity_table(lines, 2**config.rarity_bits)
    rarity_broadcast = lines.sparkSession.sparkContext.broadcast(rarity_table)
    threshold = config.fraction
    list_rows = config.list_rows

    def emit_postings(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, "line"):
            yield from set_filters.build_prefix_postings(
                block, rarity_broadcast.value, threshold, list_rows
            )

    return lines.mapInArrow(
        emit_postings, f"{set_filters.POSTING_SCHEMA}, shard bigint"
    )


def _partition_postings(postings: DataFrame) -> DataFrame:
    """Co-locate each shard's postings. Sorting on one integer key, ``list``, lets Spark use radix sort."""
    shards = postings.repartition("token", "shard")
    return shards.withColumn("list", xxhash64("token", "shard")).sortWithinPartitions(
        "list"
    )


def _search_candidates(
    posting_lists: DataFrame, threshold: Fraction, max_candidates: int
) -> DataFrame:
    def search_batches(batches: Batches) -> Batches:
        for postings in rebatch_by_group(batches, ["list"]):
            yield set_filters.search_posting_lists(
                postings.drop_columns("list"), threshold, max_candidates
            )

    return settled(
        posting_lists.mapInArrow(search_batches, set_filters.SEARCH_RESULT_SCHEMA)
    )


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of lines that meet the threshold with a candidate, comparing the actual words."""
    pairs = candidates.select(
        struct(*_LINE_KEY).alias("later"), explode("earlier").alias("earlier")
    )
    texts = lines.select(struct(*_LINE_KEY), "line")
    pairs = (
        pairs.repartition("later").distinct().join(texts.toDF("later", "one"), "later")
    )
    pairs = skew_join(pairs, texts.toDF("earlier", "other"), "earlier")
    left = extract_words(col("one"))
    right = extract_words(col("other"))
    overlap = size(array_intersect(left, right))
    union = size(array_union(left, right))
    is_similar = threshold.denominator * overlap.cast(
        "long"
    ) >= threshold.numerator * union.cast("long")
    return pairs.filter(is_similar).select("later.*")


def find_original_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Find the numbers of the lines that match no earlier line. Document ids must be unique.

    Returns ``doc_id, originals``. Line numbers are zero-based, and lines without words are omitted.
    """
    threshold, max_candidates = config.fraction, 2
    with scratch_scope() as keep:
        lines = settled(_first_occurrences(select_id_and_text(docs)))
        postings = _partition_postings(_build_postings(lines, config))
        candidates = _search_candidates(
            postings.selectExpr("*", "true AS probing", "shard > 0 AS partial"),
            threshold,
            max_candidates,
        )
        targets = candidates.drop("unfinished", "earlier")
        candidate_keys = candidates.select(
            inline(array_append("earlier", struct(*_LINE_KEY)))
        ).distinct()
        texts = lines.join(candidate_keys.hint("shuffle_hash"), _LINE_KEY, "left_semi")
        texts, duplicate_dfs = (
            settled(texts.withColumn("line", ascii_lower(col("line")))),
            [],
        )
        while True:
            duplicate_dfs.append(
                settled(_verify_candidates(candidates, texts, threshold))
            )
            unfinished = candidates.filter("unfinished").select(*targets.columns)
            unresolved = unfinished.join(duplicate_dfs[-1], _LINE_KEY, "left_anti")
            unresolved, metrics = run_with_metrics(settled, unresolved, rows=count("*"))
            if not metrics["rows"]:
                break
            max_candidates *= _CANDIDATE_GROWTH_FACTOR
            load_fraction = lit(1 / config.list_rows)
            blocks = assign_comparison_blocks(
                unresolved, targets, "token", _LINE_KEY, load_fraction, metrics["rows"]
            )
            postings = blocks.selectExpr(
                *targets.columns, "block AS shard", "probing", "false AS partial"
            )
            candidates = _search_candidates(
                _partition_postings(postings), threshold, max_candidates
            )
        originals = lines.join(
            reduce(DataFrame.union, duplicate_dfs), _LINE_KEY, "left_anti"
        )
        return keep(
            settled(
                originals.groupBy("doc_id").agg(
                    collect_list("line_no").alias("originals")
                )
            )
        )


def remove_repeated_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line, even one that is itself removed.

    Also returns ``n_lines``, ``n_removed_lines``, the zero-based ``removed_lines``, and all
    input columns in the struct ``row``. Lines are split on ``\\n``. Lines without words never
    match and are retained. Null text stays null and, like empty text, has zero lines.
    With ``drop_emptied``, documents that lose all their words are dropped.

    Null and duplicate ids are handled as in :func:`~ledgerhound.llm.corpus.deduplicate_by_id`,
    and empty input gives an empty result.
    """
    docs = deduplicate_by_id(docs)
    annotated = join_annotations(docs, find_original_lines(docs, config))
    if drop_emptied:
        # A filter on the output text would be pushed down and re-split the input text for every line.
        has_words = coalesce("row.text", lit("")).rlike(WORD_PATTERN)
        annotated = annotated.filter(col("originals").isNotNull() | ~has_words)
    lines = col("lines")
    originals = coalesce("originals", array())
    line_numbers = transform(lines, lambda _, i: i)
    blank_lines = F.filter(
        array_except(line_numbers, originals), lambda i: ~lines[i].rlike(WORD_PATTERN)
    )
    retained_lines = sort_array(concat(originals, blank_lines))
    text = array_join(transform("staying", lambda i: lines[i]), "\n")
    return (
        annotated.withColumn(
            "lines", expr("if(row.text <> '', split(row.text, '\\n'), array())")
        )
        .withColumn("staying", retained_lines)
        .select(
            "doc_id",
            when(col("row.text").isNotNull(), text).alias("text"),
            size(lines).cast("bigint").alias("n_lines"),
            (size(lines) - size("staying")).cast("bigint").alias("n_removed_lines"),
            array_except(line_numbers, "staying").alias("removed_lines"),
            "row",
        )
    )
