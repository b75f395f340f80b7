"""Near-duplicate document clustering using an inverted index join on MinHash coordinates.

Each document is indexed under every (coordinate, value) pair of its signature. Two signatures
with enough collisions must share a posting in their prefix, which holds their rarest postings.
Posting lists with the same smallest document id form a *cell* and are merged in one task, which
verifies candidates against the full shingle sets and emits only a spanning forest of the matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.ordering import first_per_key
from ledgerhound.distributed.scratch import run_with_metrics, scratch_scope
from ledgerhound.llm.arrays import to_list_array, iter_text_blocks
from ledgerhound.llm.blocking import assign_comparison_blocks
from ledgerhound.llm.corpus import deduplicate_by_id, settled, select_id_and_text
from ledgerhound.llm.signatures import SimilarityConfig, link_similar_documents

_SHINGLES_PER_SLOT = 1_500


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's ``n_shingles``, 128-bit shingle set ``fingerprint``, and ``signature``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = list(config.shingle_sets(block["text"]))
            minhashes = pa.array(config.signatures(shingle_sets).ravel())
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": to_list_array(
                        minhashes, np.full(len(shingle_sets), config.coordinates)
                    ),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, signature array<bigint>"
    )
    return docs.mapInArrow(sketch_batches, schema)


def _assign_cells(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Group each document's prefix coordinates by cell, returning ``cell, doc_id, prefix``.

    Postings unique to one document are the rarest, so they count towards the prefix length but
    need no posting list. For most documents, the prefix contains only such postings.
    """
    postings = sketches.select(
        "doc_id", posexplode("signature").alias("place", "value")
    )
    posting_lists = postings.groupBy("value", "place").agg(
        count("*").alias("length"), F.min("doc_id").alias("cell")
    )
    return (
        skew_join(postings, posting_lists.filter("length > 1"), ["value", "place"])
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("length", "place", "cell"))).alias("shared")
        )
        .filter(size("shared") >= min_collisions)
        .select(
            "doc_id", inline(F.slice("shared", 1, size("shared") - min_collisions + 1))
        )
        .groupBy("doc_id", "cell")
        .agg(collect_list("place").alias("prefix"))
    )


def _block_load_fraction(docs_per_block: int) -> Column:
    return greatest(col("n_shingles") / _SHINGLES_PER_SLOT, lit(1)) / docs_per_block


def _find_similarity_edges(
    blocks: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    min_collisions = config.min_collisions

    def find_block_edges(members: pa.Table) -> pa.Table:
        return link_similar_documents(members, config, min_collisions)

    members = blocks.select("cell", "block", "doc_id", "component", "prefix", "probing")
    grouped = members.join(texts, "doc_id").groupBy("cell", "block")
    return settled(grouped.applyInArrow(find_block_edges, "src bigint, dst bigint"))


def _build_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each cell into ``blocks``, replicating an eighth of each to its parent block.

    The blocks form a binary tree, so the overlap connects a dense cluster of any size in one pass.
    """
    own_block = pmod(xxhash64("doc_id", "cell"), col("blocks"))
    replica_block = when(
        pmod(F.hash("doc_id"), lit(8)) == 0, floor(own_block / 2)
    ).otherwise(own_block)
    blocks = members.withColumn(
        "block", explode(array_distinct(array(own_block, replica_block)))
    )
    return blocks.selectExpr("*", "doc_id AS component", "true AS probing")


def _build_cross_component_blocks(
    members: DataFrame, labels: DataFrame, docs_per_block: int
) -> DataFrame:
    """Build blocks that compare each member outside its cell's largest component with the whole cell."""
    labelled = members.join(labels, "doc_id", "left").selectExpr(
        "cell", "doc_id", "prefix", "n_shingles", "nvl(component, doc_id) AS component"
    )
    labelled, metrics = run_with_metrics(settled, labelled, rows=count("*"))
    component_sizes = labelled.groupBy("cell", "component").count()
    largest = component_sizes.groupBy("cell").agg(
        expr("max_by(component, (count, component)) AS component")
    )
    probes = skew_join(labelled, largest, ["cell", "component"], "left_anti")
    load_fraction = _block_load_fraction(docs_per_block)
    return assign_comparison_blocks(
        probes, labelled, "cell", ["doc_id"], load_fraction, metrics["rows"]
    )


def find_duplicate_components(similarity_edges: DataFrame) -> DataFrame:
    """Find connected components as ``doc_id, component``, omitting each component's smallest id.

    Alternates large-star and small-star steps until the ``src, dst`` edges form stars rooted at
    the smallest ids (Kiveris et al., 2014). A chain converges in a logarithmic number of steps.
    """
    edges = similarity_edges.selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    while True:
        edges = settled(edges.filter("src <> dst").distinct())
        symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        nodes = symmetric_edges.groupBy("src").agg(
            expr("min(least(src, dst)) AS least"), expr("count(*) AS degree")
        )
        nodes, metrics = run_with_metrics(
            settled, nodes, inner=expr("count_if(least < src AND degree > 1)")
        )
        if not metrics["inner"]:
            return edges.toDF("doc_id", "component")
        large_star = skew_join(edges, nodes.selectExpr("src AS dst", "least"), "dst")
        roots = large_star.groupBy("src").agg(F.min("least").alias("root"))
        edges = skew_join(large_star, roots, "src").selectExpr(
            "stack(2, src, root, least, root) AS (src, dst)"
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    docs_per_block: int = 256,
) -> DataFrame:
    """Cluster near duplicates, returning each document's ``n_shingles``, ``component_id`` and ``kept``.

    Shingles are word n-grams after ASCII lowercasing. A component's id is its smallest document
    id, and only that document is marked as kept. Documents with identical shingle sets are
    deduplicated before the join. Cells with more than ``docs_per_block`` documents (fewer if
    the documents are long) are split into blocks without losing any matches.

    Null texts and texts without words have no shingles and match nothing. Null and duplicate
    ids are handled as in :func:`~ledgerhound.llm.corpus.deduplicate_by_id`, other columns
    are ignored, and empty input gives an empty result.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    with scratch_scope() as keep:
        sketches = settled(_compute_sketches(docs, config))
        unique_sketches = settled(
            first_per_key(
                sketches.filter("n_shingles > 0"), ["fingerprint"], ["doc_id"]
            )
        )
        members = _assign_cells(unique_sketches, config.min_collisions)
        members = settled(
            members.join(unique_sketches.select("doc_id", "n_shingles"), "doc_id")
        )
        cell_stats = members.groupBy("cell").agg(
            count("*").alias("size"),
            ceil(F.sum(_block_load_fraction(docs_per_block))).alias("blocks"),
        )
        members = skew_join(members, cell_stats.filter("size > 1"), "cell")
        members, cell_stats = run_with_metrics(
            settled, members, split=expr("count_if(blocks > 1)")
        )
        candidate_ids = members.select("doc_id").hint("shuffle_hash")
        texts = settled(docs.join(candidate_ids, "doc_id", "left_semi"))

        labels = find_duplicate_components(
            _find_similarity_edges(_build_overlapping_blocks(members), texts, config)
        )
        if cell_stats["split"]:
            blocks = _build_cross_component_blocks(
                members.filter("blocks > 1"), labels, docs_per_block
            )
            labels = find_duplicate_components(
                _find_similarity_edges(blocks, texts, config).union(labels)
            )

        groups = unique_sketches.join(labels, "doc_id", "left").selectExpr(
            "fingerprint", "nvl(component, doc_id) AS component"
        )
        return keep(
            skew_join(sketches, groups, "fingerprint", "left")
            .selectExpr(
                "doc_id", "n_shingles", "nvl(component, doc_id) AS component_id"
            )
            .selectExpr("*", "doc_id = component_id AS kept")
        )
