"""Detect benchmark passages in a training corpus using a positional inverted index.

The index records the positions of each term. A phrase search starts from the rarest term: each
of its postings, minus the term's offset in the phrase, gives a candidate start position, which is
verified against the postings of the other terms. Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    unhex,
)

from ledgerhound.distributed.joins import many_to_many_join, semi_join, skew_join
from ledgerhound.distributed.scratch import scratch_scope
from ledgerhound.llm.corpus import ascii_lower, deduplicate_by_id, settled

# A term is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
TERM_PATTERN = "[a-zA-Z0-9\x80-\U0010ffff]+"
END_MARKER = ""
"""Sentinel term appended to every document, so that its position equals the document length."""


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(TERM_PATTERN), 0)


def build_positional_index(
    docs: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Build the postings ``term, doc_id, position`` for full texts, to be stored and searched.

    If the phrases are known in advance, pass their ``vocabulary`` to index only those terms.
    """
    exploded_terms = posexplode(
        array_append(_extract_terms(col("text")), END_MARKER)
    ).alias("position", "term")
    postings = docs.select("doc_id", exploded_terms).withColumn(
        "term", ascii_lower(col("term"))
    )
    if vocabulary is not None:
        end_marker_df = docs.sparkSession.range(1).select(lit(END_MARKER))
        indexed_terms = vocabulary.select("term").union(end_marker_df).distinct()
        postings = semi_join(postings, indexed_terms, "term")
    return postings.select("term", "doc_id", "position")


def build_benchmark_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return each item's sliding windows of ``window_size`` terms as ``item_id, phrase_id, terms``.

    An item shorter than the window produces one window, and an item without terms produces none.
    """
    return (
        items.select("item_id", _extract_terms(ascii_lower(col("text"))).alias("terms"))
        .withColumn(
            "first",
            expr(f"explode(sequence(1, greatest(size(terms) - {window_size} + 1, 1)))"),
        )
        .selectExpr("item_id", f"slice(terms, first, {window_size}) AS terms")
        .filter("size(terms) > 0")
        .withColumn("phrase_id", unhex(md5(array_join("terms", " "))))
    )


def _rank_terms_by_rarity(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Return each phrase's terms with their ``offset`` and corpus ``rarity`` rank (1 is rarest)."""
    terms = phrases.dropDuplicates(["phrase_id"]).select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    terms_with_counts = skew_join(terms, index.groupBy("term").count(), "term", "left")
    return terms_with_counts.withColumn(
        "rarity", row_number().over(rarity_window)
    ).drop("count")


def _match_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return postings within ``slop`` of a term's expected position, with their ``distance``.

    Positions are bucketed for the range join, so that a term that is frequent in a document is
    never paired with all of that document's candidate starts.
    """
    bucket_width = 2 * slop + 1
    buckets = f"sequence(floor((expected - {slop}) / {bucket_width}), floor((expected + {slop}) / {bucket_width}))"
    expected_positions = (
        skew_join(candidates, terms, "phrase_id")
        .withColumn("expected", col("start") + col("offset"))
        .withColumn("stretch", explode(expr(buckets)))
    )
    bucketed_postings = postings.withColumn(
        "stretch", floor(col("position") / bucket_width)
    )
    return (
        expected_positions.join(bucketed_postings, ["doc_id", "stretch", "term"])
        .withColumn("distance", F.abs(col("position") - col("expected")))
        .filter(col("distance") <= slop)
    )


def find_phrase_matches(
    index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Search a materialized index for the phrases ``phrase_id, terms``.

    Returns ``phrase_id, doc_id, start, length, displacement``. In a match, every term is at most
    ``displacement`` words from its expected position, anchored on the rarest term. Displacement
    is 0 for an exact match and up to ``slop`` for a proximity match, in which one word may match
    two identical terms. If terms are equally rare, the earliest is the anchor.
    """
    match_keys = ["phrase_id", "doc_id", "start"]
    terms = settled(_rank_terms_by_rarity(phrases, index))
    rare_postings = settled(semi_join(index, terms.filter("rarity <= 2"), "term"))
    anchor_terms = terms.filter("rarity = 1").select("term", "phrase_id", "offset")
    anchor_matches = many_to_many_join(rare_postings, anchor_terms, "term").selectExpr(
        "phrase_id", "doc_id", "position - offset AS start"
    )
    second_rarest = terms.filter("rarity = least(2, length)")
    candidates = settled(
        _match_postings(anchor_matches, second_rarest, rare_postings, slop)
        .select(*match_keys)
        .distinct()
    )
    candidate_postings = semi_join(
        index, candidates.select("doc_id").distinct(), "doc_id"
    )
    return (
        _match_postings(candidates, terms, candidate_postings, slop)
        .groupBy(*match_keys, "length", "offset")
        .agg(F.min("distance").alias("distance"))
        .groupBy(*match_keys, "length")
        .agg(count("*").alias("found"), F.max("distance").alias("displacement"))
        .filter("found = length")
        .drop("found")
    )


def _count_matched_words(exact_matches: DataFrame) -> DataFrame:
    """Count the words in each document that are covered by at least one match."""
    end = col("start") + col("length")
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        end - greatest("start", F.max(end).over(preceding_window)), lit(0)
    )
    return (
        exact_matches.withColumn("fresh", newly_covered)
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"))
    )


def _aggregate_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document's exactly matched ``items`` and its count of proximity-only items."""
    min_displacement = F.min("displacement").alias("displacement")
    phrase_items = (
        windows.selectExpr("phrase_id", "CAST(item_id AS string) AS item")
        .dropna()
        .distinct()
    )
    return (
        many_to_many_join(
            matches.groupBy("doc_id", "phrase_id").agg(min_displacement),
            phrase_items,
            "phrase_id",
        )
        .groupBy("doc_id", "item")
        .agg(min_displacement)
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_list(item) FILTER (WHERE displacement = 0)) AS items"
            ),
            expr("count_if(displacement > 0) AS n_near_items"),
        )
    )


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_size: int = 13,
    slop: int = 2,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with the benchmark items ``item_id, text``.

    ``n_hit`` counts the words covered by an exact match of an item window. A document is
    ``contaminated`` if ``n_hit`` is nonzero and at least ``min_percent`` percent of ``n_words``.
    ``items`` lists the IDs of the ``n_items`` exactly matched items, sorted as strings.
    ``n_near_items`` counts additional items with only proximity matches, such as reworded quotes;
    these do not count as contamination.

    Null and empty texts have no words. Items with a null ID count toward ``n_hit`` but are not
    listed, and rows with the same item ID are treated as one item. Null and duplicate document IDs
    are handled by :func:`~ledgerhound.llm.corpus.deduplicate_by_id`, and other columns are ignored.
    An empty benchmark produces no matches, and an empty corpus produces an empty result.
    """
    with scratch_scope() as persist_result:
        windows = settled(build_benchmark_windows(items, window_size))
        vocabulary = windows.select(explode("terms").alias("term"))
        index = settled(build_positional_index(deduplicate_by_id(docs), vocabulary))
        matches = settled(find_phrase_matches(index, windows, slop))
        return persist_result(
            index.filter(col("term") == END_MARKER)
            .join(
                _count_matched_words(matches.filter("displacement = 0")),
                "doc_id",
                "left",
            )
            .join(_aggregate_matched_items(matches, windows), "doc_id", "left")
            .selectExpr(
                "doc_id",
                "bigint(position) AS n_words",
                "nvl(n_hit, 0) AS n_hit",
                "bigint(nvl(array_size(items), 0)) AS n_items",
                "nvl(items, array()) AS items",
                f"nvl(100 * n_hit >= {min_percent} * bigint(position), false) AS contaminated",
                "nvl(n_near_items, 0) AS n_near_items",
            )
        )
