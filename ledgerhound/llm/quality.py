"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule scores a text from 0 to 1 and rejects it if the score exceeds a cutoff. Cutoffs are
selected per stratum with "learn then test" (Angelopoulos et al., 2021). The scores are not
fitted to labels, so all labelled documents serve as the holdout set. The implementation uses
only built-in DataFrame functions.
"""

from dataclasses import dataclass
from math import log, log1p
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    lead,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgerhound.distributed.joins import broadcast_if_small, skew_join
from ledgerhound.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    settled,
    extract_words,
)

# Maps each rule to the (numerator, denominator) columns of its score.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
MIN_WORDS = 50
NUM_CUTOFF_LEVELS = 1_000
"""Number of quantisation levels for scores and cutoffs. Scores are rounded up."""

_POOLED_STRATUM = "other"
# These characters make up most of a text but do not affect the symbol, capital or digit counts.
_UNCOUNTED_CHARS_PATTERN = f"[ {ascii_lowercase}]+"


@dataclass(frozen=True)
class CalibrationGuarantee:
    """Statistical guarantee for the cutoffs, covering good documents that pass the base rules."""

    false_rejection: float = 0.1
    """Maximum fraction of these documents rejected by all rules combined, in any stratum."""
    failure: float = 0.05
    """Maximum probability that holdout sampling error lets any stratum exceed that fraction."""
    min_labels: int = 400
    """Strata with fewer good labelled documents are pooled and share one guarantee."""
    rejection_cost: float = 10.0
    """Cost of rejecting a good document relative to keeping a bad one. Ranks the safe cutoffs."""


def _hash_trigrams(words: Column) -> Column:
    """Return sorted trigram keys, with the hash in the high bits and the start in the low bits."""

    def encode_trigram(word: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(word, words[start + 1], words[start + 2]).cast("bigint"), 32
            )
            + start
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, encode_trigram))


def _find_colliding_trigrams(words: Column, trigram_keys: Column) -> Column:
    """Return sorted ``words, start`` structs of trigrams that share a hash. Only these can repeat."""

    def has_collision(key: Column, index: Column) -> Column:
        prev_xor, next_xor = (
            key.bitwiseXOR(get(trigram_keys, index + offset)) for offset in (-1, 1)
        )
        return (shiftright(prev_xor, 32) == 0) | (shiftright(next_xor, 32) == 0)

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        trigram_text = array_join(F.slice(words, start + 1, 3), " ")
        return struct(trigram_text.alias("words"), start.alias("start"))

    return sort_array(transform(F.filter(trigram_keys, has_collision), decode_trigram))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    """Count the word positions covered by duplicate trigrams. ``trigrams`` must be sorted."""

    def is_duplicate(trigram: Column, index: Column) -> Column:
        prev_trigram = get(trigrams, index - 1)
        next_trigram = get(trigrams, index + 1)
        return (trigram.words == prev_trigram.words) | (
            trigram.words == next_trigram.words
        )

    covered_positions = transform(
        F.filter(trigrams, is_duplicate), lambda t: sequence(t.start, t.start + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def compute_text_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Compute the counts used by the rules over each full text, without a shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in trigrams that occur more than once. ``base_failed`` flags texts with fewer
    than 50 words or with over half their words in such trigrams. Null text is treated as empty.
    """
    text, words, lines, counted_chars = map(col, ("text", "words", "lines", "marks"))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(counted_chars, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col("triples")),
        "n_lines": size(lines),
        "n_capitals": regexp_count(counted_chars, lit(r"\p{Lu}")),
        "n_digits": regexp_count(counted_chars, lit(r"\p{Nd}")),
    }
    return (
        docs.select(
            struct("doc_id", *passthrough_cols).alias("row"),
            expr("nvl(text, '') AS text"),
        )
        .withColumn("words", extract_words(text))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("marks", regexp_replace(text, _UNCOUNTED_CHARS_PATTERN, ""))
        .withColumn("hashed", _hash_trigrams(words))
        .withColumn("triples", _find_colliding_trigrams(words, col("hashed")))
        .select(
            "row.*",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
        .withColumn(
            "base_failed",
            expr(f"n_words < {MIN_WORDS} OR 2 * n_repeat_words > n_words"),
        )
    )


def _quantize_rule_scores() -> Column:
    """Return a map column from each rule to its score, rounded up to a cutoff level."""
    entries = (
        f"'{rule}', ({NUM_CUTOFF_LEVELS} * {numerator} + greatest({denominator}, 1) - 1) DIV greatest({denominator}, 1)"
        for rule, (numerator, denominator) in RULES.items()
    )
    return expr(f"map({', '.join(entries)})")


def compute_max_rejections(
    holdout_sizes: DataFrame, risk: float, significance: float
) -> DataFrame:
    """Compute how many of each ``stratum``'s ``n`` good documents a cutoff may reject.

    This is the largest k with P[Binomial(n, risk) <= k] <= significance, using the exact CDF.
    Equivalently, the Clopper-Pearson upper bound for k out of n is at most ``risk``. Strata
    too small to satisfy this even for k = 0 are omitted.
    """
    cumulative_window = Window.partitionBy("stratum").orderBy("k")
    k, n = col("k"), col("n")
    log_pmf_increment = when(k == 0, n * log1p(-risk)).otherwise(
        F.log((n - k + 1) / k) + log(risk) - log1p(-risk)
    )
    return (
        holdout_sizes.withColumn("k", explode(sequence(lit(0), ceil(n * risk))))
        .withColumn("mass", exp(F.sum(log_pmf_increment).over(cumulative_window)))
        .withColumn("p_value", F.sum("mass").over(cumulative_window))
        .filter(col("p_value") <= significance)
        .groupBy("stratum")
        .agg(F.max("k").alias("tolerated"))
    )


def select_cutoffs(
    holdout: DataFrame, guarantee: CalibrationGuarantee = CalibrationGuarantee()
) -> DataFrame:
    """Select ``stratum, rule, cutoff`` from text statistics with ``stratum`` and ``good`` columns.

    The risk is split equally across rules, and the failure probability across all strata and
    rules (Bonferroni correction). Cutoffs within a rule need no further correction: rejections
    increase monotonically as the cutoff decreases, so fixed-sequence testing applies. Of the
    cutoffs that pass, the one with the lowest holdout cost is selected, at the midpoint of the
    two scores it separates. A rule is not applied if no safe cutoff has a positive gain.
    """
    histogram = settled(
        holdout.select(
            "stratum", "good", explode(_quantize_rule_scores()).alias("rule", "level")
        )
        .groupBy("stratum", "rule", "level")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    holdout_sizes = histogram.groupBy("stratum").agg(
        expr(f"sum(good) DIV {len(RULES)} AS n")
    )
    num_tests = len(RULES) * max(holdout_sizes.count(), 1)
    max_rejections = compute_max_rejections(
        holdout_sizes,
        guarantee.false_rejection / len(RULES),
        guarantee.failure / num_tests,
    )
    level_window = Window.partitionBy("stratum", "rule").orderBy("level")
    higher_levels_window = level_window.rowsBetween(1, Window.unboundedFollowing)
    candidates = histogram.select(
        "stratum",
        "rule",
        floor((col("level") + lead("level").over(level_window)) / 2).alias("cutoff"),
        F.sum("good").over(higher_levels_window).alias("good_rejected"),
        F.sum("bad").over(higher_levels_window).alias("bad_rejected"),
    )
    gain = col("bad_rejected") - guarantee.rejection_cost * col("good_rejected")
    return (
        candidates.join(max_rejections, "stratum")
        .filter((col("good_rejected") <= col("tolerated")) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(max_by("cutoff", struct(gain, "cutoff")).alias("cutoff"))
    )


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    by: str = "lang",
    guarantee: CalibrationGuarantee = CalibrationGuarantee(),
) -> DataFrame:
    """Return each document's statistics with ``stratum``, ``broken_rules`` and ``kept`` columns.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other label values are
    ignored, and a document with both labels counts as good. Documents are stratified on the
    ``by`` column, with nulls assigned to the pooled stratum. If there are too few labels, only
    the base rules apply.

    Null and empty texts fail the base rules. Null and duplicate ids are handled as in
    :func:`~ledgerhound.llm.corpus.deduplicate_by_id`, other columns are ignored, and empty
    input produces an empty result. A score equal to its cutoff passes.
    """
    stratum_name = concat(lit(f"{by}="), col(by).cast("string"))
    statistics = settled(
        compute_text_statistics(deduplicate_by_id(docs), stratum_name.alias("name"))
    )
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    holdout = statistics.filter("NOT base_failed").join(
        labels_by_doc.agg(expr("max(quality) = 1 AS good")), "doc_id"
    )
    good_counts = holdout.filter("good").groupBy("name").count()
    large_strata = good_counts.filter(col("count") >= guarantee.min_labels)
    strata = broadcast_if_small(large_strata.selectExpr("name", "name AS stratum"))

    def assign_stratum(df: DataFrame) -> DataFrame:
        return skew_join(df, strata, "name", "left").fillna(
            {"stratum": _POOLED_STRATUM}
        )

    selected_cutoffs = select_cutoffs(assign_stratum(holdout), guarantee)
    cutoffs = broadcast_if_small(
        selected_cutoffs.groupBy("stratum").pivot("rule", list(RULES)).max("cutoff")
    )
    broken_rules = array(
        *(when(_quantize_rule_scores()[rule] > col(rule), rule) for rule in RULES)
    )
    return (
        skew_join(assign_stratum(statistics), cutoffs, "stratum", "left")
        .withColumn("broken_rules", array_compact(broken_rules))
        .select(*statistics.drop("name").columns, "stratum", "broken_rules")
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
    )
