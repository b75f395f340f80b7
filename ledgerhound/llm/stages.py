"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the previous stage's output and the directory containing the other tables. All
but the last preserve their input columns, regardless of column names. Rows with a null id are
dropped, and duplicate ids are resolved by keeping the row with the greatest text. Nulls in
other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ledgerhound.llm.corpus import (
    deduplicate_by_id,
    load,
    repartition_if_needed,
    join_annotations,
)
from ledgerhound.llm.decontamination import detect_contamination
from ledgerhound.llm.lines import remove_repeated_lines
from ledgerhound.llm.minhash import find_near_duplicate_groups
from ledgerhound.llm.quality import evaluate_quality_rules
from ledgerhound.llm.queries import NEAR_DUPLICATE_CONFIG, build_training_sequences


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_annotations(
        deduplicate_by_id(docs), rejected.select("doc_id"), "left_anti"
    ).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    rule_results = evaluate_quality_rules(
        repartition_if_needed(docs), load(spark, data_dir, "labels")
    )
    return _exclude_rejected(docs, rule_results.filter("NOT kept"))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated lines and update ``n_chars``. Drop documents that lose all their words."""
    deduplicated = remove_repeated_lines(repartition_if_needed(docs), drop_emptied=True)
    row = col("row").withField("text", col("text"))
    is_modified = col("n_removed_lines") > 0
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(row["n_chars"])
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Texts with no words are always kept."""
    return _exclude_rejected(
        docs,
        find_near_duplicate_groups(
            repartition_if_needed(docs), NEAR_DUPLICATE_CONFIG
        ).filter("NOT kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with null text are kept."""
    contamination = detect_contamination(
        repartition_if_needed(docs), load(spark, data_dir, "benchmark")
    )
    return _exclude_rejected(docs, contamination.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning the sequence pieces with their token ids."""
    return build_training_sequences(docs)
