"""Queries that run the corpus operators with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from ledgerhound.distributed.scratch import new_scratch_path
from ledgerhound.llm import warc
from ledgerhound.llm.corpus import load, repartition_if_needed
from ledgerhound.llm.decontamination import detect_contamination
from ledgerhound.llm.extraction import extract_main_text
from ledgerhound.llm.language import fit_language_model, identify_languages
from ledgerhound.llm.lines import remove_repeated_lines
from ledgerhound.llm.minhash import find_near_duplicate_groups
from ledgerhound.llm.packing import Encoder, pack_documents
from ledgerhound.llm.passages import remove_repeated_passages
from ledgerhound.llm.quality import evaluate_quality_rules
from ledgerhound.llm.signatures import SimilarityConfig
from ledgerhound.llm.toxicity import fit_toxicity_model, score_toxicity

NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=85)
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(load(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    """Return a predicate for the 25% holdout split, whose labels must not be used in training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a digest of the matched item ids."""
    contamination = detect_contamination(
        _load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", "n_items", digest, "contaminated", "n_near_items"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = _load_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~_is_holdout())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout documents."""
    docs = _load_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    return remove_repeated_passages(_load_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and rule results, with per-language cutoffs."""
    rule_results = evaluate_quality_rules(
        _load_documents(spark, data_dir), load(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return rule_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "stratum", broken_rules
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    return remove_repeated_lines(_load_documents(spark, data_dir)).drop("row")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(
        _load_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences, with a checksum of each piece's token ids.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    encoder = Encoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
        by_word=True,
    )
    return pack_documents(docs, encoder, EOS_TOKEN_ID).select(
        *("doc_id", "start", "length", crc32("token_ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "token_ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_training_sequences(load(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(
        repartition_if_needed(load(spark, data_dir, "pages"), "page_id")
    )
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "path"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in shared scratch storage and summarise what is read back."""
    chunks = warc.build_page_chunks(
        load(spark, data_dir, "pages"), UNKNOWN_CAPTURE_TIME
    )
    archives = warc.write_archives(chunks, new_scratch_path(spark, "archives"))
    return warc.summarize_archived_pages(warc.read_archives(archives))
