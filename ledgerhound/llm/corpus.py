"""Corpus table schemas and DataFrame utilities shared by the operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    desc,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    struct,
    to_json,
    translate,
    when,
)

from ledgerhound.distributed.ordering import first_per_key
from ledgerhound.distributed.scratch import stored
from ledgerhound.sources.dataset import get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def repartition_if_needed(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition across all cores if there are too few input files to use half of them."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if 0 < 2 * len(rows.inputFiles()) < num_cores
        else rows
    )


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ID, as required by operators that compare rows with each other.

    Rows with a null ID cannot be referenced and are dropped. Among duplicates, the row with the
    greatest ``content_col`` value is kept. Content is shuffled only if duplicate IDs exist.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    order_by = [desc(f"row.{content_col}"), to_json("row")]
    return first_per_key(_pack_row_struct(rows, key), [key], order_by).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that Python tasks expect."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def _pack_row_struct(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(key, struct("*").alias("row"))


def join_annotations(
    rows: DataFrame, annotations: DataFrame, how: str = "left", key: str = "doc_id"
) -> DataFrame:
    """Join narrow annotations to wide rows by ID, using a hash join to avoid sorting the wide side.

    The original columns are nested in the ``row`` struct to prevent name collisions.
    """
    return _pack_row_struct(rows, key).join(annotations.hint("shuffle_hash"), key, how)


def settled(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage and immediately clean up their shuffle files.

    The shuffle files are about as large as the corpus and would otherwise accumulate across
    steps until garbage collection triggers their removal.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stored(rows)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class _PickleByValue:
    """Wrapper that pickles a value with its class definition, which a plain broadcast omits."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model, which each Python worker loads once and reuses across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, uppercase, uppercase.lower())
    )


def extract_words(text: Column) -> Column:
    """Split text into an array of words. Null produces an empty array."""
    normalized = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")
