"""Builders for small test corpora. All texts and pages are synthetic."""

from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerhound.llm.corpus import TABLE_SCHEMAS
from ledgerhound.sources.dataset import get_table_path
from tests.builders import make_df, read_rows, write_table
from tests.comparison import sort_rows

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row count line line_no lines words term position start end label group kept name key score "
    "stratum first host path paths payload size originals n_lines _key_hash"
).split()


def prose(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiobdlmnr")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(" "), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def make_documents_df(
    spark: SparkSession, texts: dict[int, str | None], untidy: bool = True
) -> DataFrame:
    """Build a documents DataFrame from ``{doc_id: text}``, plus null and clashing columns.

    If ``untidy``, also add a row with a null id, a duplicate of the first row, and a row with the
    first id and a null text. These must not affect the output of operators that deduplicate by id.
    """
    rows = list(texts.items())
    if untidy and rows:
        rows += [rows[0], (rows[0][0], None), (None, rows[0][1])]
    return with_clashing_columns(make_df(spark, TABLE_SCHEMAS["documents"], rows))


def read_sample_texts(data_dir: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def write_corpus(data_dir: Path, **tables) -> str:
    """Write the given tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(get_table_path(str(data_dir), name), schema, tables.get(name, []))
    return str(data_dir)


def run_reference_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the corpus in ``data_dir``; return column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        return result.columns, sort_rows(result.fetchall())
