"""Case handover job: publish a SAR draft and a full statement for each HIGH or MEDIUM account."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    lower,
    sort_array,
    substring_index,
)

from ledgerhound import schemas
from ledgerhound.distributed.concurrency import run_concurrently
from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.ordering import with_running_total_per_key
from ledgerhound.functions.text import format_template
from ledgerhound.operators import cases
from ledgerhound.operators.statements import build_account_statements
from ledgerhound.sources import drafts
from ledgerhound.sources.outputs import Output
from ledgerhound.sources.tables import read_table


def _assign_draft_filenames(candidates: DataFrame) -> DataFrame:
    """Assign each account a ``draft_file``, numbering case-insensitive collisions from ``-2``."""
    stems = candidates.select("account", lower(drafts.file_stem()).alias("folded"))
    numbered = with_running_total_per_key(
        stems, ["folded"], ["account"], lit(1), "number"
    )
    suffix = expr("IF(number > 1, '-' || number, '')")
    filename = format_template(
        "{stem}{suffix}.txt", stem=drafts.file_stem(), suffix=suffix
    )
    return numbered.select("account", filename.alias("draft_file"))


def _read_statements(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.STATEMENTS).parquet(f"{folder}/statements")


def _read_case_index(spark: SparkSession, folder: str) -> DataFrame:
    statement_files = (
        _read_statements(spark, folder)
        .selectExpr("account", "'statements/' || _metadata.file_name AS file")
        .distinct()
        .groupBy("account")
        .agg(sort_array(collect_list("file")).alias("statement_files"))
    )
    index = (
        drafts.read_index(spark, folder)
        .drop("filename")
        .join(statement_files, "account", "left")
    )
    return index.withColumn("draft_file", substring_index("draft", "/", -1))


def hand_over_cases(
    spark: SparkSession, ledger: str, scores: str, output: str, run_time: datetime
) -> DataFrame:
    """Publish a draft file and a statement for each HIGH or MEDIUM account.

    Both are built from the same ledger snapshot and replace the previous output. Returns the
    ``cases`` table, which lists each account's ``draft`` path and the ``statement_files`` that
    contain its statement lines.
    """
    candidates = cases.select_case_candidates(read_table(spark, scores, schemas.SCORES))
    transfers = read_table(spark, ledger, schemas.TRANSFERS)
    with Output(spark, output).replacement() as folder:

        def write_drafts() -> None:
            rendered_drafts = cases.render_case_drafts(transfers, candidates, run_time)
            named_drafts = rendered_drafts.join(
                _assign_draft_filenames(candidates), "account"
            )
            drafts.write_drafts(named_drafts, folder, col("draft_file"))

        def write_statements() -> None:
            build_account_statements(transfers, candidates).write.parquet(
                f"{folder}/statements"
            )

        run_concurrently(spark, write_drafts, write_statements)
        _read_case_index(spark, folder).write.parquet(f"{folder}/cases")
    return spark.read.parquet(f"{folder}/cases")


def read_handover(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest statements joined with each account's ``draft_file``.

    An account with no transfers gets a single row with null statement columns.
    """
    folder = Output(spark, output).current_folder()
    index = spark.read.parquet(f"{folder}/cases")
    statements = _read_statements(spark, folder)
    inactive = index.filter("statement_files IS NULL").select("account", "draft_file")
    active = skew_join(statements, index.select(*inactive.columns), "account")
    return inactive.unionByName(active, allowMissingColumns=True)
