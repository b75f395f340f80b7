"""Jobs that refresh the score table. Rows are upserted and never deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerhound import schemas
from ledgerhound.operators.ingest import ARRIVAL_ORDER, select_new_transfers
from ledgerhound.operators.scoring import (
    compute_risk_scores,
    compute_scores_for_accounts,
)
from ledgerhound.rules import DEFAULT_RULES, Rules
from ledgerhound.sources.tables import Table, open_existing_table, read_table


def refresh_scores(
    spark: SparkSession, ledger: str, scores: str, rules: Rules = DEFAULT_RULES
) -> int:
    """Score the full ledger, upsert the alerted senders and return their count."""
    ledger_table = open_existing_table(spark, ledger, schemas.TRANSFERS)
    folders = ledger_table.manifest().folders
    new_scores = compute_risk_scores(ledger_table.read_folders(folders), rules)
    metadata = {"scored": folders}
    return (
        Table(spark, scores, schemas.SCORES)
        .upsert(new_scores, "account", metadata)
        .count()
    )


def _senders(transfers: DataFrame) -> DataFrame:
    return transfers.select(col("account_from").alias("account")).distinct()


def _compute_fingerprint(batch: DataFrame) -> str:
    """Return an order-independent content hash of the batch's rows."""
    return str(batch.selectExpr("sum(CAST(xxhash64(*) AS DECIMAL(38, 0)))").first()[0])


def rescore_delivery(
    spark: SparkSession,
    pending: str,
    ledger: str,
    scores: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append a typed batch to the ledger and rescore only the senders of its new transfers.

    The score table's manifest records which ledger folders have been scored, so a failure
    between the two writes is recoverable. If that metadata is missing, the full ledger is scored
    first. Returns the score table, with ``touched`` flagging the senders of the transfers that
    this batch inserted on its first run.
    """
    ledger_table = open_existing_table(spark, ledger, schemas.TRANSFERS)
    score_table = Table(spark, scores, schemas.SCORES)
    if "scored" not in score_table.manifest().notes:
        refresh_scores(spark, ledger, scores, rules)

    batch = read_table(spark, pending, schemas.PENDING_TRANSFERS)
    ledger_table.append(select_new_transfers(ledger_table.read(), batch, ARRIVAL_ORDER))

    folders = ledger_table.manifest().folders
    metadata = score_table.manifest().notes
    scored_folders = set(metadata["scored"])
    folders_by_batch = metadata.get("brought", {})
    batch_id = _compute_fingerprint(batch)
    if unscored_folders := [
        folder for folder in folders if folder not in scored_folders
    ]:
        senders = _senders(ledger_table.read_folders(unscored_folders))
        new_scores = compute_scores_for_accounts(
            ledger_table.read_folders(folders), senders, rules
        )
        folders_by_batch = {batch_id: unscored_folders} | folders_by_batch
        score_table.upsert(
            new_scores, "account", {"scored": folders, "brought": folders_by_batch}
        )

    inserted = ledger_table.read_folders(folders_by_batch.get(batch_id, []))
    affected_senders = _senders(
        inserted.join(batch.select("txn_id").distinct(), "txn_id", "left_semi")
    )
    flagged_scores = score_table.read().join(
        affected_senders.withColumn("touched", lit(True)), "account", "left"
    )
    return flagged_scores.fillna({"touched": False})
