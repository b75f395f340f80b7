"""Detect account id variants that split one account's transfers across several senders."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    nullif,
    regexp_replace,
    translate,
)

from ledgerhound.distributed.joins import semi_join, skew_join
from ledgerhound.distributed.scratch import checkpointed
from ledgerhound.operators.scoring import (
    compute_scores_from_days,
    aggregate_sender_days,
)
from ledgerhound.rules import DEFAULT_RULES, NO_ALERT, Rules


def normalize_account(account: Column | str) -> Column:
    """Remove all whitespace from an account id and upper-case its ASCII letters."""
    return translate(
        regexp_replace(account, r"(?U)\s", ""), ascii_lowercase, ascii_uppercase
    )


def _find_account_variants(transfers: DataFrame) -> DataFrame:
    """Return the account ids that share a canonical form with another id, with their ``txn_count``."""
    party_account = explode(array("account_from", nullif("account_to", "account_from")))
    by_account = transfers.select(party_account.alias("account")).groupBy("account")
    variants = checkpointed(
        by_account.agg(count("*").alias("txn_count")).withColumn(
            "canonical", normalize_account("account")
        )
    )
    variant_counts = variants.groupBy("canonical").agg(count("*").alias("spellings"))
    return skew_join(
        variants,
        variant_counts.filter("spellings > 1 AND canonical <> ''"),
        "canonical",
    )


def find_account_aliases(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each account alias with its own risk score and the merged score of its canonical account."""
    aliases = checkpointed(_find_account_variants(transfers))
    alias_transfers = semi_join(
        transfers, aliases.selectExpr("account AS account_from"), "account_from"
    )
    daily_totals = checkpointed(aggregate_sender_days(alias_transfers, rules))
    merged_daily_totals = (
        daily_totals.withColumn("account", normalize_account("account"))
        .groupBy("account", "txn_date")
        .agg(*[F.sum(name).alias(name) for name in daily_totals.columns[2:]])
    )
    for prefix, join_key, totals in (
        ("own", "account", daily_totals),
        ("merged", "canonical", merged_daily_totals),
    ):
        scores = compute_scores_from_days(totals, rules).drop("signals")
        aliases = skew_join(
            aliases,
            scores.toDF(join_key, f"{prefix}_score", f"{prefix}_level"),
            join_key,
            "left",
        )
        aliases = aliases.fillna({f"{prefix}_score": 0, f"{prefix}_level": NO_ALERT})
    return aliases.select(
        *("account", "canonical", "spellings", "txn_count"),
        *("own_score", "own_level", "merged_score", "merged_level"),
    )
