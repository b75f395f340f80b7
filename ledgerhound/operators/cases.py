"""Generate draft suspicious activity reports for all risky accounts in one set-based job."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc_nulls_last,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)

from ledgerhound.distributed.joins import semi_join
from ledgerhound.distributed.ordering import top_n_per_key
from ledgerhound.functions.money import format_money
from ledgerhound.functions.text import format_template
from ledgerhound.functions.times import to_calendar_day, format_timestamp_minutes
from ledgerhound.operators import case_text
from ledgerhound.rules import RISKY_LEVELS
from ledgerhound.schemas import TOTAL

_CODE_LIST_COLUMNS = {
    "currencies": "currency",
    "countries": "country",
    "channels": "channel",
}


def select_case_candidates(
    scores: DataFrame, levels: Sequence[str] = RISKY_LEVELS
) -> DataFrame:
    """Filter the scores to accounts whose risk level requires a draft report."""
    return scores.filter(col("level").isin(*levels))


def get_outgoing_transfers(transfers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all transfers sent by the candidates, suspicious or not, with the sender as ``account``."""
    keyed_by_sender = transfers.withColumnRenamed("account_from", "account")
    return semi_join(keyed_by_sender, candidates, "account")


def compute_case_statistics(outgoing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Aggregate :func:`get_outgoing_transfers` into volume, date range and distinct codes per candidate."""
    totals_by_codes = outgoing.groupBy("account", *_CODE_LIST_COLUMNS.values()).agg(
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("amount"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    code_lists = [
        when(F.count(code) > 0, array_join(sort_array(collect_set(code)), ",")).alias(
            name
        )
        for name, code in _CODE_LIST_COLUMNS.items()
    ]
    statistics = totals_by_codes.groupBy("account").agg(
        F.sum("txn_count").alias("total_txn"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        to_calendar_day(F.min("first_ts")).alias("date_from"),
        to_calendar_day(F.max("last_ts")).alias("date_to"),
        *code_lists,
    )
    return (
        candidates.select("account")
        .join(statistics, "account", "left")
        .fillna({"total_txn": 0})
    )


def get_case_top_transfers(outgoing: DataFrame, count: int = 5) -> DataFrame:
    """Return each candidate's ``count`` largest outgoing transfers, breaking ties by lowest ``txn_id``."""
    columns = ["txn_id", "ts", "amount", "currency", "country", "channel"]
    top_transfers = top_n_per_key(
        outgoing, ["account"], [desc_nulls_last("amount"), "txn_id"], count
    )
    return top_transfers.select("account", "position", *columns)


def _parse_findings() -> Column:
    """Parse the ``signals`` column into an array of matching typologies, numbered from 1."""
    typology_matches = [
        when(
            col("signals").contains(marker),
            struct(lit(name).alias("typology"), lit(narrative).alias("narrative")),
        )
        for marker, name, narrative in case_text.TYPOLOGIES
    ]
    return transform(
        array_compact(array(*typology_matches)),
        lambda finding, i: finding.withField("position", i + 1),
    )


def extract_case_typologies(candidates: DataFrame) -> DataFrame:
    """Explode each candidate's audit trail into numbered findings with their standard narrative."""
    findings = candidates.select("account", inline(_parse_findings()))
    return findings.select("account", "position", "typology", "narrative")


def build_case_manifest(candidates: DataFrame, run_time: datetime) -> DataFrame:
    """Add each candidate's case reference and short filename. Neither is guaranteed to be unique."""
    account = col("account")
    return candidates.withColumns(
        {
            "reference": format_template(
                case_text.CASE_REFERENCE_TEMPLATE,
                account=translate(account.substr(1, 10), " ", ""),
                day=lit(f"{run_time:%Y%m%d}"),
            ),
            "filename": format_template(
                case_text.FILENAME_TEMPLATE,
                account=translate(account.substr(1, 20), " ", "_"),
            ),
        }
    )


def _render_template(template: str, **values: Column) -> Column:
    placeholder = lit(case_text.MISSING_PLACEHOLDER)
    return format_template(
        template,
        **{k: coalesce(v.cast("string"), placeholder) for k, v in values.items()},
    )


def _format_transfer_lines(top_transfers: DataFrame) -> DataFrame:
    amount = coalesce(format_money("amount"), lit(case_text.MISSING_PLACEHOLDER))
    line = _render_template(
        case_text.TRANSFER_LINE_TEMPLATE,
        ts=format_timestamp_minutes(col("ts")),
        amount=format_string("%12s", amount),
        **{code: col(code) for code in _CODE_LIST_COLUMNS.values()},
    )
    sorted_lines = sort_array(collect_list(struct("position", line.alias("line"))))[
        "line"
    ]
    return top_transfers.groupBy("account").agg(
        array_join(sorted_lines, "\n").alias("transfers")
    )


def _format_finding_line(finding: Column) -> Column:
    fields = {name: finding[name] for name in ("position", "typology", "narrative")}
    return format_template(case_text.FINDING_LINE_TEMPLATE, **fields)


def render_case_drafts(
    transfers: DataFrame,
    candidates: DataFrame,
    run_time: datetime,
    template: str = case_text.DRAFT_TEMPLATE,
) -> DataFrame:
    """Render one draft per candidate as ``account, score, level, reference, filename, content``.

    A custom template may use any field of the default template.
    """
    outgoing = get_outgoing_transfers(transfers, candidates)
    cases = (
        build_case_manifest(candidates, run_time)
        .join(compute_case_statistics(outgoing, candidates), "account")
        .join(
            _format_transfer_lines(get_case_top_transfers(outgoing)), "account", "left"
        )
    )
    fields = {name: col(name) for name in cases.columns} | {
        "run_time": lit(f"{run_time:%Y-%m-%d %H:%M}"),
        "account": substring("account", 1, 34),
        "total_amount": format_money("total_amount"),
        "findings": array_join(
            transform(_parse_findings(), _format_finding_line), "\n"
        ),
    }
    content = _render_template(template, **fields).alias("content")
    return cases.select("account", "score", "level", "reference", "filename", content)
