"""Account statements: incoming and outgoing transfers per account, with a running balance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, lit

from ledgerhound.distributed.joins import semi_join
from ledgerhound.distributed.ordering import with_running_total_per_key
from ledgerhound.schemas import STATEMENTS, build_cast_exprs


def build_account_statements(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one statement line per ``account`` and transfer.

    ``position`` numbers each account's lines by timestamp, nulls last. ``running_net`` is the
    cumulative inflow minus outflow per currency, up to and including the current line.
    """
    transfer_legs = transfers.selectExpr(
        "*",
        """stack(2,
            account_from, IF(account_from = account_to, 'SELF', 'OUT'), account_to,
            nullif(account_to, account_from), 'IN', account_from
        ) AS (account, direction, counterparty)""",
    ).select(
        "account", "txn_id", "ts", "direction", "counterparty", "amount", "currency"
    )
    sort_keys = [asc_nulls_last("ts"), "txn_id"]
    signed_amount = expr(
        "CASE direction WHEN 'IN' THEN amount WHEN 'OUT' THEN -amount END"
    )
    lines = semi_join(transfer_legs, accounts, "account")
    lines = with_running_total_per_key(
        lines, ["account", "currency"], sort_keys, signed_amount, "running_net"
    )
    lines = with_running_total_per_key(
        lines, ["account"], sort_keys, lit(1), "position"
    )
    return lines.selectExpr(*build_cast_exprs(STATEMENTS))
