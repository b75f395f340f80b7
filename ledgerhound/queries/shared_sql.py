"""Pieces that several of the DuckDB statements in this package are built from."""

IN_STRUCTURING_BAND = "(currency = 'PLN' AND amount BETWEEN 10000 AND 14999)"
IS_HIGH_RISK_COUNTRY = "(country IN ('IR', 'KP', 'RU', 'BY', 'CY'))"
HAS_PROMINENT_ROLE = "(network_role IN ('HUB', 'CENTRAL', 'CONSOLIDATOR'))"
LEDGER_COLUMNS = (
    "txn_id, ts, account_from, account_to, amount, currency, country, channel, flagged"
)

RISKY_ACCOUNTS = "(SELECT account FROM stored_scores WHERE level IN ('HIGH', 'MEDIUM'))"
TRANSFERS_WITH_SENDER = "(SELECT * FROM transfers WHERE account_from IS NOT NULL)"
NON_SELF_TRANSFERS = "(SELECT * FROM transfers WHERE account_from <> account_to)"
DEDUPLICATED_ARRIVALS = """(
    SELECT * FROM pending_transfers
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at, arrival_id) = 1
)"""
NEW_ARRIVALS = (
    f"(SELECT * FROM {DEDUPLICATED_ARRIVALS} ANTI JOIN transfers USING (txn_id))"
)
LEDGER_WITH_NEW_ARRIVALS = (
    f"(SELECT * FROM transfers UNION ALL SELECT {LEDGER_COLUMNS} FROM {NEW_ARRIVALS})"
)


def sum_sql(amount: str = "amount") -> str:
    """The sum of an amount, in the type that the queries return."""
    return f"CAST(sum({amount}) AS DECIMAL(28, 2))"


def ratio_sql(numerator: str, denominator: str, digits: int = 28) -> str:
    """A quotient to two places, half away from zero. DuckDB's own division gives doubles."""
    top, bottom = (
        f"CAST(abs({part}) * 100 AS HUGEINT)" for part in (numerator, denominator)
    )
    magnitude = f"((200 * {top} + {bottom}) // nullif(2 * {bottom}, 0))"
    hundredths = f"sign({numerator}) * sign({denominator}) * {magnitude}"
    return f"CAST(CAST({hundredths} AS DECIMAL(34, 0)) * 0.01 AS DECIMAL({digits}, 2))"


MEAN_AMOUNT = ratio_sql("sum(amount)", "count(amount)", 18)
