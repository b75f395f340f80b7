"""Explicit DDL schemas for the stored tables. Schemas are never inferred from files."""

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"

TRANSFERS = (
    f"txn_id string, ts timestamp_ntz, account_from string, account_to string, amount {AMOUNT}, "
    "currency string, country string, channel string, flagged boolean"
)
PENDING_TRANSFERS = f"arrival_id bigint, received_at timestamp_ntz, {TRANSFERS}"
FEED_FILES = "file_id bigint, received_at timestamp_ntz, body string"
FEED_LINES = "line_id bigint, received_at timestamp_ntz, payload string"
LEGACY_LEDGER = (
    "txn_id string, timestamp string, account_from string, account_to string, amount double, "
    "currency string, country string, channel string, flagged bigint"
)
DELIVERIES = "delivery_id string, received_at timestamp_ntz"
QUARANTINE = f"{DELIVERIES}, reason string, content string"
LOAD_LOG = (
    "load_date date, received_count bigint, inserted_count bigint, ignored_count bigint, "
    "ledger_count bigint"
)

SCORES = "account string, score int, level string, signals string"
EDGES = f"src string, dst string, weight {TOTAL}, txn_count bigint, avg_amount {AMOUNT}"
VERTICES = "account string, risk_score int, risk_level string"
METRICS = (
    "account string, degree_centrality double, in_degree bigint, out_degree bigint, "
    "pagerank double, betweenness double, community_id bigint, network_role string, "
    "risk_score int, risk_level string"
)

LOOKUP_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, endpoint string, account_id string"
)
CASE_DECISIONS = (
    "decision_id bigint, account string, decided_at timestamp_ntz, decision string, "
    "rationale string"
)
DOSSIERS = (
    f"{SCORES}, network_role string, action string, sent_txn bigint, received_txn bigint, "
    f"sent_amount {TOTAL}, received_amount {TOTAL}, last_activity timestamp_ntz, "
    "last_decision string, decided_at timestamp_ntz"
)
STATEMENTS = (
    "account string, position bigint, txn_id string, ts timestamp_ntz, direction string, "
    f"counterparty string, amount {AMOUNT}, currency string, running_net {TOTAL}"
)
FILINGS = (
    "txn_id string, filing_no int, line_no bigint, ts timestamp_ntz, account_from string, "
    f"account_to string, amount {AMOUNT}"
)


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse one of the flat DDL schemas above into an ordered mapping of column name to type."""
    return dict(column.split(" ", 1) for column in schema.split(", "))


def build_cast_exprs(schema: str) -> list[str]:
    """Build SQL expressions that select a schema's columns and cast them to its types."""
    return [
        f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in parse_column_types(schema).items()
    ]


TRANSFER_COLUMNS = tuple(parse_column_types(TRANSFERS))
