"""DuckDB reference SQL for the :mod:`ledgerhound.queries.network` queries it can match exactly."""

from ledgerhound.queries.risk_sql import RISK_SCORES
from ledgerhound.queries.shared_sql import (
    MEAN_AMOUNT,
    NON_SELF_TRANSFERS,
    HAS_PROMINENT_ROLE,
    sum_sql,
)


def build_edges_sql(ledger: str) -> str:
    """Build SQL that aggregates a ledger's transfers into graph edges."""
    return f"""
SELECT account_from AS src, account_to AS dst, {sum_sql()} AS weight, count(*) AS txn_count,
    {MEAN_AMOUNT} AS avg_amount
FROM {ledger} WHERE src <> dst GROUP BY ALL"""


GRAPH_EDGES = build_edges_sql("transfers")

_GRAPH_CTES = f"""
WITH RECURSIVE edges AS MATERIALIZED ({GRAPH_EDGES}),
links AS (SELECT * FROM (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)),
vertices AS (
    SELECT account, ifnull(score, 0) AS risk_score, ifnull(level, 'NO ALERT') AS risk_level,
        (SELECT count(*) FROM edges WHERE dst = account) AS in_degree,
        (SELECT count(*) FROM edges WHERE src = account) AS out_degree
    FROM (SELECT DISTINCT src AS account FROM links) LEFT JOIN stored_scores USING (account))"""

GRAPH_VERTICES = f"{_GRAPH_CTES} SELECT account, risk_score, risk_level FROM vertices"
ALERTED_VERTICES = f"{GRAPH_VERTICES} WHERE risk_level <> 'NO ALERT'"
UNDIRECTED_EDGES = f"{_GRAPH_CTES} SELECT src AS a, dst AS b FROM links WHERE src < dst"

EDGES_WITH_RISK = f"""{_GRAPH_CTES}
SELECT edges.*, s.risk_score AS src_score, s.risk_level AS src_level,
    d.risk_score AS dst_score, d.risk_level AS dst_level
FROM edges JOIN vertices s ON s.account = src JOIN vertices d ON d.account = dst"""

GRAPH_SUMMARY = f"""{_GRAPH_CTES}
SELECT *, ifnull(round_even(edge_count / nullif(node_count * (node_count - 1), 0), 4), 0) AS density
FROM (SELECT count(*) AS node_count, (SELECT count(*) FROM edges) AS edge_count FROM vertices)"""

TOP_CONNECTED = f"""{_GRAPH_CTES}
SELECT account, in_degree + out_degree AS degree, risk_level FROM vertices
ORDER BY degree DESC, account LIMIT 5"""

ACCOUNT_DEGREES = f"""{_GRAPH_CTES}
SELECT account, in_degree, out_degree,
    (in_degree + out_degree) / (count(*) OVER () - 1) AS degree_centrality
FROM vertices"""

CONNECTED_GROUPS = f"""{_GRAPH_CTES},
reached AS (
    SELECT src AS origin, src AS account FROM links GROUP BY src HAVING src < min(dst)
    UNION
    SELECT origin, dst FROM reached JOIN links ON src = account WHERE origin < dst)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT account, min(origin) AS group_id FROM reached GROUP BY account)"""

CIRCULAR_FLOW_GROUPS = f"""{_GRAPH_CTES},
reached AS (
    SELECT src AS origin, dst AS account FROM edges
    UNION
    SELECT origin, dst FROM reached JOIN edges ON src = account)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (
    SELECT there.account, min(there.origin) AS group_id
    FROM reached there JOIN reached back
        ON there.origin = back.account AND there.account = back.origin
    GROUP BY ALL)"""

HOPS_FROM_HIGH_RISK = f"""{_GRAPH_CTES},
reached(account, hops, nearest_seed) USING KEY (account) AS (
    SELECT account, 0, account FROM vertices WHERE risk_level = 'HIGH'
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_seed) FROM reached JOIN edges ON src = account
    WHERE dst NOT IN (SELECT account FROM recurring.reached) GROUP BY dst)
SELECT * FROM reached"""

FUND_TRACING = f"""
WITH RECURSIVE moves AS MATERIALIZED (SELECT * FROM {NON_SELF_TRANSFERS} WHERE ts IS NOT NULL AND amount > 0),
sources AS (SELECT account FROM stored_scores WHERE level = 'HIGH'),
tainted AS (
    SELECT account_to, ts, txn_id, account_from FROM moves WHERE account_from IN (FROM sources)
    UNION
    SELECT account_to, ts, txn_id, account_from
    FROM moves JOIN (SELECT account_to AS holder, min(ts) AS since FROM tainted GROUP BY ALL)
        ON account_from = holder AND ts > since)
SELECT account_to AS account, ts AS reached_ts, txn_id AS via_txn_id, account_from AS via_account
FROM tainted WHERE account_to NOT IN (FROM sources)
QUALIFY row_number() OVER (PARTITION BY account_to ORDER BY ts, txn_id) = 1"""

ROLE_DISTRIBUTION = (
    "SELECT network_role, count(*) AS accounts FROM stored_metrics GROUP BY ALL"
)

NETWORK_BLIND_SPOTS = f"""
SELECT account, network_role, pagerank FROM stored_metrics
WHERE {HAS_PROMINENT_ROLE} AND risk_level = 'NO ALERT'"""

CROSS_SIGNAL_ALERTS = f"""
SELECT account, ifnull(fresh.score, 0) AS score, ifnull(fresh.level, 'UNKNOWN') AS level,
    network_role, pagerank, betweenness
FROM stored_metrics LEFT JOIN ({RISK_SCORES}) fresh USING (account)
WHERE {HAS_PROMINENT_ROLE} AND ifnull(fresh.score, 0) < 40"""

PERCENTILE_ROLES = """
SELECT account, percent_rank() OVER (ORDER BY pagerank) AS pagerank_standing,
    percent_rank() OVER (ORDER BY betweenness) AS betweenness_standing,
    CASE WHEN in_degree > 2 * out_degree AND pagerank_standing >= 0.95 THEN 'CONSOLIDATOR'
        WHEN out_degree > 2 * in_degree AND pagerank_standing >= 0.95 THEN 'DISTRIBUTOR'
        WHEN betweenness_standing >= 0.95 THEN 'HUB'
        WHEN pagerank_standing >= 0.95 THEN 'CENTRAL'
        ELSE 'STANDARD' END AS relative_role
FROM stored_metrics"""


def _build_flow_total_sql(condition: str) -> str:
    return (
        f"(SELECT ifnull(sum(amount), 0)::DECIMAL(28, 2) FROM placed WHERE {condition})"
    )


COMMUNITY_RISK_PROFILE = f"""
WITH placed AS (
    SELECT sum(amount) AS amount, s.community_id AS paying, r.community_id AS paid
    FROM {NON_SELF_TRANSFERS} LEFT JOIN stored_metrics s ON s.account = account_from
    LEFT JOIN stored_metrics r ON r.account = account_to GROUP BY ALL)
SELECT community_id, count(*) AS members,
    count(*) FILTER (level IN ('HIGH', 'MEDIUM')) AS risky_members, max(score) AS max_score,
    {_build_flow_total_sql("paying = community_id AND paid = community_id")} AS internal_flow,
    {_build_flow_total_sql("paying = community_id AND paid IS DISTINCT FROM paying")} AS outflow,
    {_build_flow_total_sql("paid = community_id AND paid IS DISTINCT FROM paying")} AS inflow
FROM stored_metrics LEFT JOIN stored_scores USING (account) GROUP BY community_id"""
