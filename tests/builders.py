"""Builders for small test tables. All accounts and transfers are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.sources.dataset import TABLES, get_table_path

START = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.AMOUNT: pa.decimal128(18, 2),
    schemas.TOTAL: pa.decimal128(28, 2),
}
_id_counter = count()


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_transfer(sender="A", receiver="B", amount=100, hours=0, **overrides) -> dict:
    """Build a ledger row with a unique id and a timestamp ``hours`` after ``START``."""
    return {
        "txn_id": f"t{next(_id_counter):07d}",
        "ts": None if hours is None else hours_after_start(hours),
        "account_from": sender,
        "account_to": receiver,
        "amount": None if amount is None else Decimal(str(amount)),
        "currency": "PLN",
        "country": "PL",
        "channel": "ONLINE",
        "flagged": False,
    } | overrides


def make_feed_record(row: dict, **overrides) -> dict:
    """Convert a ledger row to a feed record."""
    values = {name: value for name, value in row.items() if name != "ts"}
    amount = None if row["amount"] is None else str(row["amount"])
    return (
        values
        | {"timestamp": row["ts"] and row["ts"].isoformat(), "amount": amount}
        | overrides
    )


def make_feed_file(*rows: dict) -> str:
    return json.dumps([make_feed_record(row) for row in rows], indent=2)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dict or tuple rows, using one of the library's schemas."""
    types = schemas.parse_column_types(schema)
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in types.items()})
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def ledger(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, schemas.TRANSFERS, rows)


def edges(spark: SparkSession, weights: dict) -> DataFrame:
    """Build an edge DataFrame from ``{(src, dst): weight}``."""
    rows = [
        (*edge, None if w is None else Decimal(str(w))) for edge, w in weights.items()
    ]
    return make_df(spark, f"src string, dst string, weight {schemas.TOTAL}", rows)


def write_table(path: Path | str, schema: str, rows) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(data_dir: Path, **tables) -> str:
    """Write the given tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in TABLES.items():
        write_table(get_table_path(str(data_dir), name), schema, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()
