"""Tests for feed record validation. All invalid payloads here are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from ledgerhound import schemas
from ledgerhound.operators import ingest
from tests.builders import START, make_df, make_feed_record, make_transfer
from tests.comparison import collect_sorted_rows

VALID_PAYLOAD = json.dumps(make_feed_record(make_transfer()))


def payload(**raw_values: str | None) -> str:
    """Return the valid payload with fields overridden by raw JSON text; ``None`` omits a field."""
    fields = {
        key: json.dumps(value) for key, value in json.loads(VALID_PAYLOAD).items()
    } | raw_values
    return (
        "{" + ", ".join(f'"{key}": {raw}' for key, raw in fields.items() if raw) + "}"
    )


REJECTED_PAYLOADS = {
    "malformed": [
        *[
            None,
            "",
            " ",
            "null",
            "17",
            json.dumps(VALID_PAYLOAD),
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD[:15],
        ],
        *[
            VALID_PAYLOAD + " x",
            VALID_PAYLOAD + VALID_PAYLOAD,
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
            VALID_PAYLOAD + "]",
            VALID_PAYLOAD[:-1] + ",}",
        ],
        *[VALID_PAYLOAD.replace('"', "'"), payload(amount="NaN"), payload(amount="01")],
        *[payload(channel='"a\tb"'), VALID_PAYLOAD + ',{"_seal":0}]'],
    ],
    "missing_key": [
        "{}",
        payload(amount=None, AMOUNT="1"),
        payload(country=None, fee='{"country": "PL"}'),
        payload(txn_id="null", flagged=None),
        payload(note='1, "note": 2', channel=None),
    ],
    "null_id": [payload(txn_id="null", timestamp='"never"')],
    "bad_timestamp": [
        payload(timestamp=json.dumps(value), amount='"x"')
        for value in (
            *["", 20250101, "2025-01-01", "2025-01-01 10:00:00", "2025-01-01T10:00"],
            *["2025-02-29T10:00:00", "2025-01-01T24:00:00", "2025-01-01T10:00:60"],
            *["0000-01-01T10:00:00", "2025-01-01T10:00:00.", "2025-01-01T10:00:00\n"],
            *[
                "2025-01-01T10:00:00+0100",
                "2025-01-01T10:00:00+25:00",
                " 2025-01-01T10:00:00",
            ],
        )
    ],
    "bad_amount": [
        payload(amount=raw, flagged="2")
        for raw in (
            *['""', '"NaN"', '"1 200,50"', '" 5"', '"5d"', "true", "[1]", '"٥"'],
            *["10000000000000000", "9999999999999999.995", "1e400"],
        )
    ],
    "bad_flag": [payload(flagged=raw) for raw in ("null", "2", '"true"', '"1"', "[]")],
}

ACCEPTED_CASES = [
    (payload(amount="1.005"), "amount", Decimal("1.01")),
    (payload(amount='"-1.005"'), "amount", Decimal("-1.01")),
    (payload(amount="9999999999999999.994"), "amount", Decimal("9999999999999999.99")),
    (payload(amount="1.5e3"), "amount", 1500),
    (payload(amount="null"), "amount", None),
    (payload(timestamp="null"), "ts", None),
    (
        payload(timestamp='"2025-03-30T02:30:00.5Z"'),
        "ts",
        datetime(2025, 3, 30, 2, 30, 0, 500_000),
    ),
    (
        payload(timestamp='"2025-01-01T00:30:00+02:00"'),
        "ts",
        datetime(2024, 12, 31, 22, 30),
    ),
    (
        payload(timestamp='"2024-02-29T23:45:00-00:30"'),
        "ts",
        datetime(2024, 3, 1, 0, 15),
    ),
    (
        payload(timestamp='"2025-01-01T00:00:00.1234569"'),
        "ts",
        START.replace(microsecond=123_456),
    ),
    (payload(flagged="1"), "flagged", True),
    (payload(flagged="0"), "flagged", False),
    (payload(txn_id="12345678901234567890"), "txn_id", "12345678901234567890"),
    (payload(account_to="1" * 40), "account_to", "1" * 40),
    (payload(amount="1.004" + "9" * 40), "amount", 1),
    (payload(amount='1, "amount": 2'), "amount", 2),
    (
        payload(channel=json.dumps(f'"amount":{10**40},')),
        "channel",
        f'"amount":{10**40},',
    ),
    (payload(txn_id='""'), "txn_id", ""),
    (payload(channel=r'" ż\"\n "'), "channel", ' ż"\n '),
    (payload(channel='"null"'), "channel", "null"),
    (payload(fee='{"amount": "x", "amount": []}'), "amount", 100),
    (f"\n {VALID_PAYLOAD}\t\r\n", "amount", 100),
]


def conform_payloads(spark, payloads: list[str | None]) -> list:
    lines = make_df(
        spark, schemas.FEED_LINES, [(i, START, text) for i, text in enumerate(payloads)]
    )
    return sorted(ingest.conform_lines(lines).collect(), key=lambda row: row.line_id)


def get_file_validation_results(spark, bodies: list[str | None]) -> list[tuple]:
    files = make_df(
        spark, schemas.FEED_FILES, [(i, START, body) for i, body in enumerate(bodies)]
    )
    summary_df = ingest.summarize_file_validation(ingest.conform_files(files))
    return [
        row[1:]
        for row in collect_sorted_rows(
            summary_df, "file_id", "status", "record_count", "invalid_count"
        )
    ]


@pytest.mark.parametrize("reason", REJECTED_PAYLOADS)
def test_rejected_record_reports_first_failed_check_and_has_null_values(spark, reason):
    for row in conform_payloads(spark, REJECTED_PAYLOADS[reason]):
        assert row.reject_reason == reason, row.payload
        assert all(row[name] is None for name in schemas.TRANSFER_COLUMNS)


def test_values_are_converted_exactly_in_lines_and_in_files(spark):
    payloads = [text for text, _, _ in ACCEPTED_CASES]
    file_df = make_df(
        spark, schemas.FEED_FILES, [(0, START, f"[{','.join(payloads)}]")]
    )
    file_rows = ingest.conform_files(file_df).orderBy("record_index").collect()
    for rows in (conform_payloads(spark, payloads), file_rows):
        for row, (text, column, value) in zip(rows, ACCEPTED_CASES, strict=True):
            assert (row.reject_reason, row[column]) == (None, value), text


def test_file_must_be_single_json_array_of_valid_records(spark):
    unreadable = [None, "", "null", '"[]"', VALID_PAYLOAD, f"[{VALID_PAYLOAD}"]
    unreadable += [f"[{VALID_PAYLOAD}] x", "[][]", "[],[]", "[1]]"]
    expected = dict.fromkeys(unreadable, ("unreadable", None, None)) | {
        " [ ]\n": ("loaded", 0, 0),
        f"[{VALID_PAYLOAD}, {VALID_PAYLOAD}]": ("loaded", 2, 0),
        f"[{VALID_PAYLOAD}, null]": ("invalid", 2, 1),
        "[" + payload(note='1, "note": 2') + ", 17]": ("invalid", 2, 1),
        f'[17, {VALID_PAYLOAD}, "", [{VALID_PAYLOAD}], {json.dumps(VALID_PAYLOAD)}, {{}}]': (
            "invalid",
            6,
            5,
        ),
    }
    assert (
        dict(
            zip(
                expected,
                get_file_validation_results(spark, list(expected)),
                strict=True,
            )
        )
        == expected
    )


def test_malformed_json_detection_matches_strict_parser_on_fuzzed_input(spark):
    rng = Random(5)

    def corrupt(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", "", *'{}[]",:\\ \t0-.e'])
        return (
            text[:position]
            + inserted
            + text[position + rng.choice([0, 1, 1, 2, 999]) :]
        )

    def parses_as(expected_type: type, text: str) -> bool:
        try:
            return isinstance(json.loads(text), expected_type)
        except ValueError:
            return False

    line = payload(amount="12.5", fee='{"tags": ["a", 1]}')
    lines = [corrupt(line) for _ in range(3000)]
    for row in conform_payloads(spark, lines):
        assert (row.reject_reason != "malformed") == parses_as(
            dict, row.payload
        ), row.payload
    bodies = [corrupt(f"[{line}, {line}]") for _ in range(3000)]
    for body, (status, _, _) in zip(
        bodies, get_file_validation_results(spark, bodies), strict=True
    ):
        assert (status != "unreadable") == parses_as(list, body), body


def test_require_valid_raises_on_invalid_record(spark):
    lines = make_df(
        spark,
        schemas.FEED_LINES,
        [(1, START, VALID_PAYLOAD), (2, START, payload(amount=None))],
    )
    with pytest.raises(Exception, match="Invalid feed record: missing_key"):
        ingest.require_valid(ingest.conform_lines(lines)).count()
