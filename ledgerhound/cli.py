"""Command-line interface: ``python -m ledgerhound <job> ...``.

Each command maps to a job function. Its parameters become the command's options, and its
docstring becomes the help text.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from pathlib import Path
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.plans import (
    backfill,
    database,
    enquiries,
    filings,
    handover,
    loading,
    monitoring,
    network,
    reports,
    scores,
)
from ledgerhound.queries.catalog import run_query
from ledgerhound.rules import RoleRules, Rules
from ledgerhound.session import build_session
from ledgerhound.streaming.runner import run_stream

COMMANDS = {
    "load": loading.load_ledger,
    "backfill": backfill.backfill_daily_loads,
    "export": loading.export_ledger,
    "alerts": reports.run_alerts,
    "score": scores.refresh_scores,
    "rescore": scores.rescore_delivery,
    "drafts": reports.draft_cases,
    "handover": handover.hand_over_cases,
    "filings": filings.file_large_transfers,
    "analysis": reports.run_analysis,
    "graph": network.build_graph,
    "metrics": network.refresh_metrics,
    "answer": reports.answer_request_log,
    "lookup": enquiries.summarise_accounts,
    "dossiers": enquiries.build_dossiers,
    "dossier": enquiries.look_up_dossiers,
    "open-store": monitoring.open_store,
    "monitor": monitoring.run_monitoring,
    "import-database": database.import_database,
    "migrate": database.migrate_ledger,
    "publish-scores": database.publish_scores,
    "publish-metrics": database.publish_metrics,
    "stream": run_stream,
    "query": run_query,
}


def _json_file_parser(config_type: type) -> Callable[[str], Any]:
    def json_file(path: str) -> Any:
        return config_type(**json.loads(Path(path).read_text(encoding="utf-8")))

    return json_file


_OPTION_TYPES = {
    list[str]: {"nargs": "+"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    **{
        config_type: {"type": _json_file_parser(config_type), "metavar": "JSON_FILE"}
        for config_type in (Rules, RoleRules, dict[str, str])
    },
}


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = getattr(parameter.annotation, "__value__", parameter.annotation)
    if parameter.default is None:
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is Literal:
        type_options = {"choices": get_args(param_type)}
    elif param_type is bool:
        type_options = {"action": "store_true"}
    else:
        type_options = _OPTION_TYPES.get(param_type, {"type": param_type})
    required = parameter.default is parameter.empty
    return {**type_options, "required": required, "default": parameter.default}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerhound", description="Monitor a ledger of transfers."
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print of each result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argument_options(parameter)
            )
    return parser


def _print_result(name: str, result: Any, num_rows: int) -> None:
    if is_dataclass(result):
        for field in fields(result):
            _print_result(field.name, getattr(result, field.name), num_rows)
    elif isinstance(result, DataFrame):
        print(f"{name}:")
        result.show(num_rows, truncate=120)
    elif result is not None:
        print(f"{name}: {result}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerhound").setLevel(logging.INFO)
    _print_result(
        command, COMMANDS[command](spark or build_session(), **options), num_rows
    )
