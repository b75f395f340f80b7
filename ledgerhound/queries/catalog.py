"""Registry of the predefined queries, keyed by name."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries import (
    activity,
    casework,
    learning,
    ledger,
    network,
    patterns,
    risk,
    streams,
)
from ledgerhound.sources.bundles import publish_bundle

QUERIES = {
    name: function
    for module in (
        ledger,
        risk,
        activity,
        casework,
        patterns,
        network,
        streams,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the named query on ``data_dir``, publishing the result to ``output`` if set."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data_dir)
    return publish_bundle(spark, output, {name: result})[name] if output else result
