"""Tests for the data skew utilities and the query plans that depend on them."""

from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from math import floor
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerhound import schemas
from ledgerhound.distributed import joins, ordering
from ledgerhound.distributed.concurrency import run_concurrently
from ledgerhound.distributed.partitions import estimate_num_partitions
from ledgerhound.distributed.scratch import (
    release_tables,
    get_scratch_root,
    scratch_scope,
    stored,
)
from ledgerhound.functions.money import rounded_ratio
from ledgerhound.queries import activity, risk
from tests.builders import make_df
from tests.comparison import get_physical_plan, collect_sorted_rows

few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


@few_examples
@given(st.lists(st.none() | st.none() | st.integers(-9, 9), min_size=30, max_size=60))
def test_running_totals_and_forward_fill_match_sequential_reference(
    spark, many_slices, values
):
    rows = [(position, position >= 20, value) for position, value in enumerate(values)]
    df = make_df(spark, "place int, key boolean, value int", rows[::-1])
    totals_df = ordering.with_running_totals(df, ["place"], {"total": col("value")})
    prefix_sums = list(accumulate(value or 0 for value in values))
    expected = [
        (position, total, prefix_sums[-1]) for position, total in enumerate(prefix_sums)
    ]
    assert collect_sorted_rows(totals_df, "place", "total", "total_overall") == expected

    def fill_nulls(group: list) -> list:
        return list(
            accumulate(
                group, lambda previous, value: previous if value is None else value
            )
        )

    filled_df = ordering.forward_fill(df, ["key"], ["place"], col("value"), "latest")
    assert [row[-1] for row in collect_sorted_rows(filled_df)] == fill_nulls(
        values[:20]
    ) + fill_nulls(values[20:])


@few_examples
@given(
    st.lists(
        st.tuples(*[st.integers(-(10**22), 10**22) | st.integers(-8, 8)] * 2),
        min_size=50,
    )
)
def test_rounded_ratio_avoids_double_rounding(spark, cents):
    def expected_ratio(numerator: int, denominator: int) -> Decimal | None:
        if not denominator:
            return None
        hundredths = floor(abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2))
        return Decimal(
            hundredths if numerator * denominator > 0 else -hundredths
        ).scaleb(-2)

    cents = [*cents, (10**20 - 1, 2 * 10**22), (1, 200)]
    rows = [
        (i, *[Decimal(amount).scaleb(-2) for amount in pair])
        for i, pair in enumerate(cents)
    ]
    pairs_df = make_df(
        spark, f"place int, top {schemas.TOTAL}, bottom {schemas.TOTAL}", rows
    )
    ratios_df = pairs_df.select("place", rounded_ratio(col("top"), col("bottom")))
    assert [ratio for _, ratio in collect_sorted_rows(ratios_df)] == [
        expected_ratio(*pair) for pair in cents
    ]


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_key_with_small_and_large_limits(spark, count):
    df = spark.range(6000).selectExpr("id % 2 AS key", "id")
    actual = collect_sorted_rows(ordering.top_n_per_key(df, ["key"], ["id"], count))
    assert actual == [(key, key + 2 * i, i + 1) for key in (0, 1) for i in range(count)]


@pytest.mark.parametrize("limit_bytes", [0, 1000])
def test_join_keys_are_broadcast_only_within_size_limit(spark, configure, limit_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history_df = make_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    batch_df = make_df(spark, "key string", [("a",), ("c",)])
    matched_df = joins.semi_join(
        history_df, batch_df.union(batch_df), "key", limit_bytes
    )
    unmatched_df = joins.anti_join_history(batch_df, history_df, "key", limit_bytes)
    assert (collect_sorted_rows(matched_df), collect_sorted_rows(unmatched_df)) == (
        [("a",), ("a",)],
        [("c",)],
    )
    for df in (matched_df, unmatched_df):
        assert ("BroadcastExchange" in get_final_plan(df)) == (limit_bytes > 0)


def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = facts_df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(
        facts_df.join(counts_df, "key").groupBy("key").max()
    )
    assert "skew=true" in get_final_plan(
        joins.skew_join(facts_df, counts_df, "key").groupBy("key").max()
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.skew_join(
            make_df(spark, "key int", [(1,)]),
            make_df(spark, "key bigint", [(1,)]),
            "key",
        )


def test_many_to_many_join_emits_each_hot_key_pair_once(spark):
    left_rows = [(key, i) for i, key in enumerate("aaaaaaabc")]
    right_rows = [(key, i) for i, key in enumerate("aaaaaaaaabd")]
    input_dfs = make_df(spark, "key string, x int", left_rows), make_df(
        spark, "key string, y int", right_rows
    )
    expected = [
        (left_key, x, y)
        for left_key, x in left_rows
        for right_key, y in right_rows
        if left_key == right_key
    ]
    assert (
        collect_sorted_rows(joins.many_to_many_join(*input_dfs, "key", block_rows=2))
        == expected
    )


def test_scratch_root_defaults_to_warehouse_without_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    conf = {"spark.sql.warehouse.dir": "hdfs://cluster/warehouse/"}
    root = get_scratch_root(SimpleNamespace(sparkContext=context, conf=conf))
    assert [root] == checkpoint_dirs == ["hdfs://cluster/warehouse/scratch"]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def list_tables() -> set[Path]:
        return set(Path(get_scratch_root(spark)).glob("table-*"))

    stored(spark.range(1))
    tables_before = list_tables()
    with scratch_scope():
        run_concurrently(
            spark, lambda: stored(spark.range(1)), lambda: stored(spark.range(2))
        )
        assert len(list_tables() - tables_before) == 2
    assert list_tables() == tables_before

    with scratch_scope() as keep:
        result_df = keep(stored(spark.range(3)).filter("id > 0"))
    assert len(list_tables() - tables_before) == 1 and result_df.count() == 2
    release_tables(result_df, spark.range(1))
    assert list_tables() == tables_before


def test_scoring_scans_ledger_once_with_column_pruning(spark, sample_dir):
    plan = get_final_plan(risk.risk_scores(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Python" not in plan
    assert not any(
        column in plan for column in ("txn_id", "account_to", "channel", "flagged")
    )


def test_structuring_filters_are_pushed_down_to_scan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(risk.structuring_alerts(spark, sample_dir))
    assert (
        "EqualTo(currency,PLN)" in plan
        and "GreaterThanOrEqual(amount,10000.00)" in plan
    )


def test_blocked_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(40).selectExpr("0 AS key", f"id AS {name}") for name in "xy"
    )
    joined_df = joins.blocked_join(left_df, right_df, ["key"], block_rows=10)
    actual = collect_sorted_rows(joined_df.selectExpr("x", "y", "spark_partition_id()"))
    assert [row[:2] for row in actual] == [(x, y) for x in range(40) for y in range(40)]
    assert len({partition_id for *_, partition_id in actual}) > 2


def test_partition_estimate_scales_with_row_count_and_cores(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    row_counts = [0, 75_000, 500_000, 5_000_000, 30_000_000, 10**10]
    assert [estimate_num_partitions(spark, row_count) for row_count in row_counts] == [
        2,
        3,
        4,
        12,
        60,
        200,
    ]


def test_account_profiles_use_single_shuffle(spark, sample_dir):
    plan = get_final_plan(activity.account_profiles(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan


def test_top_flows_scan_ledger_once(spark, sample_dir):
    assert get_final_plan(activity.top_flows(spark, sample_dir)).count("FileScan") == 1
