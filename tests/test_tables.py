import json
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql.functions import lit, raise_error

from ledgerhound.distributed.files import HadoopFileSystem
from ledgerhound.sources.bundles import publish_bundle, read_from_bundle
from ledgerhound.sources.tables import Table, read_table
from tests.builders import make_df, write_table
from tests.comparison import collect_sorted_rows

SCHEMA = "account string, score int"


def make_failing_df(spark):
    error = raise_error(lit("stopped")).cast("int")
    return make_df(spark, SCHEMA, [("A", 9)]).repartition(1).withColumn("score", error)


def test_upsert_inserts_updates_and_preserves_unmatched_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path / "scores"), SCHEMA)
    assert table.read().collect() == []
    table.upsert(make_df(spark, SCHEMA, [("A", 1), ("B", 1)]), "account")
    snapshot_df = table.read()
    table.upsert(make_df(spark, SCHEMA, [("B", 2), ("B ", 2)]), "account")
    assert collect_sorted_rows(table.read()) == [("A", 1), ("B", 2), ("B ", 2)]
    assert collect_sorted_rows(snapshot_df) == [("A", 1), ("B", 1)]


@pytest.mark.parametrize(
    "write",
    [Table.append, Table.replace, lambda table, df: table.upsert(df, "account")],
)
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, SCHEMA, [("A", 1)]))
    with pytest.raises(Exception, match="stopped"):
        write(table, make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [("A", 1)]


def test_bundle_is_replaced_atomically(spark, tmp_path):
    old_df = make_df(spark, SCHEMA, [("A", 1)])
    new_df = make_df(spark, SCHEMA, [("B", 2)])
    publish_bundle(spark, str(tmp_path), {"first": old_df, "second": old_df})
    with pytest.raises(Exception, match="stopped"):
        publish_bundle(
            spark, str(tmp_path), {"first": new_df, "second": make_failing_df(spark)}
        )
    assert collect_sorted_rows(read_from_bundle(spark, str(tmp_path), "first")) == [
        ("A", 1)
    ]
    publish_bundle(spark, str(tmp_path), {"first": new_df, "second": new_df})
    assert collect_sorted_rows(read_from_bundle(spark, str(tmp_path), "first")) == [
        ("B", 2)
    ]


def test_publish_rejects_stale_manifest(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    stale_manifest = table.manifest()
    table.append(make_df(spark, SCHEMA, [("A", 1)]))
    with pytest.raises(FileExistsError):
        table.publish(stale_manifest, [])


def test_table_bootstraps_from_source_files_without_modifying_them(spark, tmp_path):
    source = write_table(
        tmp_path / "old" / "scores.parquet", SCHEMA, [("A", 1), ("B", 1)]
    )
    original_bytes = Path(source).read_bytes()
    table = Table(spark, str(tmp_path / "new"), SCHEMA).start_from(source)
    table.upsert(make_df(spark, SCHEMA, [("A", 2)]), "account")
    assert collect_sorted_rows(table.start_from(source).read()) == [("A", 2), ("B", 1)]
    assert [path.read_bytes() for path in (tmp_path / "old").iterdir()] == [
        original_bytes
    ]


def test_external_partitioned_dataset_supports_append_and_copy(spark, tmp_path):
    location = str(tmp_path / "with space ż")
    make_df(spark, SCHEMA, [("A", 1), ("B", 2)]).write.partitionBy("account").parquet(
        location
    )
    assert collect_sorted_rows(read_table(spark, location, SCHEMA)) == [
        ("A", 1),
        ("B", 2),
    ]
    Table(spark, location, SCHEMA).append(make_df(spark, SCHEMA, [("C", 3)]))
    copied_table = Table(spark, str(copytree(location, tmp_path / "copy")), SCHEMA)
    assert collect_sorted_rows(copied_table.read()) == [("A", 1), ("B", 2), ("C", 3)]
    assert all(
        folder.startswith(copied_table.location)
        for folder in copied_table.manifest().folders
    )


def test_read_table_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "mistyped"), SCHEMA)


def test_latest_manifest_is_found_with_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_manifests").mkdir()
    for version in range(1, 5_001):
        manifest = {"version": version, "folders": [], "notes": {}}
        (tmp_path / "_manifests" / f"{version:012d}.json").write_text(
            json.dumps(manifest)
        )
    exists_calls = []
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(HadoopFileSystem, "names")
    assert (
        Table(spark, str(tmp_path), SCHEMA).manifest().version == 5_000
        and len(exists_calls) < 30
    )
