"""Tests for output tables, small-file I/O and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ordersieve.schema import build_schema
from ordersieve.session import defaults
from ordersieve.sources.files import Location
from ordersieve.sources.tables import KeyedTable, PartitionedTable, VersionedTable
from ordersieve.sources.workspace import materialize, get_shared_folder, stored
from tests.results import assert_same_rows

SCHEMA = build_schema(key=LongType(), value=StringType())


def rows(spark, value, *keys):
    return spark.range(1).select(
        F.explode(F.lit(list(keys)).cast("array<long>")).alias("key"),
        F.lit(value).alias("value"),
    )


def list_version_dirs(path):
    return sorted(entry.name for entry in path.iterdir() if "=" in entry.name)


def test_unwritten_tables_read_as_empty(spark, tmp_path):
    path = str(tmp_path / "missing")
    for table in (
        VersionedTable(spark, path, SCHEMA),
        KeyedTable(spark, path, SCHEMA, ["key"]),
        PartitionedTable(spark, path, SCHEMA, "key"),
    ):
        assert table.read().schema == SCHEMA
        assert table.read().isEmpty()


def test_batch_append_is_idempotent_and_writes_plain_parquet(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, "first", 1), batch=7)
    table.append(rows(spark, "retry", 1), batch=7)
    table.append(rows(spark, "next", 2), batch=8)
    assert_same_rows(table.read(), [(1, "first"), (2, "next")])
    assert_same_rows(table.read(before=8), [(1, "first")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("commit"), [(1, "first"), (2, "next")]
    )


def test_stream_can_resume_after_table_overwrite(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, "streamed", 1, 2), batch=0)
    table.replace(rows(spark, "repaired", 1))
    table.append(rows(spark, "streamed", 1, 2), batch=0)
    table.append(rows(spark, "streamed", 3), batch=1)
    assert_same_rows(table.read(), [(1, "repaired"), (3, "streamed")])


def test_rejects_directory_with_incompatible_layout(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).append(rows(spark, "versioned", 1))
    with pytest.raises(ValueError, match="not laid out by key"):
        PartitionedTable(spark, str(tmp_path), SCHEMA, "key")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, "old", 1))
    failing_col = F.when(F.col("id") < 7, "new").otherwise(
        F.raise_error("made to fail")
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(8).select(F.col("id").alias("key"), failing_col.alias("value"))
        )
    assert_same_rows(table.read(), [(1, "old")])


def test_staged_rows_are_visible_only_after_pre_commit_hook_succeeds(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, "old", 1), batch=0)

    def abort_commit():
        raise RuntimeError("made to fail")

    def purge_old_batches():
        assert list(tmp_path.glob("_drafts/*/*.parquet"))
        assert_same_rows(table.read(), [(1, "old")])
        table.forget_before(1)

    with pytest.raises(RuntimeError, match="made to fail"):
        table.append(rows(spark, "refused", 2), batch=1, hold=abort_commit)
    table.append(rows(spark, "new", 2), batch=1, hold=purge_old_batches)
    assert_same_rows(table.read(), [(2, "new")])
    assert list_version_dirs(tmp_path) == ["commit=1-batch1"]


def test_table_expires_old_snapshots_from_current_run_only(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(rows(spark, "earlier run", 0))
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for key in range(1, 6):
        table.replace(rows(spark, "this run", key))
    assert_same_rows(table.read(), [(5, "this run")])
    assert list_version_dirs(tmp_path) == [
        "snapshot=0",
        "snapshot=3",
        "snapshot=4",
        "snapshot=5",
    ]


def test_upsert_replaces_matching_keys_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    expected = {}
    for value, keys in (("a", [1, 2, None]), ("b", [2]), ("c", [3, None]), ("d", [1])):
        upserted_df = table.upsert(rows(spark, value, *keys))
        expected.update(dict.fromkeys(keys, value))
        assert_same_rows(upserted_df, [(key, value) for key in keys])
        assert_same_rows(table.read(), expected.items())
    assert "snapshot=2" in list_version_dirs(tmp_path)


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=1)
    table.upsert(spark.range(20_000).selectExpr("id AS key", "string(id) AS value"))
    for key in range(3):
        table.upsert(rows(spark, "changed", key))
    assert list_version_dirs(tmp_path) == [
        "commit=0",
        "commit=2",
        "commit=3",
        "snapshot=1",
    ]


def test_directory_listing_is_cached_until_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    list_calls, original_names = [], Location.names
    monkeypatch.setattr(
        Location, "names", lambda folder: list_calls.append(1) or original_names(folder)
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for key in range(3):
        table.append(rows(spark, "mine", key), batch=key)
    assert len(list_calls) == 1
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(rows(spark, "theirs", 0))
    table.append(rows(spark, "mine", 3), batch=3)
    assert_same_rows(table.read(), [(0, "theirs"), (3, "mine")])


def test_precedence_column_overrides_write_order(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], F.col("value"), compact_after=1
    )
    table.upsert(rows(spark, "high", 1))
    table.upsert(rows(spark, "another", 1, 2))
    assert_same_rows(table.read(), [(1, "high"), (2, "another")])


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    table.append(rows(spark, "old", 1, 2))
    table.replace_partitions(rows(spark, "new", 2, 3))
    assert_same_rows(table.read(), [(1, "old"), (2, "new"), (3, "new")])


def test_small_file_can_be_overwritten_by_either_rename_method(spark, tmp_path):
    target, source = (
        Location(spark, str(tmp_path / name)) for name in ("a b.json", "other.json")
    )
    target.write_json({"n": 1})
    target.write_json({"n": "é"})
    assert target.read_json() == {"n": "é"}
    source.write_json({"n": 3})
    target._rename_over(source)
    assert target.read_json() == {"n": 3}


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).path.removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())
    with stored(spark.range(3)) as stored_df:
        files = [Path(file.removeprefix("file://")) for file in stored_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_shared_folder_has_no_local_fallback_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_defaults_are_temporary_and_do_not_override_user_config(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaults(spark, {set_key: "3", unset_key: "5"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)
