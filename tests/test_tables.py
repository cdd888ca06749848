"""Tests for table storage and shared directories."""

from contextlib import ExitStack
from pathlib import Path
from unittest import mock

import pytest

from tests.comparison import assert_same_rows
from tillcast.settings import limit_codegen_method_size
from tillcast.sources.files import (
    OwnFiles,
    read_or_create_json,
    exists,
    keeps_only_its_result,
    materialize,
    overwrite_table,
    short_lived_tables,
    work_folder,
)
from tillcast.sources.tables import (
    BatchTable,
    KeyedTable,
    read_location,
    create_small_dataframe,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_committed_batches_are_immutable_and_partial_batches_are_ignored(
    spark, work_dir
):
    table = BatchTable(spark, work_dir, KEY_VALUE_SCHEMA).create()
    assert table.read().collect() == []

    table.append(
        create_small_dataframe(spark, [(1, "first")], KEY_VALUE_SCHEMA), batch=1
    )
    table.append(
        create_small_dataframe(spark, [(1, "again")], KEY_VALUE_SCHEMA), batch=1
    )
    table.append(
        create_small_dataframe(spark, [(2, "partial")], KEY_VALUE_SCHEMA), batch=2
    )
    Path(work_dir, "batch=2", "_SUCCESS").unlink()

    assert read_location(spark, work_dir).collect() == [(1, "first")]
    assert table.next_batch() == 2


def test_table_rejects_schema_mismatch(spark, work_dir):
    table = BatchTable(spark, work_dir, KEY_VALUE_SCHEMA).create()
    with pytest.raises(ValueError, match="was created as"):
        BatchTable(spark, work_dir, "key bigint").create()
    with pytest.raises(Exception, match="value"):
        table.append(create_small_dataframe(spark, [(1,)], "key int"))


def test_compaction_preserves_upserted_rows(spark, work_dir, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGE_EVERY", 4)
    table = KeyedTable(spark, work_dir, KEY_VALUE_SCHEMA, ["key"]).create()
    expected = {}
    for step in range(1, 7):
        changes = {step % 3: None if step % 2 else f"v{step}", 10 + step: "new"}
        table.upsert(
            create_small_dataframe(spark, list(changes.items()), KEY_VALUE_SCHEMA)
        )
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())

    assert dict(read_location(spark, work_dir).collect()) == expected
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
        "batch=6",
    }


def test_superseded_batches_are_skipped_and_deleted_only_by_their_writer(
    spark, work_dir, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MERGE_EVERY", 2)
    earlier_run = KeyedTable(spark, work_dir, KEY_VALUE_SCHEMA, ["key"]).create()
    earlier_run.upsert(create_small_dataframe(spark, [(1, "1")], KEY_VALUE_SCHEMA))
    table = KeyedTable(spark, work_dir, KEY_VALUE_SCHEMA, ["key"])
    for step in range(2, 12):
        snapshot = sorted(table.read().collect())
        table.upsert(
            create_small_dataframe(
                spark, [(step, str(step)), (0, str(step))], KEY_VALUE_SCHEMA
            )
        )
        assert sorted(table.read(before=step).collect()) == snapshot

    assert dict(table.read().collect()) == {0: "11"} | {
        step: str(step) for step in range(1, 12)
    }
    active_batches = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_batches == {"batch=8", "batch=10", "batch=11"}
    assert {path.name for path in Path(work_dir).glob("batch=*")} == {
        "batch=1",
        "batch=9",
        *active_batches,
    }


def test_small_upserts_do_not_rewrite_large_table(spark, work_dir, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGE_EVERY", 2)
    initial = spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    table = KeyedTable(spark, work_dir, KEY_VALUE_SCHEMA, ["key"]).seed(initial)

    for value in ("first", "second"):
        batch = table.upsert(
            create_small_dataframe(spark, [(7, value)], KEY_VALUE_SCHEMA)
        )

    assert table.read_batch(batch).collect() == table.read().filter("key = 7").collect()
    assert table.read().count() == 5000


def test_temp_table_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_tables(spark):
        files = materialize(outer_df).inputFiles()

    assert files and not any(exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_decorated_operator_deletes_intermediate_tables(spark):
    intermediate_files = []

    @keeps_only_its_result
    def duplicate_rows(df):
        intermediate_df = materialize(df.repartition(2))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(intermediate_df)

    input_df = materialize(spark.range(3))
    assert duplicate_rows(input_df).count() == 6 and input_df.count() == 3
    assert intermediate_files and not any(
        exists(spark, file) for file in intermediate_files
    )


def test_read_or_create_json_reuses_persisted_value(spark, work_dir):
    assert read_or_create_json(
        spark, f"{work_dir}/choice.json", lambda: {"name": "é"}
    ) == {"name": "é"}
    assert read_or_create_json(spark, f"{work_dir}/choice.json", lambda: "other") == {
        "name": "é"
    }


def test_cleanup_removes_only_newly_created_paths(spark, tmp_path):
    existing_dir = tmp_path / "theirs"
    new_dir = tmp_path / "ours"
    existing_dir.mkdir()
    tracker = OwnFiles(spark)
    tracker.about_to_create(str(existing_dir))
    tracker.about_to_create(str(new_dir))
    new_dir.mkdir()

    tracker.remove_all()

    assert existing_dir.exists() and not new_dir.exists()


def mock_session_without_dir(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_work_folders_are_unique_and_under_configured_shared_directory():
    session = mock_session_without_dir("yarn")
    session.conf.get.return_value = "hdfs:///shared"
    assert work_folder(session, None, "job").startswith("hdfs:///shared/")
    assert work_folder(session, None, "job") != work_folder(session, None, "job")


def test_schema_evolution_reads_old_batches_with_new_columns(spark, work_dir):
    BatchTable(spark, work_dir, KEY_VALUE_SCHEMA).seed(
        create_small_dataframe(spark, [(1, "old")], KEY_VALUE_SCHEMA)
    )
    table = BatchTable(spark, work_dir, "key int, note string").create(evolve=True)
    table.append(create_small_dataframe(spark, [(2, "new")], table.schema))

    assert sorted(read_location(spark, work_dir).collect()) == [(1, None), (2, "new")]


def test_read_overlapping_filters_by_key_range(spark, work_dir):
    def create_keys_df(*keys):
        return create_small_dataframe(
            spark, [(key, None) for key in keys], KEY_VALUE_SCHEMA
        )

    table = BatchTable(spark, work_dir, KEY_VALUE_SCHEMA).seed(
        create_keys_df(1, 9, 10, 11, 20, None)
    )

    assert_same_rows(
        table.read_overlapping(create_keys_df(9, 11, None), "key"),
        create_keys_df(9, 10, 11),
    )
    assert table.read_overlapping(create_keys_df(None), "key").isEmpty()


def test_materialize_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    materialize(spark.range(1))
    assert spark.conf.getAll == original_conf


def test_config_is_restored_after_last_overlapping_context_exits(spark):
    original_conf = spark.conf.getAll
    first = ExitStack()
    second = ExitStack()
    first.enter_context(limit_codegen_method_size(spark))
    second.enter_context(limit_codegen_method_size(spark))
    overridden_conf = spark.conf.getAll

    first.close()
    assert spark.conf.getAll == overridden_conf != original_conf
    second.close()
    assert spark.conf.getAll == original_conf


def test_overwrite_table_replaces_only_previous_output(spark, tmp_path, work_dir):
    overwrite_table(spark.range(5), work_dir)
    assert overwrite_table(spark.range(2), work_dir).count() == 2

    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for existing_path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            overwrite_table(spark.range(1), str(existing_path))
    assert notes.read_text() == "keep me"
