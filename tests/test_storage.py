"""Tables and logs apply each write exactly once, stay readable during writes and never lose a file."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from apronlog.session import session_settings
from apronlog.sources import folders
from apronlog.sources.keyed_table import MAX_PARTS, KeyedTable, read_table
from apronlog.sources.logs import (
    append_segment,
    read_log,
    stored_meanwhile,
    write_and_reload,
)
from tests.support.rows import create_df

SCHEMA = StructType().add("key", "long").add("value", "string")


def create_key_value_df(spark, values):
    return create_df(
        spark, [{"key": key, "value": value} for key, value in values.items()], SCHEMA
    )


def create_failing_df(spark):
    """Return a DataFrame whose write fails after some tasks have finished."""
    return spark.range(0, 8, 1, 8).selectExpr(
        "id AS key", "IF(id = 7, raise_error('disk full'), 'new') AS value"
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable.ensure(spark, str(tmp_path / "table"), ["key"], SCHEMA)


def test_table_matches_reference_dict_across_commits(
    spark, tmp_path, table, as_if_large
):
    rng, expected = Random(0), {}
    for commit in range(2 * MAX_PARTS + 2):
        keys = range(3000) if commit == 0 else rng.sample(range(-10, 20), 8)
        changes = {
            key: rng.choice([None, f"{commit}", f"{rng.random()}"]) for key in keys
        }
        previous_snapshot = dict(expected)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        table.upsert(
            create_key_value_df(spark, changes),
            f"commit-{commit}",
            remove=isnull("value"),
        )

        assert sorted(table.read().collect()) == sorted(expected.items())
        assert (
            dict(table.read(before=f"commit-{commit}").collect()) == previous_snapshot
        )

    assert len({Path(file).parent for file in table.read().inputFiles()}) <= MAX_PARTS
    assert table.superseded()
    assert not any(
        f"{folder}/" in file
        for folder in table.superseded()
        for file in table.read().inputFiles()
    )
    matched_df = table.lookup(create_key_value_df(spark, changes))
    assert sorted(matched_df.collect()) == sorted(
        (key, expected[key]) for key in changes if key in expected
    )
    assert (
        dict(read_table(spark, str(tmp_path / "table"), SCHEMA).collect()) == expected
    )


def test_commit_writes_only_upserted_rows(spark, table):
    table.upsert(create_key_value_df(spark, dict.fromkeys(range(100), "old")), "first")
    assert table.upsert(create_key_value_df(spark, {5: "new"}), "second").collect() == [
        (5, "new")
    ]


def test_duplicate_commit_is_skipped(spark, table):
    for label, value in [("first", "a"), ("second", "b"), ("first", "c")]:
        table.upsert(create_key_value_df(spark, {1: value}), label)
    assert table.read().collect() == [(1, "b")]
    assert table.last_label() == "second"


def test_failed_commit_leaves_table_unchanged(spark, table):
    table.upsert(create_key_value_df(spark, {1: "old"}), "first")
    with pytest.raises(Exception, match="disk full"):
        table.upsert(create_failing_df(spark), "second")
    assert table.read().collect() == [(1, "old")]
    table.upsert(create_key_value_df(spark, {1: "new"}), "second")
    assert table.read().collect() == [(1, "new")]


def test_table_can_be_queried_by_name(spark, table):
    table.publish_as("named_entries")
    assert spark.table("named_entries").collect() == []
    table.upsert(create_key_value_df(spark, {1: "a", 2: "a", 3: "a"}), "first")
    table.upsert(
        create_key_value_df(spark, {1: "b", 2: None}), "second", remove=isnull("value")
    )
    table.publish_as("named_entries")
    assert dict(spark.newSession().sql("SELECT * FROM named_entries").collect()) == {
        1: "b",
        3: "a",
    }


def test_location_cannot_be_reused_for_another_table(spark, tmp_path, table):
    with pytest.raises(ValueError, match="another table"):
        KeyedTable.ensure(spark, str(tmp_path / "table"), ["value"], SCHEMA)


def test_append_segment_is_atomic_and_idempotent(spark, tmp_path):
    append_segment(create_key_value_df(spark, {1: "a"}), str(tmp_path), "first")
    with pytest.raises(Exception, match="disk full"):
        append_segment(create_failing_df(spark), str(tmp_path), "second")
    for _ in range(2):
        append_segment(create_key_value_df(spark, {2: "b"}), str(tmp_path), "second")
    assert sorted(read_log(spark, str(tmp_path), SCHEMA).collect()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_existing_output_is_never_overwritten(spark, tmp_path):
    written_df = write_and_reload(
        create_key_value_df(spark, {1: "a"}), str(tmp_path / "log")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_and_reload(create_key_value_df(spark, {1: "b"}), str(tmp_path / "log"))
    assert written_df.collect() == [(1, "a")]


def test_cleanup_bounds_folder_count_and_preserves_commits_from_other_runs(
    spark, tmp_path, table
):
    table.upsert(create_key_value_df(spark, {-1: "inherited"}), "earlier-run")
    with session_settings(spark, {folders.CLEANUP_DELAY_SETTING: "0"}):
        writer = KeyedTable(spark, str(tmp_path / "table"))
    for commit in range(50):
        writer.upsert(create_key_value_df(spark, {commit: "new"}), f"commit-{commit}")
        assert (
            len(folders.Folder(spark, str(tmp_path / "table")).names()) <= MAX_PARTS + 3
        )
    assert sorted(row.key for row in table.read().collect()) == list(range(-1, 50))
    assert table.has_commit("earlier-run")


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = folders.new_scratch_path(spark, "test")
    second_path = folders.new_scratch_path(spark, "test")
    shared_folder = (
        spark.conf.get(folders.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert first_path.startswith(shared_folder)


def test_temporary_files_are_deleted_on_context_exit(spark):
    with stored_meanwhile(
        create_key_value_df(spark, {1: "a"}), "test"
    ) as materialized_df:
        assert materialized_df.collect() == [(1, "a")]
        files = [folders.Folder(spark, file) for file in materialized_df.inputFiles()]
    assert files
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("label", ["", "_hidden", "../outside", "a*"])
def test_append_segment_rejects_invalid_label(spark, tmp_path, label):
    with pytest.raises(ValueError, match="cannot name a segment"):
        append_segment(create_key_value_df(spark, {1: "a"}), str(tmp_path), label)
