"""Tests for store commits, stage caching and dataset exports."""

from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException

from geopanel.jobs.exports import save_dataset
from geopanel.sources.files import HadoopDirectory
from geopanel.sources.store import Store, stage_tables
from tests.support import create_df, to_sorted_tuples


def test_replace_and_append(spark, store):
    store.commit(
        replace={"a": spark.range(2)}, append={"b": spark.range(1)}, notes={"n": 1}
    )
    snapshot_df = store.read("a")
    store.commit(replace={"a": spark.range(5, 6)}, append={"b": spark.range(1)})

    reopened = Store(spark, store.path)
    assert to_sorted_tuples(reopened.read("a")) == [(5,)]
    assert to_sorted_tuples(reopened.read("b")) == [(0,), (0,)]
    assert reopened.note("n") == 1
    assert to_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert len(store.unused_folders("a")) == 1 and not store.unused_folders("b")


def test_failed_commit_leaves_tables_unchanged(spark, store):
    store.commit(replace={"a": spark.range(1)})
    failing_df = spark.range(3).selectExpr("if(id = 2, raise_error('lost'), id) AS id")
    with pytest.raises(PySparkException, match="lost"):
        store.commit(replace={"a": spark.range(9), "b": failing_df}, notes={"n": 1})
    assert to_sorted_tuples(store.read("a")) == [(0,)]
    assert store.note("n") is None
    with pytest.raises(LookupError):
        store.read("b")


def test_store_path_can_contain_glob_characters(spark, tmp_path):
    store = Store(spark, tmp_path / "out [v1] {a,b}*")
    store.commit(replace={"a": spark.range(1)})
    assert to_sorted_tuples(store.read("a")) == [(0,)]


def test_reopened_store_loads_latest_commit(spark, store):
    for commit_number in range(21):
        store.commit(notes={"n": commit_number})
        assert Store(spark, store.path).note("n") == commit_number


def test_append_rejects_schema_mismatch(spark, store):
    store.commit(append={"a": spark.range(1)})
    with pytest.raises(ValueError, match="cannot append"):
        store.commit(append={"a": spark.range(1).toDF("other")})


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.publish("note", "first é")
    with pytest.raises(FileExistsError):
        directory.publish("note", "second")
    assert directory.read("note") == "first é"


def test_stage_rebuilds_only_on_refresh_or_settings_change(spark, tmp_path):
    build_calls = []

    def run_stage(**options):
        def build():
            build_calls.append(options)
            return {"rows": spark.range(3)}

        assert (
            stage_tables(spark, str(tmp_path), build, **options).read("rows").count()
            == 3
        )
        return len(build_calls)

    assert run_stage(settings={"day": 1}) == 1
    assert run_stage(settings={"day": 1}) == 1
    assert run_stage(settings={"day": 1}, refresh=True) == 2
    assert run_stage(settings={"day": 2}) == 3


def test_csv_export_preserves_special_characters_and_is_idempotent(spark, store):
    rows = [(1, ' a, "b"\né '), (2, None), (3, "back\\slash")]
    for _ in range(2):
        saved_df = save_dataset(
            create_df(spark, rows, "id int, text string").repartition(2), store, "csv"
        )
    assert to_sorted_tuples(saved_df) == rows
    (folder,) = store.folders("default")
    assert {
        path.read_text().splitlines()[0] for path in Path(folder).glob("*.csv")
    } == {"id,text"}


def test_external_readers_see_only_latest_export_and_previous_is_retained(spark, store):
    for start_id in (0, 5):
        save_dataset(spark.range(start_id, start_id + 10), store, "csv")
    (previous_folder,) = store.unused_folders("default")
    for folder, start_id in ((f"{store.path}/default", 5), (previous_folder, 0)):
        assert to_sorted_tuples(
            duckdb.sql(f"FROM '{folder}/**/*.csv'").fetchall()
        ) == to_sorted_tuples(zip(range(start_id, start_id + 10)))


def test_export_does_not_overwrite_unmanaged_folder(spark, store):
    (unmanaged_folder := Path(store.path, "default")).mkdir(parents=True)
    (unmanaged_folder / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="not written by this library"):
        save_dataset(spark.range(1), store, "csv")
    assert [path.name for path in unmanaged_folder.iterdir()] == ["notes.txt"]


def test_partitioned_append_overwrites_only_matching_partitions(spark, store):
    for rows in ([], [(1, "a"), (2, "b")], [(3, "b"), (4, "c")]):
        store.commit(
            append={"t": create_df(spark, rows, "n int, p string")}, split_by={"t": "p"}
        )
        assert store.read("t").columns == ["n"]
    assert to_sorted_tuples(store.read("t")) == [(1,), (3,), (4,)]
    assert to_sorted_tuples(store.read("t", parts={"a", "z"})) == [(1,)]
    assert [Path(folder).name for folder in store.unused_folders("t")][1:] == ["p=b"]


def test_save_dataset_validates_format_and_name(spark, store):
    with pytest.raises(ValueError, match="xml"):
        save_dataset(spark.range(1), store, "xml")
    with pytest.raises(ValueError, match="plain name"):
        save_dataset(spark.range(1), store, "csv", "../elsewhere")
    assert not Path(store.path).exists()
    assert to_sorted_tuples(save_dataset(spark.range(1), store, "table", "named")) == [
        (0,)
    ]
    assert store.has("named")
