"""Tests for versioned tables with atomic commits, and for scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from changeflow.sources import files, versioned
from changeflow.sources.lake import file_stream, lake_scan, working_copy
from changeflow.sources.scratch import materialize, release, scratch_scope, shared_root
from changeflow.sources.versioned import ConcurrentWriteError, VersionedTable
from tests.helpers import (
    append_parquet_file,
    fail_commit_once,
    create_df,
    collect_tuples,
)

SCHEMA = "id bigint"


def ids(spark, *values):
    return create_df(spark, SCHEMA, zip(values)).coalesce(1)


def read_stored_ids(spark, path):
    return sorted(row_id for (row_id,) in collect_tuples(lake_scan(spark, str(path))))


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_earlier_versions_stay_readable(spark, path):
    table = VersionedTable(spark, path, SCHEMA)
    assert collect_tuples(table.read()) == []
    table.append(ids(spark, 1))
    table.append(ids(spark, 2))
    table.replace(table.read().select((col("id") * 10).alias("id")))
    assert read_stored_ids(spark, path) == [10, 20]
    assert collect_tuples(table.read(number=1)) == [(1,)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, path, monkeypatch
):
    table = VersionedTable(spark, path)
    table.append(ids(spark, 1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(8).selectExpr("8 div id AS id"))
    fail_commit_once(monkeypatch, "table")
    with pytest.raises(OSError):
        table.append(ids(spark, 2))
    assert read_stored_ids(spark, path) == [1]
    table.append(ids(spark, 2))
    assert read_stored_ids(spark, path) == [1, 2]


def test_second_concurrent_writer_is_rejected(spark, path):
    first_writer = VersionedTable(spark, path)
    second_writer = VersionedTable(spark, path)
    first_writer.append(ids(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(ids(spark, 1))
    assert read_stored_ids(spark, path) == [1]


def test_append_batch_is_idempotent_and_returns_rows_on_replay(spark, path):
    VersionedTable(spark, path).append_batch(ids(spark, 1), 0)
    assert collect_tuples(
        VersionedTable(spark, path).append_batch(ids(spark, 1), 0)
    ) == [(1,)]
    assert read_stored_ids(spark, path) == [1]


def test_append_rejects_schema_mismatch(spark, path):
    with pytest.raises(ValueError, match="lack the columns"):
        VersionedTable(spark, path, "id int").append(ids(spark, 1))


def test_narrower_declared_schema_cannot_drop_existing_columns(spark, path):
    VersionedTable(spark, path).append(
        create_df(spark, "id bigint, name string", [(1, "a")])
    )
    with pytest.raises(ValueError, match="lack the columns"):
        VersionedTable(spark, path, SCHEMA).append(ids(spark, 2))


def test_plain_parquet_directory_is_not_treated_as_empty_table(spark, path):
    append_parquet_file(ids(spark, 1), path)
    with pytest.raises(ValueError, match="plain Parquet"):
        VersionedTable(spark, path)


def test_file_stream_rejects_versioned_table(spark, path):
    appended_df = VersionedTable(spark, path).append(ids(spark, 1))
    with pytest.raises(ValueError, match="versioned table"):
        file_stream(spark, path, appended_df.schema)


def test_rewrite_replaces_only_affected_files_and_preserves_source(
    spark, tmp_path, path
):
    source_path = tmp_path / "odd name 100%"
    append_parquet_file(ids(spark, 1, 2), source_path)
    append_parquet_file(ids(spark, 3, 4), source_path)
    table = working_copy(spark, str(source_path), path)
    initial_files = set(table.read().inputFiles())

    table.rewrite(lambda df: df.where("id = 3"), lambda df: df.where("id != 3"))
    assert read_stored_ids(spark, path) == [1, 2, 4]
    assert len(initial_files & set(table.read().inputFiles())) == 1
    assert read_stored_ids(spark, source_path) == [1, 2, 3, 4]


def test_working_copy_preserves_partition_columns(spark, tmp_path, path):
    df = create_df(spark, "id bigint, day string", [(1, "monday")])
    df.write.partitionBy("day").parquet(partitioned_path := str(tmp_path / "by_day"))
    assert collect_tuples(working_copy(spark, partitioned_path, path).read()) == [
        (1, "monday")
    ]
    with pytest.raises(FileExistsError):
        working_copy(spark, partitioned_path, path)


@pytest.mark.parametrize("most_files, parts", [(10, 3), (0, 1)])
def test_rewrite_keeps_unaffected_directory_as_single_part(
    spark, path, monkeypatch, most_files, parts
):
    monkeypatch.setattr(versioned, "MAX_TOUCHED_FILES", most_files)
    table = VersionedTable(spark, path)
    table.append(spark.range(0, 80, numPartitions=8))
    table.append(spark.range(80, 100, numPartitions=2))
    table.rewrite(lambda df: df.where("id = 99"), lambda df: df.where("id != 99"))
    assert len(table.version.parts) == parts and read_stored_ids(spark, path) == list(
        range(99)
    )


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    barrier = Barrier(8)

    def try_create_file(attempt):
        file_id, writer_id = divmod(attempt, 8)
        barrier.wait()
        try:
            files.create_text(spark, str(tmp_path / str(file_id)), str(writer_id))
        except FileExistsError:
            return False
        return True

    with ThreadPoolExecutor(8) as pool:
        successes = [
            attempt
            for attempt, created in enumerate(pool.map(try_create_file, range(160)))
            if created
        ]
    assert successes == [
        8 * file_id + int((tmp_path / str(file_id)).read_text())
        for file_id in range(20)
    ]
    assert len(list(tmp_path.iterdir())) == 20


def test_compaction_merges_small_parts_and_skips_large_part(spark, path, monkeypatch):
    table = VersionedTable(spark, path)
    table.append(spark.range(10, 50_000))
    for row_id in range(4):
        table.append(ids(spark, row_id))
    large_part = table.version.parts[0]
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    table.compact()
    assert table.version.parts[0] == large_part and len(table.version.parts) == 2
    assert read_stored_ids(spark, path) == [*range(4), *range(10, 50_000)]


def test_compaction_is_noop_when_all_parts_are_large(spark, path, monkeypatch):
    table = VersionedTable(spark, path)
    for row_id in range(3):
        table.append(ids(spark, row_id))
    monkeypatch.setattr(versioned, "MAX_PARTS", 1)
    monkeypatch.setattr(versioned, "LARGE_PART_BYTES", 1)
    table.compact()
    assert table.version.number == 3


def test_materialize_writes_to_shared_directory(spark):
    (file,) = materialize(ids(spark, 1)).inputFiles()
    assert Path(shared_root(spark)).name in file


def test_materialized_files_are_deleted_on_release_and_scope_exit(spark):
    outer_df = materialize(ids(spark, 1))
    with scratch_scope():
        written_files = [*outer_df.inputFiles(), *materialize(outer_df).inputFiles()]
    release(outer_df.select("id"))
    assert [files.exists(spark, file) for file in written_files] == [True, False]
    release(outer_df)
    assert not files.exists(spark, written_files[0])


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_root(configured_session) == "hdfs:///work"


def test_shared_root_creates_default_directory_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert shared_root(session) == shared_root(session)
    assert Path(shared_root(session)).is_dir()
