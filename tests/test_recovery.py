"""End-to-end tests for checkpoint loss recovery and purges, from the lake to the fact table."""

import pytest
from pyspark.sql.functions import lit

from changeflow.operators.pruning import ID_BLOCK
from changeflow.sources import versioned
from changeflow.sources.lake import lake_scan
from changeflow.sources.topics import FolderTopics
from changeflow.streaming.recoverable import RecoverableLake
from changeflow.streaming.runner import await_streams
from tests.helpers import (
    assert_rows,
    append_parquet_file,
    fail_commit_once,
    records,
    create_test_warehouse,
    stage_totals,
    collect_tuples,
)


def test_recovery_avoids_data_loss_duplicates_and_restoring_purged_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 1)
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    warehouse = create_test_warehouse(spark, tmp_path / "warehouse")

    def open_lake():
        return RecoverableLake(spark, f"{tmp_path}/lake")

    def publish(offset, *changes):
        values = [
            dict(zip(("order_id", "__ts_ms", "__deleted"), change))
            for change in changes
        ]
        append_parquet_file(records(spark, values, offset), topics.path)

    def load_and_get_order_ids():
        for _ in range(2):
            open_lake().load(warehouse)
        facts = sorted(collect_tuples(warehouse.facts(), "order_id"))
        assert facts == sorted(
            collect_tuples(lake_scan(spark, f"{tmp_path}/lake"), "order_id")
        )
        return [order_id for (order_id,) in facts]

    publish(10, (1, 1), (2, 1), (2, 1))
    await_streams(open_lake().start(topics.stream(), f"{tmp_path}/lost"))
    assert load_and_get_order_ids() == [1, 2, 2]

    publish(5, (3, 1), (1, 2, "true"))
    assert collect_tuples(open_lake().recover(topics.read())) == [(0, 2, 5, 6)]
    fail_commit_once(monkeypatch, "fact_orders")
    with pytest.raises(OSError):
        open_lake().load(warehouse)
    assert load_and_get_order_ids() == [1, 1, 2, 2, 3]

    fail_commit_once(monkeypatch, "fact_orders")
    with pytest.raises(OSError):
        open_lake().purge(topics.read(), warehouse)
    open_lake().purge(topics.read(), warehouse)
    assert collect_tuples(
        open_lake().recover(topics.read())
    ) == [] and load_and_get_order_ids() == [2, 2, 3]

    publish(20, (1, 3))
    await_streams(open_lake().start(topics.stream(), f"{tmp_path}/new"))
    assert load_and_get_order_ids() == [1, 2, 2, 3]


def test_recovery_scans_topic_once_for_offset_ranges_and_once_for_records(
    spark, tmp_path
):
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    lake = RecoverableLake(spark, f"{tmp_path}/lake")

    def make_tombstones(partition, offset, count):
        tombstones_df = records(spark, [None] * count, offset)
        return tombstones_df.withColumn("record_partition", lit(partition))

    ingested_df = make_tombstones(0, ID_BLOCK - 2, 4).union(
        make_tombstones(1, 5 * ID_BLOCK, 1)
    )
    lake.recover(ingested_df)
    # Duplicate the ingested records so the topic dominates the scanned row count.
    duplicates_df = ingested_df.crossJoin(spark.range(400)).drop("id")
    append_parquet_file(
        duplicates_df.union(make_tombstones(1, ID_BLOCK - 1, 2)), topics.path
    )
    with stage_totals(spark) as metrics:
        assert_rows(lake.recover(topics.read()), [(1, 2, ID_BLOCK - 1, ID_BLOCK)])
    assert metrics["scanned"] < 2.5 * 2000


def test_purge_scans_each_table_once_to_match_and_once_to_rewrite(spark, tmp_path):
    warehouse = create_test_warehouse(spark, tmp_path / "warehouse")
    lake = RecoverableLake(spark, f"{tmp_path}/lake")
    deletes = [
        {"order_id": key, "__ts_ms": 2, "__deleted": "true"} for key in (1, -1, None)
    ]
    assert_rows(
        lake.purge(records(spark, deletes), warehouse), [(1, 2, 0, 0), (-1, 2, 0, 0)]
    )

    retained_keys = [None, None, *range(2, 1998)]
    lake.recover(
        records(spark, [{"order_id": key} for key in (1, 1, *retained_keys)]).coalesce(
            1
        )
    )
    lake.load(warehouse)
    with stage_totals(spark) as metrics:
        assert_rows(
            lake.purge(records(spark, deletes), warehouse),
            [(1, 2, 2, 2), (-1, 2, 0, 0)],
        )
    assert metrics["scanned"] < 4.5 * 2000
    for df in (lake_scan(spark, f"{tmp_path}/lake"), warehouse.facts()):
        assert_rows(df.select("order_id"), [(key,) for key in retained_keys])
