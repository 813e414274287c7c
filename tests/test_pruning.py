"""Tests that pruning a stored table never drops rows that match the batch."""

import pytest

from changeflow.operators.pruning import (
    DAY_BLOCK,
    MAX_BLOCKS,
    MAX_RANGES,
    near,
    prune_to_batch,
)
from tests.helpers import (
    START_TIME,
    assert_rows,
    at,
    create_df,
    get_physical_plan,
    collect_tuples,
)


@pytest.fixture
def stored(spark):
    return create_df(spark, "id bigint", zip([None, *range(1000)]))


def test_clustered_batch_prunes_to_narrow_ranges(spark, stored):
    batch_df = create_df(spark, "id bigint", zip([None, 3, 5, 990]))
    assert_rows(stored.where(near(batch_df, "id", 10)), zip([None, 3, 4, 5, 990]))
    assert_rows(prune_to_batch(stored, batch_df, "id", 10), zip([None, 3, 5, 990]))


def test_sparse_batch_prunes_largest_gaps(spark, stored):
    batch_ids = {*range(0, 500, 20), 999}
    batch_df = create_df(spark, "id bigint", zip(batch_ids))
    retained_ids = {
        value for (value,) in collect_tuples(stored.where(near(batch_df, "id", 10)))
    }
    assert (
        len(batch_ids) > MAX_RANGES
        and batch_ids < retained_ids
        and retained_ids.isdisjoint(range(500, 999))
    )


def test_empty_batch_prunes_all_rows_and_oversized_batch_prunes_none(spark, stored):
    assert stored.where(near(spark.range(0), "id", 10)).count() == 0
    assert stored.where(near(spark.range(MAX_BLOCKS + 1), "id", 1)).count() == 1001


def test_timestamp_ranges_preserve_microseconds_and_are_pushed_down(spark, data):
    timestamps = [at(microseconds=-1), START_TIME, at(days=3, microseconds=999)]
    batch_df = create_df(spark, "updated_at timestamp", zip(timestamps))
    condition = near(batch_df, "updated_at", DAY_BLOCK)
    assert_rows(batch_df.where(condition), zip(timestamps))
    assert "GreaterThanOrEqual(updated_at" in get_physical_plan(
        data.read("lake_orders").where(condition)
    )
