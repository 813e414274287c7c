"""Exact nearest-neighbour search within the buckets that each query probes.

Buckets are hashed into roughly equal partitions, and oversized buckets are first split into slices.
A query is sent once to each partition containing one of its buckets, so its shuffle cost scales
with the number of probes rather than the index size. Each task holds one partition's vectors in
memory at a time and streams its queries.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    dense_rank,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from changeflow.llm.arrays import to_matrix, concat_ranges, run_bounds
from changeflow.llm.tasks import Columns, iter_groups, map_batches
from changeflow.operators.skew import lookup_join
from changeflow.sources.scratch import materialize

PART_BYTES = 8 << 20
SLICES_PER_PARTITION = 8

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


class VectorBuckets:
    """A bucketed vector index.

    Args:
        entries_df: One row per vector and bucket, with ``bucket``, ``vec_id`` and ``embedding``.
        count: The number of entries.
        dimension: The embedding dimension.
    """

    def __init__(self, entries_df: DataFrame, count: int, dimension: int):
        rows_per_slice = max(1, PART_BYTES // (8 * dimension * SLICES_PER_PARTITION))
        parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
        self._parts = max(
            parallelism, math.ceil(count / (rows_per_slice * SLICES_PER_PARTITION))
        )
        self._entries = entries_df
        slice_counts_df = entries_df.groupBy("bucket").agg(
            ceil(F.count("*") / rows_per_slice).alias("slices")
        )
        self._crowded = materialize(slice_counts_df.where(col("slices") > 1))

    def nearest(self, queries_df: DataFrame, probes: DataFrame, k: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within its probed buckets.

        The query itself is excluded, and ties go to the smaller ID.

        Args:
            queries_df: The ``vec_id`` and ``embedding`` of each query.
            probes: One row per query ``vec_id`` and ``bucket`` to probe.
            k: The number of neighbours.
        """
        num_slices = coalesce("slices", lit(1))
        vectors_df = lookup_join(self._entries, self._crowded, ["bucket"]).select(
            self._part(pmod(xxhash64("vec_id"), num_slices)),
            "vec_id",
            "embedding",
            "bucket",
        )
        routed_queries_df = (
            lookup_join(probes, self._crowded, ["bucket"])
            .withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
            .groupBy(self._part(col("slice")), "vec_id")
            .agg(collect_set("bucket").alias("probed"))
            .join(queries_df, "vec_id")
        )
        combined_df = vectors_df.unionByName(
            routed_queries_df, allowMissingColumns=True
        )
        flagged_df = combined_df.withColumn("is_query", col("probed").isNotNull())
        sorted_df = flagged_df.repartition("part").sortWithinPartitions(
            "part", "is_query"
        )
        # A vector found by multiple hash tables has the same score, and thus rank, each time.
        rank = dense_rank().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        candidates_df = map_batches(
            sorted_df, lambda batches: _search_partitions(batches, k), _RESULT_SCHEMA
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.where(col("rank") <= k).distinct()

    def _part(self, slice_index: Column) -> Column:
        return pmod(xxhash64("bucket") % self._parts + slice_index, self._parts).alias(
            "part"
        )


class _VectorPartition:
    """The vectors in one partition, sorted by bucket."""

    def __init__(self, entries: pa.RecordBatch):
        entries = entries.sort_by("bucket")
        self._buckets = entries["bucket"].to_numpy()
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = to_matrix(entries["embedding"])

    def search(self, queries: pa.RecordBatch, k: int) -> Columns:
        """Return each query's ``k`` nearest neighbours within this partition."""
        query_ids = queries["vec_id"].to_numpy()
        probed_buckets = queries["probed"].to_numpy(False)
        query_rows = zip(query_ids, to_matrix(queries["embedding"]), probed_buckets)
        ids, scores = zip(*[self._nearest(*query, k) for query in query_rows])
        return [
            query_ids.repeat(list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]

    def _nearest(
        self, query_id: int, vector: np.ndarray, buckets: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self._buckets, buckets)
        rows = concat_ranges(
            starts, np.searchsorted(self._buckets, buckets, "right") - starts
        )
        rows = rows[self._ids[rows] != query_id]
        ids, first_indices = np.unique(self._ids[rows], return_index=True)
        distances = np.sqrt(
            np.square(self._vectors[rows[first_indices]] - vector).sum(axis=1)
        )
        top_k = np.argsort(distances, kind="stable")[:k]
        return ids[top_k], distances[top_k]


def _search_partitions(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    def iter_sub_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["part"].to_numpy(), batch["is_query"].to_numpy(
                zero_copy_only=False
            )
            yield from iter_groups(batch, run_bounds(*keys))

    def get_group_key(sub_batch: pa.RecordBatch) -> tuple[int, bool]:
        return sub_batch["part"][0].as_py(), sub_batch["is_query"][0].as_py()

    partition_cache: dict[int, _VectorPartition] = {}
    for (partition_id, is_query), group in groupby(iter_sub_batches(), get_group_key):
        if not is_query:
            partition_cache = {
                partition_id: _VectorPartition(pa.concat_batches(list(group)))
            }
        elif partition_id in partition_cache:
            yield from (
                partition_cache[partition_id].search(queries, k) for queries in group
            )
