"""Approximate nearest neighbour search by Euclidean distance, using multiprobe cross-polytope LSH.

Every vector is indexed in one bucket per hash table. A query probes its nearest buckets, and exact
distances are computed only for the vectors in them. The number of probes needed for a target
recall is tuned beforehand against brute-force results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    sequence,
    size,
    xxhash64,
)

from changeflow.llm.arrays import to_list_array, to_matrix
from changeflow.llm.buckets import VectorBuckets
from changeflow.llm.cross_polytope import CrossPolytopeHash
from changeflow.llm.tasks import Columns, add_columns, map_batches
from changeflow.sources.scratch import materialize, release

# If this many probes per table still miss the target recall, brute force is cheaper.
MAX_PROBES = 4096
_PROBES_PER_BATCH = 1 << 18
# Brute force hash-partitions the vectors by id into a few buckets and probes all of them.
_BRUTE_FORCE_BUCKETS = 4

_CODES_SCHEMA = pa.schema([("codes", pa.list_(pa.int64()))])
_PROBE_SCHEMA = pa.schema([("vec_id", pa.int64()), ("bucket", pa.int64())])


@dataclass(frozen=True)
class TuningResult:
    """The number of ``probes`` per table (None for brute force) and the measured ``recall``."""

    probes: int | None
    recall: float


class _Candidates(NamedTuple):
    hashed: VectorBuckets
    dealt: VectorBuckets


class NeighbourIndex:
    """An LSH index over the valid rows of a DataFrame with ``vec_id`` and ``embedding`` columns.

    Indexed rows and queries are dropped if their id is null, or if their vector is null, all zeros,
    not of the indexed data's most common dimension, or has a null or non-finite element. Rows are
    deduplicated by id, keeping the vector that sorts first. Other columns are ignored, and the
    input may be empty.

    The hash depends only on direction. Vectors with very different norms need more probes for the
    same recall, which ``tune`` accounts for.

    Args:
        vectors_df: The rows to index.
        tables: Number of hash tables. More tables mean fewer distance computations.
        seed: Seed for the random rotations.
    """

    def __init__(self, vectors_df: DataFrame, tables: int = 16, seed: int = 0):
        most_common_dimension = mode(size("embedding"), deterministic=True)
        dimension, num_vectors = (
            _filter_valid_vectors(vectors_df)
            .agg(most_common_dimension, count("*"))
            .first()
        )
        self._hash = hasher = CrossPolytopeHash(
            dimension or 1, tables, seed, num_vectors
        )

        def compute_codes(embeddings: pa.Array) -> Columns:
            buckets = hasher.codes(to_matrix(embeddings))
            return [
                to_list_array(buckets.ravel(), tables * np.arange(len(buckets) + 1))
            ]

        self._rows = materialize(
            add_columns(
                self._fitting(vectors_df), ["embedding"], compute_codes, _CODES_SCHEMA
            )
        )
        self._contenders_by_k: dict[int, _Candidates] = {}

    def nearest(
        self, queries_df: DataFrame, k: int = 10, recall: float = 0.97
    ) -> DataFrame:
        """Run ``search`` with the probe count that ``tune`` selects for the target recall."""
        return self.search(queries_df, k, self.tune(queries_df, k, recall).probes)

    def tune(
        self, queries_df: DataFrame, k: int, recall: float, sample: int = 200
    ) -> TuningResult:
        """Find the minimum number of probes that reaches the target ``recall``.

        Ground truth is computed by brute force for at most ``sample`` queries, selected by a hash
        of their ids. Only those queries and their neighbours' buckets are collected to the driver.
        """
        sample_df = materialize(
            self._fitting(queries_df).orderBy(xxhash64("vec_id")).limit(sample)
        )
        ground_truth_df = materialize(self._brute_force(sample_df, k))
        neighbour_rows = (
            self._rows.join(broadcast(ground_truth_df), "vec_id")
            .select("query_id", "codes")
            .collect()
        )
        codes_by_query: dict[int, list[list[int]]] = {}
        for query_id, codes in neighbour_rows:
            codes_by_query.setdefault(query_id, []).append(codes)
        query_vectors = dict(sample_df.collect())
        release(sample_df, ground_truth_df)

        probe_limit = 64
        while neighbour_rows and probe_limit <= MAX_PROBES:
            required_probes = np.concatenate(
                [
                    self._probes_needed(
                        query_vectors[qid], codes_by_query[qid], probe_limit
                    )
                    for qid in codes_by_query
                ]
            )
            probes = int(
                np.sort(required_probes)[math.ceil(recall * len(required_probes)) - 1]
            )
            if probes <= probe_limit:
                return TuningResult(probes, float(np.mean(required_probes <= probes)))
            probe_limit *= 4
        return TuningResult(None, 1.0)

    def search(self, queries_df: DataFrame, k: int, probes: int | None) -> DataFrame:
        """Return each query's ``k`` nearest candidates, or all other vectors if there are fewer.

        A query never matches the row with its own id. It falls back to brute force if its buckets
        hold too few vectors. If ``probes`` is None, all queries use brute force.

        Returns:
            ``query_id``, a 1-based ``rank``, ``vec_id``, and the double-precision distance as
            ``score``. Ties are broken by the smaller id.
        """
        valid_queries_df = materialize(self._fitting(queries_df))
        if probes is None:
            return self._brute_force(valid_queries_df, k)
        probes_df = materialize(self._probed_buckets(valid_queries_df, probes))
        neighbours_df = materialize(
            self._contenders(k).hashed.nearest(valid_queries_df, probes_df, k)
        )
        complete_ids_df = neighbours_df.where(col("rank") == k).select("query_id")
        incomplete_df = materialize(
            valid_queries_df.join(complete_ids_df.toDF("vec_id"), "vec_id", "left_anti")
        )
        release(valid_queries_df, probes_df)
        if incomplete_df.isEmpty():
            return neighbours_df
        return neighbours_df.join(complete_ids_df, "query_id", "left_semi").unionByName(
            self._brute_force(incomplete_df, k)
        )

    def _fitting(self, vectors_df: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(vectors_df).where(
            size("embedding") == self._hash.dimension
        )
        return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def _contenders(self, k: int) -> _Candidates:
        """Return the rows eligible for a query's top ``k``, bucketed for LSH and for brute force.

        Identical vectors tie, and ties are broken by the smaller id. Only the ``k`` smallest ids
        among duplicates can be returned, plus one more in case the query is among them. Each task
        applies this limit before the shuffle, so heavily duplicated vectors do not slow queries.
        """
        if k not in self._contenders_by_k:
            row_number = F.row_number().over(
                Window.partitionBy("embedding").orderBy("vec_id")
            )
            ranked_df = self._rows.withColumn("place", row_number)
            candidates_df = materialize(
                ranked_df.where(col("place") <= k + 1).drop("place")
            )
            num_candidates = candidates_df.count()
            dimension = self._hash.dimension
            lsh_df = candidates_df.withColumn("bucket", explode("codes"))
            brute_force_df = candidates_df.withColumn(
                "bucket", pmod(xxhash64("vec_id"), _BRUTE_FORCE_BUCKETS)
            )
            self._contenders_by_k[k] = _Candidates(
                VectorBuckets(lsh_df, num_candidates * self._hash.tables, dimension),
                VectorBuckets(brute_force_df, num_candidates, dimension),
            )
        return self._contenders_by_k[k]

    def _probes_needed(
        self, query: list[float], codes: list[list[int]], limit: int
    ) -> np.ndarray:
        """Return the probes per table needed to find each neighbour, or ``limit + 1`` if missed."""
        probed_buckets = self._hash.probes(np.array(query), limit)
        hits = (probed_buckets == np.array(codes)[:, :, None]).any(axis=1)
        return np.where(hits.any(axis=1), hits.argmax(axis=1), limit) + 1

    def _brute_force(self, queries_df: DataFrame, k: int) -> DataFrame:
        all_buckets = explode(
            sequence(lit(0).cast("long"), lit(_BRUTE_FORCE_BUCKETS - 1))
        )
        probes_df = queries_df.select("vec_id", all_buckets.alias("bucket"))
        return self._contenders(k).dealt.nearest(queries_df, probes_df, k)

    def _probed_buckets(self, queries_df: DataFrame, probes: int) -> DataFrame:
        hasher = self._hash
        chunk_size = max(1, _PROBES_PER_BATCH // (probes * self._hash.tables))

        def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    ids, vectors = batch.slice(start, chunk_size).columns
                    buckets = np.stack(
                        [hasher.probes(vector, probes) for vector in to_matrix(vectors)]
                    )
                    yield [ids.to_numpy().repeat(buckets[0].size), buckets.ravel()]

        return map_batches(
            queries_df.select("vec_id", "embedding"), generate_probes, _PROBE_SCHEMA
        )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    valid_df = vectors_df.where(col("vec_id").isNotNull() & is_valid)
    return valid_df.select(col("vec_id").cast("long"), "embedding")
