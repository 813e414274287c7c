"""Tests for cross-polytope LSH and nearest neighbour search, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from changeflow.llm import buckets, queries
from changeflow.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from changeflow.llm.neighbours import NeighbourIndex
from tests.helpers import assert_rows, create_df, collect_tuples
from tests.llm.corpus import read_sample_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours_df, vectors, query_ids):
    """Return recall@10, asserting that each query has ten ordered results with exact scores."""
    rows = sorted(collect_tuples(neighbours_df))
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in rows:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert vec_id != query_id and score == pytest.approx(
            distances[vec_id], rel=1e-12
        )
        hits += distances[vec_id] <= np.sort(distances)[10]
    return hits / len(rows)


def test_hadamard_transform_matches_matrix_product():
    values = np.random.default_rng(13).normal(size=(8, 3))
    h2 = np.array([[1, 1], [1, -1]])
    expected = np.kron(h2, np.kron(h2, h2)) @ values
    hadamard_transform(values)
    assert values == pytest.approx(expected)


@pytest.mark.parametrize(
    "size, bucket_count", [(0, 16**2), (40_000, 16**3), (600_000, 16**4)]
)
def test_probes_start_at_query_bucket_and_cover_all_buckets(size, bucket_count):
    hasher = CrossPolytopeHash(7, tables=3, seed=0, size=size)
    assert hasher.buckets == bucket_count
    vector = np.random.default_rng(1).normal(size=7)
    probes = hasher.probes(vector, hasher.buckets)
    assert probes[:, 0].tolist() == hasher.codes(vector[None] * 1e200)[0].tolist()
    assert sorted(probes.ravel()) == list(range(3 * hasher.buckets))
    assert hasher.probes(vector, 9).tolist() == probes[:, :9].tolist()


@pytest.mark.parametrize("noise", [0, 1e-6], ids=["copies", "near copies"])
def test_clustered_vectors_need_few_probes_despite_bucket_skew(
    spark, monkeypatch, noise
):
    monkeypatch.setattr(buckets, "PART_BYTES", 200_000)
    rng = np.random.default_rng(14)
    vectors = rng.normal(size=(60, 50))[rng.integers(60, size=3000)]
    vectors = (vectors + 0.3 * rng.normal(size=vectors.shape)) * rng.uniform(
        1, 2, (3000, 1)
    )
    vectors[2000:] = vectors[0] + noise * rng.normal(size=(1000, 50))
    vectors_df = create_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    index = NeighbourIndex(vectors_df)
    query_df = vectors_df.where(col("vec_id") % 20 == 0)
    tuning = index.tune(query_df, k=10, recall=0.97, sample=50)
    assert tuning.probes <= 8 and tuning.recall >= 0.97
    assert (
        compute_recall(
            index.search(query_df, 10, tuning.probes), vectors, range(0, 3000, 20)
        )
        >= 0.93
    )


def test_duplicate_vectors_return_lowest_ids_excluding_query(spark):
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(300)] + [(300, [1.0, 0.125])]
    vectors_df = create_df(spark, SCHEMA, rows).repartition(5)
    index = NeighbourIndex(vectors_df)
    query_ids = [0, 2, 299, 300]
    for k in (2, 4):
        expected = [
            (query_id, rank, vec_id, 0.125 * (query_id == 300))
            for query_id in query_ids
            for rank, vec_id in enumerate(
                [n for n in range(k + 1) if n != query_id][:k], start=1
            )
        ]
        assert_rows(
            index.search(vectors_df.where(col("vec_id").isin(query_ids)), k, 4),
            expected,
        )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [-1.0, 0.0]),
        (2, [3.0, 0.0]),
        (2, [4.0, 0.0]),
        (1, [1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "'x' AS codes", "'x' AS score"
    )
    index = NeighbourIndex(vectors_df)
    query_df = vectors_df.where("vec_id NOT BETWEEN 1 AND 3")
    expected = [(0, 1, 1, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)]
    assert_rows(index.search(query_df, k=10, probes=1), expected)
    assert_rows(index.nearest(query_df, k=2), expected[:2])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    vectors_df = create_df(spark, SCHEMA, rows)
    assert_rows(NeighbourIndex(vectors_df).nearest(vectors_df), [])


def test_search_has_high_recall_on_sample_embeddings(spark, data_dir):
    rows = sorted(
        read_sample_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    neighbours_df = queries.nearest_neighbours(spark, data_dir)
    assert compute_recall(neighbours_df, vectors, range(0, len(rows), 100)) >= 0.9
