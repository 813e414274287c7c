"""Near-duplicate detection using a chosen-path set similarity join.

Implements Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
tree node samples a few positions of the MinHash signature and assigns each of its documents to one
child per position, keyed by the token there. Small nodes are compared pairwise, first by signature
and then on the full shingle sets. All trees are traversed together in a few passes.

Branching never separates nearly identical documents, so large groups of them need another stopping
condition. Large nodes are therefore also compared in random slices, which quickly merges such a
group into one component. After that, only the node's other members need to be compared with the
group, and a node that lies within a single component is pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from changeflow.functions.rows import empty_dataframe, sum_or_zero
from changeflow.llm.arrays import to_binary_array, flatten_bytes, least_connected
from changeflow.llm.documents import DOCUMENT_KEY, document_key, uniform, join_results
from changeflow.llm.path_forest import SIGNATURE_SIZE, ForestConfig, plan_forest
from changeflow.llm.shingles import ShingleSets
from changeflow.llm.tasks import Columns, iter_groups, map_batches, map_groups
from changeflow.operators.graph import connected_components
from changeflow.operators.skew import lookup_join
from changeflow.sources.scratch import materialize, release

# Broadcast up to this many requests (about 30 MB) to avoid shuffling texts and signatures.
BROADCAST_REQUESTS = 250_000
# Nodes with a smaller share of a component may be dissimilar (e.g. in a chain) and are not pooled.
_POOLED_SHARE = 0.125


def _long_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


_SIGNATURE_SCHEMA = pa.schema(
    _long_fields(*DOCUMENT_KEY, "n_shingles")
    + [(name, pa.binary()) for name in ("fingerprint", "tokens", "sketch")]
)
_REQUEST_SCHEMA = pa.schema(_long_fields("meeting", "doc_id", "text_hash", "component"))
_EDGE_SCHEMA = pa.schema(_long_fields("doc_id", "component"))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity for two shingle sets to match, from 0.5 to 1.
        shingle_words: Number of words per shingle.
        recall: Minimum probability of finding a matching pair; see ``plan_forest``.
        leaf_size: Nodes with at most this many documents are compared exhaustively.
        seed: Random seed that determines the trees.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size >= 2
        ):
            raise ValueError("the threshold, recall or leaf size is out of range")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, adding ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the minimum id in a connected component of matches, and the document with
    that id is kept. Every match is verified on the full shingle sets of the complete texts; see
    ``ShingleSets``. Empty sets (e.g. from null text) match nothing. Neither do rows with a null id,
    which get a null component and are kept. Duplicate rows are preserved and get the same result;
    different texts that share an id may merge their components. Empty input returns an empty
    result, and existing columns with the output names are overwritten.
    """
    texts_df = docs.select(*document_key(), "text")
    signatures_df = materialize(
        map_batches(
            texts_df,
            partial(_compute_signatures, similarity=similarity),
            _SIGNATURE_SCHEMA,
        )
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    # Identical sets already match, so deduplicate by fingerprint and index only the minimum id.
    representative = F.min(
        struct(*DOCUMENT_KEY, "n_shingles", "tokens", "sketch")
    ).alias("least")
    unique_sets_df = materialize(
        signatures_df.where(is_matchable)
        .groupBy("fingerprint")
        .agg(representative)
        .select("fingerprint", "least.*")
    )
    fingerprints_df = materialize(signatures_df.drop("tokens", "sketch"))
    release(signatures_df)
    labels_df = _find_components(unique_sets_df, texts_df, similarity)

    components_df = _with_component_labels(unique_sets_df, labels_df).select(
        "fingerprint", "component"
    )
    labelled_df = lookup_join(fingerprints_df, components_df, ["fingerprint"])
    results_df = materialize(labelled_df.drop("fingerprint").distinct())
    release(fingerprints_df, unique_sets_df, labels_df)

    def build_output_columns(result: Column) -> dict[str, Column]:
        doc_id = col("doc_id").cast("long")
        component = when(doc_id.isNotNull(), coalesce(result["component"], doc_id))
        return {
            "n_shingles": result["n_shingles"],
            "component_id": component,
            "kept": component.eqNullSafe(doc_id),
        }

    return join_results(docs, results_df, build_output_columns)


def _find_components(
    sets_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` label of each ``doc_id`` that is connected to a smaller id."""
    leaf_size = similarity.leaf_size
    forest = plan_forest(
        sets_df.count(), similarity.threshold, similarity.recall, leaf_size
    )
    labels_df = empty_dataframe(sets_df.sparkSession, from_arrow_schema(_EDGE_SCHEMA))
    roots = explode(sequence(lit(1), lit(forest.trees)))
    parents_df = _with_component_labels(sets_df, labels_df).withColumn("node", roots)
    to_release, texts_shuffled = [], False
    for prev_level, level in pairwise([0, *forest.stops]):
        members_df = materialize(_branch(parents_df, forest, level - prev_level))
        release(*to_release)
        if texts_shuffled:
            # Keep only the active texts to avoid shuffling the whole corpus on every pass.
            active_keys_df = members_df.select(*DOCUMENT_KEY)
            prev_texts_df = texts_df
            texts_df = materialize(
                texts_df.join(active_keys_df, list(DOCUMENT_KEY), "left_semi")
            )
            release(prev_texts_df)
        # Finalizing a node costs one scan per slice of outsiders; each extra level also costs one.
        max_outsiders = leaf_size * (forest.depth - level if prev_level else 1)
        should_split = (col("outsiders") > max_outsiders) & lit(level < forest.depth)
        nodes_df = materialize(
            _find_unresolved_nodes(members_df).withColumn("goes_on", should_split)
        )
        to_release = [members_df, nodes_df]

        size = col("size")
        num_unresolved, num_to_split = nodes_df.agg(
            sum_or_zero(size), F.sum(when(should_split, size))
        ).first()
        sketches_df = _lookup_documents(
            sets_df,
            _assign_to_nodes(members_df, nodes_df, labels_df, leaf_size),
            num_unresolved,
        )
        candidates_df = materialize(
            _find_candidates(_assign_tiles(sketches_df, leaf_size), forest, similarity)
        )
        texts_shuffled = (num_candidates := candidates_df.count()) > BROADCAST_REQUESTS
        if num_candidates:
            labels_df = _merge_components(
                labels_df,
                _lookup_documents(texts_df, candidates_df, num_candidates),
                similarity,
            )
        release(candidates_df)
        if not num_to_split:
            break
        active_nodes_df = nodes_df.where("goes_on").select("node")
        active_members_df = lookup_join(
            members_df.drop("component"), active_nodes_df, ["node"], "left_semi"
        )
        parents_df = _lookup_documents(
            sets_df, _with_component_labels(active_members_df, labels_df), num_to_split
        )
    release(*to_release)
    return labels_df


def _lookup_documents(
    table: DataFrame, requests: DataFrame, max_requests: int
) -> DataFrame:
    """Join requests to a large table on the document key, broadcasting them if few enough."""
    requests_df = (
        broadcast(requests) if max_requests <= BROADCAST_REQUESTS else requests
    )
    return table.join(requests_df, list(DOCUMENT_KEY))


def _with_component_labels(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    joined_df = df.join(labels_df, "doc_id", "left")
    return joined_df.withColumn("component", coalesce("component", "doc_id"))


def _branch(members_df: DataFrame, forest: ForestConfig, num_levels: int) -> DataFrame:
    """Descend ``num_levels``, assigning members to one child per sampled signature position."""
    num_forks = math.floor(forest.forks) + (uniform("node") < forest.forks % 1).cast(
        "int"
    )
    position = pmod(xxhash64("node", "fork"), lit(SIGNATURE_SIZE)).cast("int")
    token = substring("sketch", position + 1, 1), substring(
        "tokens", 2 * position + 1, 2
    )
    child_id = xxhash64("node", "fork", *token)
    for _ in range(num_levels):
        exploded_df = members_df.withColumn(
            "fork", explode(sequence(lit(1), num_forks))
        )
        members_df = exploded_df.withColumn("node", child_id)
    return members_df.select("node", *DOCUMENT_KEY, "component")


def _find_unresolved_nodes(members_df: DataFrame) -> DataFrame:
    """Return statistics for the nodes that span multiple components.

    ``size`` is the member count, ``major`` is the largest component, and ``outsiders`` is the
    number of members outside that component.
    """
    max_component_size = F.max("count")
    return (
        members_df.groupBy("node", "component")
        .count()
        .groupBy("node")
        .agg(
            F.sum("count").alias("size"),
            max_by("component", "count").alias("major"),
            (F.sum("count") - max_component_size).alias("outsiders"),
        )
        .where(col("outsiders") > 0)
    )


def _assign_to_nodes(
    members_df: DataFrame, nodes_df: DataFrame, labels_df: DataFrame, leaf_size: int
) -> DataFrame:
    """Join the members of unresolved nodes to the statistics of the node they are compared in.

    A large component dominates a node in every tree, with mostly the same outsiders. Terminal nodes
    that hold a large share of the same component are pooled, so that those outsiders are compared
    with it only once.
    """
    major_size = col("size") - col("outsiders")
    component_sizes_df = labels_df.groupBy(col("component").alias("major")).count()
    dominated_nodes_df = nodes_df.where(
        ~col("goes_on") & (major_size > leaf_size)
    ).join(component_sizes_df, "major")
    poolable_nodes_df = materialize(
        dominated_nodes_df.where(major_size >= _POOLED_SHARE * col("count"))
    )
    if poolable_nodes_df.isEmpty():
        return lookup_join(members_df, nodes_df, ["node"], "inner")

    poolable_members_df = lookup_join(
        members_df, poolable_nodes_df.select("node", "major"), ["node"], "inner"
    )
    pooled_df = materialize(
        poolable_members_df.withColumn("node", xxhash64("major"))
        .drop("major")
        .distinct()
    )
    pool_stats_df = _find_unresolved_nodes(pooled_df).withColumn("goes_on", lit(False))
    other_nodes_df = nodes_df.join(poolable_nodes_df, "node", "left_anti")
    return lookup_join(
        members_df.union(pooled_df),
        other_nodes_df.union(pool_stats_df),
        ["node"],
        "inner",
    )


def _assign_tiles(members_df: DataFrame, leaf_size: int) -> DataFrame:
    """Assign node members to tiles of roughly ``leaf_size`` to ``2 * leaf_size`` documents.

    A node's members are hash-partitioned into columns. If the node will be split further, each
    column is a tile. For a terminal node, the outsiders are also partitioned into rows, and each
    (row, column) pair is a tile.
    """

    def count_slices(count_col: str) -> Column:
        return ceil(col(count_col) / leaf_size)

    def get_slice_id(count_col: str) -> Column:
        return pmod(xxhash64("node", "doc_id"), count_slices(count_col)) + 1

    def get_tile_id(row: Column, column: Column) -> Column:
        return xxhash64("node", row, column)

    first_slice = lit(1).cast("long")
    rows = sequence(
        first_slice,
        when(col("goes_on"), first_slice).otherwise(count_slices("outsiders")),
    )
    member_tiles = transform(rows, lambda row: get_tile_id(row, get_slice_id("size")))
    columns = sequence(first_slice, count_slices("size"))
    outsider_tiles = transform(
        columns, lambda column: get_tile_id(get_slice_id("outsiders"), column)
    )
    is_terminal_outsider = ~col("goes_on") & (col("component") != col("major"))
    tiles = when(
        is_terminal_outsider, array_union(member_tiles, outsider_tiles)
    ).otherwise(member_tiles)
    is_leaf = (col("size") <= leaf_size).alias("is_leaf")
    passthrough_cols = [*DOCUMENT_KEY, "component", "n_shingles", "sketch"]
    return members_df.select(explode(tiles).alias("tile"), is_leaf, *passthrough_cols)


def _find_candidates(
    tiles: DataFrame, forest: ForestConfig, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate groups, keyed by ``meeting``, whose sketches indicate a possible match."""
    screen_fn = partial(
        _screen_candidates,
        min_agreement=forest.min_agreement,
        threshold=similarity.threshold,
    )
    return map_groups(tiles, "tile", screen_fn, _REQUEST_SCHEMA).distinct()


def _merge_components(
    labels_df: DataFrame, meetings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the candidate groups and return the labels with matching components merged."""
    texts_df = meetings.select("meeting", "component", "text")
    verify_fn = partial(_verify_candidates, similarity=similarity)
    edges_df = materialize(map_groups(texts_df, "meeting", verify_fn, _EDGE_SCHEMA))
    if not edges_df.isEmpty():
        labels_df = connected_components(labels_df.union(edges_df)).toDF(
            *_EDGE_SCHEMA.names
        )
    release(edges_df)
    return labels_df


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Compute each document's shingle count, fingerprint and MinHash signature.

    ``sketch`` holds the lowest byte of each MinHash value and ``tokens`` holds the next two. The
    highest byte is almost always zero.
    """
    for batch in batches:
        shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
        min_hashes = shingle_sets.min_hashes(SIGNATURE_SIZE, similarity.seed)
        matrices = (
            shingle_sets.fingerprints(),
            (min_hashes >> 8).astype(np.uint16),
            min_hashes.astype(np.uint8),
        )
        binary_columns = [
            to_binary_array(
                matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
            ).cast(pa.binary())
            for matrix in matrices
        ]
        yield [*batch.select(DOCUMENT_KEY).columns, shingle_sets.sizes, *binary_columns]


def _screen_candidates(
    tiles: pa.RecordBatch, bounds: np.ndarray, min_agreement: int, threshold: float
) -> Iterator[Columns]:
    """Compare sketches pairwise within each tile and yield the clusters as candidate groups."""
    doc_ids, components, sizes, tile_ids = (
        tiles[name].to_numpy() for name in ("doc_id", "component", "n_shingles", "tile")
    )
    sketches = flatten_bytes(tiles["sketch"])[0].reshape(-1, SIGNATURE_SIZE)
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    clusters = rows = np.arange(len(doc_ids))
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < tile_ends[rows]]
        paired_rows = rows + offset
        min_sizes, max_sizes = np.sort([sizes[rows], sizes[paired_rows]], axis=0)
        is_unlinked = (components[rows] != components[paired_rows]) & (
            clusters[rows] != clusters[paired_rows]
        )
        left = rows[is_unlinked & (min_sizes + 1 > threshold * max_sizes)]
        left = left[
            (sketches[left] == sketches[left + offset]).sum(axis=1) >= min_agreement
        ]
        if len(left):
            merged_labels = least_connected(
                len(clusters), clusters[left], clusters[left + offset]
            )
            clusters = merged_labels[clusters]

    candidate_rows = np.flatnonzero(np.bincount(clusters)[clusters] > 1)
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, clusters, doc_ids)
    # Key leaf clusters by minimum doc id alone, so a cluster found by many trees is verified once.
    group_ids = min_doc_ids[clusters] ^ np.where(tiles["is_leaf"], 0, tile_ids)
    yield [
        group_ids[candidate_rows],
        *tiles.select([*DOCUMENT_KEY, "component"]).take(candidate_rows).columns,
    ]


def _verify_candidates(
    meetings: pa.RecordBatch, bounds: np.ndarray, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Check Jaccard similarity within each candidate group and yield edges between components.

    Uses the full shingle sets and integer arithmetic, so the threshold comparison is exact.
    """
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    components, component_indices = np.unique(
        meetings["component"].to_numpy(), return_inverse=True
    )
    root_rows = []
    for start, group in zip(bounds, iter_groups(meetings, bounds)):
        shingle_sets = ShingleSets(group["text"], similarity.shingle_words)
        intersection = shingle_sets.overlaps()
        union = shingle_sets.sizes[:, None] + shingle_sets.sizes - intersection
        edges = np.nonzero(
            threshold.denominator * intersection >= threshold.numerator * union
        )
        root_rows.append(start + least_connected(group.num_rows, *edges))
    roots = least_connected(
        len(components), component_indices, component_indices[np.concatenate(root_rows)]
    )
    is_linked = components[roots] != components
    yield [components[is_linked], components[roots[is_linked]]]
