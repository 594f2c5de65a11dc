"""Near-duplicate detection by exact cosine similarity, using tiling and PCA-based pruning.

Rotating unit vectors onto their principal axes preserves cosine similarity but concentrates most of
each dot product in the leading dimensions. The remaining dimensions contribute at most the product
of the two suffix norms, so a comparison stops once that upper bound falls below the threshold.

Exact duplicates are merged first. Each label's distinct vectors are sorted along the first axis and
split into tiles. Two tiles are compared only if their ranges on that axis are close enough to allow
a link. Each comparison emits link counts and a spanning forest, never the linked pairs themselves.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.batches import Batches, map_batches
from aislewise.llm.components import merge_sets, with_component_minimum
from aislewise.operators.joins import lookup_join, never_broadcast
from aislewise.operators.ranking import with_running_total
from aislewise.session import shuffle_partitions
from aislewise.sources.scratch import staged

# Larger tiles are replicated to fewer tile pairs. This caps a tile at 8 MB of floats.
_MAX_TILE_ELEMENTS = 1 << 21

# Tiles are compared in blocks of this many vectors per side, which fit in the CPU cache.
_BLOCK_SIZE = 256

# Fractions of the dimensions after which the upper bound is checked.
_PRUNING_FRACTIONS = (0.25, 0.375, 0.5, 0.75, 1.0)

# Bounds are relaxed by this much so that rounding errors in the rotation cannot drop a link.
_ROUNDING_TOLERANCE = 1e-9


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.93, tile_size: int | None = None
) -> DataFrame:
    """Link near-duplicate vectors (``vec_id``, ``embedding``) within each ``label``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the smallest id in the connected component) and ``kept`` (whether
    that id is the row's own). Every pair with cosine similarity at or above ``threshold`` is linked.

    Rows are never linked if the label is null, or if the vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different lengths are never linked. Duplicate rows link to
    each other and get identical results. Rows with a null id are linked as usual but never kept.
    Empty input returns no rows. Other columns are ignored, regardless of their names.

    ``tile_size`` does not affect the result. It defaults to the number of vectors per shuffle
    partition, capped to fit in task memory.
    """
    if not -1 <= threshold <= 1 or (tile_size is not None and tile_size < 1):
        raise ValueError("threshold must be a cosine, and tile_size must be positive")
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    node = F.when(is_valid, F.xxhash64("label", "embedding")).alias("node")
    group = F.xxhash64("label", F.size("embedding")).alias("group")
    keyed_vectors = vectors.select("vec_id", node, group, "embedding")
    distinct_vectors = staged(
        keyed_vectors.filter(F.col("node").isNotNull())
        .groupBy("node", "group", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    )

    axes = vectors.sparkSession.sparkContext.broadcast(
        fit_principal_axes(distinct_vectors)
    )
    if tile_size is None:
        rows_per_partition = distinct_vectors.count() // shuffle_partitions(
            vectors.sparkSession
        )
        tile_size = max(
            _BLOCK_SIZE,
            min(rows_per_partition, _MAX_TILE_ELEMENTS // max(len(axes.value), 1)),
        )

    def compare_tile_pairs(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield _compare_tiles(left.values, right.values, axes.value, threshold)

    tile_pairs = _candidate_tile_pairs(
        _build_tiles(distinct_vectors, axes.value[:, :1], tile_size), threshold
    )
    edges = staged(
        map_batches(
            tile_pairs, compare_tile_pairs, "left bigint, right bigint, links bigint"
        )
    )
    degrees = edges.groupBy(F.col("left").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = with_component_minimum(
        distinct_vectors.select("node", "copies", "first"), edges, "first"
    )
    nodes = staged(nodes.join(degrees, "node", "left"))

    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    component_id = F.coalesce("first", "vec_id")
    return lookup_join(
        keyed_vectors.select("vec_id", "node"), nodes, ["node"], "left", has_copies=True
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def fit_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, by descending variance.

    The axes are fitted on all vectors of the most common length. Others are compared unrotated.
    """
    dims = vectors.agg(F.mode(F.size("embedding"), True)).first()[0]
    if dims is None:
        return np.eye(0)

    def accumulate_moments(batches: Batches) -> Iterator[list]:
        sums = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            augmented = np.c_[
                _l2_normalize(_to_scaled_matrix(batch["embedding"])),
                np.ones(len(batch)),
            ]
            sums += augmented.T @ augmented
        yield [np.arange(sums.size), sums.ravel()]

    embeddings = vectors.filter(F.size("embedding") == dims).select("embedding")
    cells = (
        map_batches(embeddings, accumulate_moments, "cell int, value double")
        .groupBy("cell")
        .sum("value")
    )
    sums = cells.toArrow().sort_by("cell")[1].to_numpy().reshape(dims + 1, dims + 1)
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def _build_tiles(
    distinct_vectors: DataFrame, first_axis: np.ndarray, tile_size: int
) -> DataFrame:
    """Split each group's vectors into tiles with ``low`` and ``high`` bounds on the first axis."""

    def project(batches: Batches) -> Iterator[list]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique():
                same_length = batch.filter(pc.equal(lengths, length))
                normalized = _l2_normalize(_to_scaled_matrix(same_length["embedding"]))
                yield [
                    same_length["node"],
                    same_length["group"],
                    _rotate(normalized, first_axis)[:, 0],
                ]

    vectors = distinct_vectors.select("node", "group", "embedding")
    projections = staged(
        map_batches(vectors, project, "node bigint, group bigint, lead double")
    )
    ranked = with_running_total(
        projections, "rank", F.lit(1), ["lead", "node"], ["group"]
    )
    members = F.collect_list(F.struct("node", "copies", "embedding")).alias("members")
    return staged(
        ranked.join(never_broadcast(distinct_vectors.drop("group")), "node")
        .groupBy("group", F.ceil(F.col("rank") / tile_size).alias("tile"))
        .agg(F.min("lead").alias("low"), F.max("lead").alias("high"), members)
    )


def _max_link_distance(threshold: float) -> float:
    """Return the maximum distance between two linked unit vectors along any axis."""
    return math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)


def _candidate_tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the members of tile pairs that may contain a link; ``left`` is empty for self-pairs."""
    max_distance = _max_link_distance(threshold)
    upper_bounds = tiles.select("group", "tile", "high")
    lower_bounds = tiles.select("group", F.col("tile").alias("partner"), "low")
    is_candidate = (F.col("tile") <= F.col("partner")) & (
        F.col("low") - F.col("high") <= max_distance
    )
    pairs = (
        lookup_join(upper_bounds, lower_bounds, ["group"])
        .filter(is_candidate)
        .select("group", "tile", "partner")
    )

    members = never_broadcast(tiles.select("group", "tile", "members"))
    left_members = F.when(F.col("tile") < F.col("partner"), F.col("members")).otherwise(
        F.array()
    )
    return (
        pairs.join(members, ["group", "tile"])
        .select("group", F.col("partner").alias("tile"), left_members.alias("left"))
        .join(members, ["group", "tile"])
        .select("left", F.col("members").alias("right"))
    )


def _compare_tiles(
    left: pa.StructArray, right: pa.StructArray, axes: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Return the node, component root and linked row count of each linked vector in a tile pair."""
    nodes, copies, embeddings = pa.concat_arrays(
        [left, right.cast(left.type)]
    ).flatten()
    nodes = nodes.to_numpy()
    copies = copies.to_numpy()
    vectors = _to_scaled_matrix(embeddings)
    rotated = _rotate(_l2_normalize(vectors), axes)
    norms = np.linalg.norm(vectors, axis=1)
    pruning_dims = sorted(
        {math.ceil(fraction * rotated.shape[1]) for fraction in _PRUNING_FRACTIONS}
    )
    suffix_norms = {
        dim: np.linalg.norm(rotated[:, dim:], axis=1) for dim in pruning_dims
    }
    projections = rotated[:, 0]

    def split_blocks(start: int, stop: int) -> list[np.ndarray]:
        return np.split(
            start + np.argsort(projections[start:stop]),
            range(_BLOCK_SIZE, stop - start, _BLOCK_SIZE),
        )

    blocks = split_blocks(len(left), len(nodes))
    block_pairs = (
        product(split_blocks(0, len(left)), blocks)
        if left
        else combinations_with_replacement(blocks, 2)
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, columns in block_pairs:
        if projections[columns[0]] - projections[rows[-1]] > _max_link_distance(
            threshold
        ):
            continue
        is_off_diagonal = rows is not columns
        rows, columns = _prune_by_bound(
            rotated, suffix_norms, rows, columns, threshold - _ROUNDING_TOLERANCE
        )
        similarities = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        is_linked = (similarities >= threshold) & (
            is_off_diagonal | (rows[:, None] < columns)
        )
        if is_linked.any():
            link_counts[rows] += is_linked @ copies[columns]
            link_counts[columns] += copies[rows] @ is_linked
            row_idx, column_idx = np.nonzero(is_linked)
            roots = merge_sets(roots, rows[row_idx], columns[column_idx])
    return [
        nodes[link_counts > 0],
        nodes[roots[link_counts > 0]],
        link_counts[link_counts > 0],
    ]


def _prune_by_bound(
    rotated: np.ndarray,
    suffix_norms: dict[int, np.ndarray],
    rows: np.ndarray,
    columns: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Accumulate partial dot products, pruning rows and columns that cannot reach ``min_similarity``.

    ``suffix_norms`` maps each dimension where the bound is checked to the vectors' norms from that
    dimension onward.
    """
    dot_products = 0.0
    for start, stop in pairwise([0, *suffix_norms]):
        dot_products += rotated[rows, start:stop] @ rotated[columns, start:stop].T
        is_candidate = (
            dot_products
            + np.outer(suffix_norms[stop][rows], suffix_norms[stop][columns])
            >= min_similarity
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            break
        dot_products = dot_products[row_mask][:, column_mask]
    return rows, columns


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaled by powers of two to avoid overflow."""
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotate(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return vectors @ axes if vectors.shape[1] == len(axes) else vectors
