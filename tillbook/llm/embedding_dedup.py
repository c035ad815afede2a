"""Cluster near-duplicate embeddings using LSH collision counting on sorted random projections.

Each vector is the centre of a window on every projection, and cosine similarity is computed only for
pairs that collide in enough windows (query-aware LSH; Huang et al., 2015). A window holds a fixed
fraction of all vectors, so this alone is quadratic. The search therefore runs within cells (buckets)
defined by random hyperplanes, and the bucketing is repeated for enough rounds that a similar pair
almost certainly shares a cell. The ``cutting`` column holds the round index.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    first,
    forall,
    greatest,
    least,
    lit,
    log2,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from tillbook.llm.components import propagate_component_min, find_local_roots
from tillbook.operators.joins import lookup_join
from tillbook.operators.partitions import repartition_without_coalescing
from tillbook.sources.scratch import spill

# Window half-width, in standard deviations of the projected distance of a pair at the similarity threshold.
WINDOW_DEVIATIONS = 2.0
CELL_KEYS = ["group", "cutting", "cell"]
TILE_KEYS = [*CELL_KEYS, "low", "high"]
MATCH_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64(), "links": pa.int64()})


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings and the LSH parameters derived from them.

    A pair at exactly ``min_cosine`` is found with probability at least ``recall``, regardless of table
    size, and more similar pairs with higher probability. Cells average at most ``cell_size`` vectors;
    a cell larger than ``tile_size`` is split into parts that are compared in separate tasks.
    """

    min_cosine: float = 0.98
    recall: float = 0.99999
    projections: int = 32
    cell_size: int = 512
    tile_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "The cosine and the recall must lie between 0 and 1, and projections between 0 and 256"
            )

    @property
    def half_window(self) -> float:
        """Half-width of the collision window around a projected vector."""
        return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold with a false negative rate of at most ``(1 - recall) / 2``."""
        p_hit = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        trials = self.projections
        pmf = (
            math.comb(trials, k) * p_hit**k * (1 - p_hit) ** (trials - k)
            for k in range(trials)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def cuttings(self, planes: int) -> int:
        """Return the number of bucketing rounds needed for a false negative rate of at most ``(1 - recall) / 2``."""
        p_miss = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** planes
        return math.ceil(math.log((1 - self.recall) / 2, p_miss)) if planes else 1

    def cells(self, vectors: np.ndarray, planes: int) -> np.ndarray:
        """Return each vector's cell id for every bucketing round."""
        shape = (self.cuttings(planes), vectors.shape[1], planes)
        normals = np.random.default_rng([self.seed, 0]).standard_normal(shape)
        return ((vectors @ normals > 0) @ (1 << np.arange(planes))).T

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections on which each target falls in each query's window. Expects unit vectors."""
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.projections, queries.shape[1])
        )
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        # Unsigned differences wrap around, so one comparison checks both window bounds.
        rank_type = np.min_scalar_type(2 * len(targets))
        for centres, projected in zip(
            directions @ queries.T, directions @ targets.T, strict=True
        ):
            order = np.argsort(projected)
            ranks = np.empty(len(order), rank_type)
            ranks[order] = np.arange(len(order))
            start = np.searchsorted(
                projected[order], centres - self.half_window, "left"
            ).astype(rank_type)
            end = np.searchsorted(
                projected[order], centres + self.half_window, "right"
            ).astype(rank_type)
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _scale_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast vectors to float64 and scale them losslessly by a power of two to keep their squares in range."""
    vectors = _to_matrix(list_array).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _assign_cells(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per vector and bucketing round, including the vector's cell ids for all rounds."""

    @arrow_udf("array<long>")
    def compute_cells(vectors: pa.Array, planes: pa.Array) -> pa.Array:
        shapes = np.column_stack([pc.list_value_length(vectors), planes])
        cell_ids = [None] * len(vectors)
        for shape in np.unique(shapes, axis=0):
            rows = np.flatnonzero((shapes == shape).all(axis=1))
            for row, cells in zip(
                rows,
                config.cells(
                    _scale_vectors(vectors.take(rows)), int(shape[1])
                ).tolist(),
                strict=True,
            ):
                cell_ids[row] = cells
        return pa.array(cell_ids, pa.list_(pa.int64()))

    planes = greatest(ceil(log2(count("*") / config.cell_size)), lit(0)).alias("planes")
    planes_df = lookup_join(nodes, nodes.groupBy("group").agg(planes), ["group"])
    cells_df = planes_df.withColumn(
        "cells", compute_cells.asNondeterministic()("vector", "planes")
    )
    return cells_df.select(
        "group",
        "node",
        "copies",
        "vector",
        "cells",
        posexplode("cells").alias("cutting", "cell"),
    )


def _assign_tiles(cells_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Hash oversized cells into parts and replicate each vector to every tile (pair of parts) that includes its part."""
    num_parts = ceil(count("*") / config.tile_size).alias("parts")
    oversized_cells = cells_df.groupBy(*CELL_KEYS).agg(num_parts).filter("parts > 1")
    salted_df = lookup_join(cells_df, oversized_cells, CELL_KEYS, "left").fillna(
        {"parts": 1}
    )
    salted_df = salted_df.selectExpr(
        "*",
        "pmod(xxhash64(node), parts) AS part",
        "explode(sequence(0, parts - 1)) AS facing",
    )
    return salted_df.withColumns(
        {"low": least("part", "facing"), "high": greatest("part", "facing")}
    )


def _find_similar_pairs(
    tile: pa.Table, config: SearchConfig, round_idx: int, low: int, high: int
) -> Iterator[tuple[int, np.ndarray]]:
    vectors = _scale_vectors(tile["vector"])
    part_ids = tile["part"].to_numpy()
    cells = _to_matrix(tile["cells"])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    queries = np.flatnonzero(part_ids == low)
    targets = np.flatnonzero(part_ids == high)
    unit_vectors = vectors / norms[:, None]
    is_candidate = (
        config.collisions(unit_vectors[queries], unit_vectors[targets])
        >= config.min_collisions
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        query = queries[row]
        candidates = targets[is_candidate[row]]
        # Deduplicate pairs across rounds: keep a pair only in the first round in which it shares a cell.
        candidates = candidates[
            (cells[candidates, :round_idx] != cells[query, :round_idx]).all(axis=1)
        ]
        cosines = (
            vectors[candidates] @ vectors[query] / (norms[candidates] * norms[query])
        )
        yield query, candidates[cosines >= config.min_cosine]


def _search_tile(
    tile: pa.Table, config: SearchConfig, round_idx: int, low: int, high: int
) -> pa.Table:
    """Return the local component root and number of linked rows for each vector with a match in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    src = [np.arange(0)]
    dst = [np.arange(0)]
    for query, neighbours in _find_similar_pairs(tile, config, round_idx, low, high):
        link_counts[query] += copies[neighbours].sum()
        link_counts[neighbours] += copies[query]
        src.append(np.full(len(neighbours), query))
        dst.append(neighbours)
    roots = nodes[
        find_local_roots(len(nodes), np.concatenate(src), np.concatenate(dst))
    ]
    return pa.table(
        [column[link_counts > 0] for column in (nodes, roots, link_counts)],
        MATCH_SCHEMA,
    )


def _find_matches(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    def process_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, round_idx, _, low, high = (value.as_py() for value in key)
        return _search_tile(tile, config, round_idx, low, high)

    tiles = _assign_tiles(_assign_cells(nodes, config), config).select(
        *TILE_KEYS, "part", "node", "copies", "vector", "cells"
    )
    return (
        repartition_without_coalescing(tiles, *TILE_KEYS)
        .groupBy(*TILE_KEYS)
        .applyInArrow(process_tile, "node long, other long, links long")
    )


def cluster_embeddings(
    df: DataFrame,
    config: SearchConfig = SearchConfig(),
    within: Sequence[str] = (),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links`` to other rows and ``component_id``, the minimum id in its connected component.

    Rows are linked if they match on the ``within`` columns and their double-precision cosine similarity
    is at least ``config.min_cosine``. Identical vectors are deduplicated before the search. Tasks return
    counts and a spanning forest rather than pairs, but a cluster of distinct near-duplicates still takes
    quadratic time.

    A row has no links if any ``within`` column is null or its vector is null, empty, zero or contains a
    null or non-finite element. Vectors of different lengths are never linked. Duplicate rows link to each
    other, and null ids are ignored when labelling components. Other columns are ignored, and empty input
    gives empty output.
    """
    vector = col(vector_column)
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    for name in within:
        is_valid &= col(name).isNotNull()
    group_key = to_json(struct(size(vector), *within))
    content_hash = when(
        is_valid, unhex(md5(concat(group_key, vector.cast("string"))))
    ).alias("content")
    hashed_df = df.select(
        col(id_column).alias("id"),
        content_hash,
        group_key.alias("group"),
        vector.alias("vector"),
    )
    agg_exprs = [
        F.min("id").alias("least_id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    ]
    distinct_df = (
        hashed_df.filter("content IS NOT NULL")
        .groupBy("content", "group")
        .agg(*agg_exprs)
    )
    # Sort so that a retried task assigns the same node ids.
    indexed_df = distinct_df.sortWithinPartitions("content").withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = spill(indexed_df, "vectors")
    matches = spill(_find_matches(nodes, config), "findings")
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = propagate_component_min(
        nodes.drop("vector"), matches.select("node", "other"), "least_id"
    )
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    linked_df = (
        components.join(link_counts, "node", "left")
        .select("content", n_links, "least_id")
        .filter("n_links > 0")
    )
    return lookup_join(
        hashed_df.select("id", "content"), linked_df, ["content"], "left"
    ).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        coalesce("least_id", "id").alias("component_id"),
    )
