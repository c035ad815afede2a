"""Tests that LSH collision counting finds the same similar pairs as a brute-force comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import components, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, assert_same_rows
from tillbook.llm.embedding_dedup import SearchConfig, cluster_embeddings
from tillbook.llm.queries import embedding_duplicates
from tillbook.session import settings

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def table(rows: list[tuple]) -> pa.Table:
    return with_conflicting_columns(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Unrelated vectors, a cluster near the cosine threshold, a transitive chain, duplicates and invalid vectors."""
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(16)
    samples = [
        (vector, i % 2)
        for i, vector in enumerate(rng.standard_normal((120, 16)).tolist())
    ]
    samples += [
        ((centre + 0.12 * rng.standard_normal(16)).tolist(), 0) for _ in range(90)
    ]
    samples += [
        ([math.cos(0.19 * step), math.sin(0.19 * step)], 1)
        for step in rng.permutation(20)
    ]
    samples += [(centre.tolist(), label) for label in (0, 0, 0, 1, None, None)] + [
        ((3 * centre).tolist(), 0)
    ]
    samples += [
        (invalid, 1)
        for invalid in (
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [1.0, math.nan],
            [1.0, math.inf],
        )
    ] * 2
    rows = [(vec_id, *row) for vec_id, row in enumerate(samples)]
    return [*rows, rows[0], (None, *samples[1]), (None, [1.0, 2.0, 3.0], 5)]


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    def normalize(vector, label):
        values = np.array(vector or [0], float)
        return (
            values / np.linalg.norm(values)
            if label is not None and 0 < abs(values).sum() < math.inf
            else None
        )

    normalized = {
        i: unit_vector
        for i, row in enumerate(rows)
        if (unit_vector := normalize(*row[1:])) is not None
    }
    candidates = [
        (a, b)
        for a in normalized
        for b in normalized
        if a != b and rows[a][2] == rows[b][2]
    ]
    edges = [
        (a, b)
        for a, b in candidates
        if len(normalized[a]) == len(normalized[b])
        and normalized[a] @ normalized[b] >= 0.98
    ]
    member_ids = [
        {rows[i][0] for i in component} - {None}
        for component in components(len(rows), edges)
    ]
    return [
        (row[0], sum(a == i for a, _ in edges), min(member_ids[i], default=None))
        for i, row in enumerate(rows)
    ]


def test_edges_and_clusters_match_brute_force(spark, tmp_path, vectors):
    pq.write_table(table(vectors), tmp_path / "embeddings.parquet")
    expected = [(*row, row[0] == row[2]) for row in brute_force_groups(vectors)]
    assert_same_rows(embedding_duplicates(spark, str(tmp_path)), expected)


def test_counts_each_edge_once_across_cells_and_tiles(spark, vectors):
    with settings(spark, {**LARGE_DATA_CONF, "spark.tillbook.rowsPerTask": "5000"}):
        result_df = cluster_embeddings(
            spark.createDataFrame(table(vectors)),
            SearchConfig(cell_size=16, tile_size=24),
            ["label"],
        )
        assert_same_rows(result_df, brute_force_groups(vectors))


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(spark.createDataFrame(table([]))).collect() == []


def test_meets_recall_at_threshold_and_prunes_unrelated_pairs():
    config = SearchConfig(recall=0.95, projections=24)
    rng = np.random.default_rng(1)
    left, orthogonal = np.linalg.qr(rng.standard_normal((1500, 256, 2)))[0].transpose(
        2, 0, 1
    )
    right = 0.98 * left + math.sqrt(1 - 0.98**2) * orthogonal
    is_candidate = config.collisions(left, right) >= config.min_collisions
    shares_cell = (config.cells(left, planes=12) == config.cells(right, planes=12)).any(
        axis=1
    )
    assert (is_candidate.diagonal() & shares_cell).mean() >= 0.95
    assert is_candidate.sum() - is_candidate.trace() < len(left) / 10
