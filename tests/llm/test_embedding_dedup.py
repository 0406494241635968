import duckdb
import numpy as np
import pyarrow as pa
import pytest

from fathomark.llm import queries
from fathomark.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from fathomark.llm.queries_sql import EMBEDDING_GROUPS
from fathomark.llm.sphere_cells import VoronoiCells, normalize_rows
from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN, assert_results_equal, run_sql, table

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, NAN],
    [1.0, INF],
    [-INF, 1.0],
]


def make_near_duplicate_vectors(dim: int, n_bases: int) -> np.ndarray:
    """Generate three noisy variants per random unit vector, straddling the similarity threshold."""
    rng = np.random.default_rng(dim)
    bases = normalize_rows(rng.normal(size=(n_bases, dim))).repeat(3, axis=0)
    return bases + 0.27 * normalize_rows(rng.normal(size=bases.shape))


def brute_force_groups(embeddings) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings.toArrow())
        return pa.table(connection.sql(EMBEDDING_GROUPS))


def test_voronoi_cells_separate_orthogonal_clusters():
    noise = np.random.default_rng(0).normal(0, 0.05, (300, 3))
    unit_vectors = normalize_rows(np.tile(np.eye(3), (100, 1)) + noise)
    cell_ids, is_near = VoronoiCells.fit(unit_vectors, 3, n_rounds=5).locate(
        unit_vectors, margin=0.19
    )
    assert cell_ids.tolist() == [0, 1, 2] * 100
    assert (is_near.sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(cell_rows=40, tile_rows=60)]
)
def test_matches_brute_force_regardless_of_partitioning(spark, search):
    chain = [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 5, 0.3)]
    extremes = [[3e38, 3e38], [1e-40, 1e-40]]
    vectors = [
        *make_near_duplicate_vectors(16, 120).tolist(),
        *chain,
        *extremes,
        *[[2.0, 0.0]] * 150,
        *INVALID_EMBEDDINGS * 2,
    ]
    rows = [(1000 - i, vector, int(i < 90)) for i, vector in enumerate(vectors)]
    rows += [(1, [2.0, 0.0], None), (2, [2.0, 0.0], None), (3, [2.0, 0.0], 5)]
    embeddings = table(spark, "embeddings", rows)
    expected = brute_force_groups(embeddings)
    assert {0, 1, 2} < set(expected["n_links"].to_pylist())
    assert_results_equal(
        find_near_duplicate_vectors(
            with_conflicting_columns(embeddings), search=search
        ),
        expected,
    )


def test_reduced_search_margin_maintains_high_recall(spark):
    embeddings = table(
        spark,
        "embeddings",
        [(i, v, 0) for i, v in enumerate(make_near_duplicate_vectors(64, 500))],
    )
    result = find_near_duplicate_vectors(
        embeddings, search=SearchConfig(cell_rows=30, reach=0.3)
    ).toArrow()
    approx_counts = result.sort_by("vec_id")["n_links"].to_numpy()
    exact_counts = (
        brute_force_groups(embeddings).sort_by("vec_id")["n_links"].to_numpy()
    )
    assert (approx_counts <= exact_counts).all()
    assert approx_counts.sum() >= 0.95 * exact_counts.sum() > 0


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, [1.0, 0.0], 0),
        (4, [1.0, 0.1], 0),
        (4, [1.0, 0.1], 0),
        (None, [0.0, 1.0], 0),
    ]
    result = find_near_duplicate_vectors(table(spark, "embeddings", rows)).collect()
    expected = [
        (None, 2, 4, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 0, None, True),
    ]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, "embeddings", [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_results_equal(
        queries.embedding_groups(spark, data_dir), run_sql(data_dir, EMBEDDING_GROUPS)
    )
