import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, sort_rows, read_rows
from troycast.llm import jobs, neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1].item(), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def random_vectors(count, dimension):
    rng = np.random.default_rng(dimension)
    scales = 10 ** rng.uniform(-3, 1, (count, 1))
    return np.float32(rng.standard_t(3, (count, dimension)) * scales).tolist()


def make_tile(vectors):
    return neighbours.QuantizedTile.of(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    )


def test_job_matches_brute_force_on_sample_table(spark, small_dir):
    rows = read_rows(small_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert sort_rows(jobs.nearest_embeddings(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_search_handles_multiple_blocks_ties_and_invalid_vectors(spark):
    vectors = random_vectors(200, 8)
    valid_rows = list(
        enumerate([*vectors, *[vectors[0]] * 100, [1.0, 2.0], [3.0, -4.0], [5.0]], -20)
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *([bad] + [9.0] * 7 for bad in (None, np.nan, -np.inf)),
    ]
    rows = [
        *valid_rows,
        valid_rows[3],
        *enumerate(invalid_vectors, 1000),
        (None, [9.0] * 8),
    ]
    vectors_df = documents(spark, rows, VECTOR_SCHEMA)
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df, k=5, block_components=700
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


@pytest.mark.parametrize("dimension", [1, 64, 2000])
def test_score_bounds_contain_exact_scores(dimension):
    tile = make_tile(random_vectors(150, dimension))
    lower, upper = neighbours.score_bounds(tile, tile)
    exact = tile.vectors @ tile.vectors.T
    assert tile.codes.dtype == np.int8
    assert (lower <= exact).all() and (exact <= upper).all()
    assert np.median((upper - lower) / np.outer(tile.norm, tile.norm)) < 0.15


def test_heaps_retain_top_k_across_tiles():
    vectors = random_vectors(2 * neighbours.TILE_CANDIDATES + 3, 4)
    heaps = neighbours.TopKHeaps(7)
    neighbours.search_blocks(make_tile(vectors[:3]), make_tile(vectors), heaps)
    expected = brute_force_top_k(
        list(enumerate(vectors[:3])), list(enumerate(vectors)), 7
    )
    actual_ids = heaps.to_batch()["vec_ids"].flatten().to_pylist()
    assert actual_ids == [vec_id for _, _, vec_id, _ in expected]
