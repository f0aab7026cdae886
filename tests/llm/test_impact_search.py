import numpy as np
import pytest

from tests.llm.corpora import (
    INVALID_VECTORS,
    documents,
    quantized_dot_product,
    sort_rows,
    run_duckdb_query,
    write_corpus,
)
from tests.support import assert_same_rows
from troycast.llm import jobs, statements
from troycast.llm.impact_search import ImpactIndex, Shard
from troycast.llm.index_folder import INITIAL_LOAD, IndexFolder
from troycast.llm.searching import NO_SCORE, run_query_blocks
from troycast.llm.vectors import compute_exact_inner_products

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, candidates, k, scale):
    for query_id, query in queries:
        scored = sorted(
            (-quantized_dot_product(query, vector, scale), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_job_matches_reference_sql(spark, small_dir):
    actual = jobs.top_scoring_embeddings(spark, small_dir).toArrow()
    expected = run_duckdb_query(statements.TOP_SCORING_EMBEDDINGS_SQL, small_dir)
    assert actual.schema.types == expected.schema.types and len(actual) == 50
    assert_same_rows(actual, expected)


def test_handles_ties_and_edge_cases_across_shards_and_blocks(spark, tmp_path):
    vectors = np.random.default_rng(0).standard_t(3, (150, 3)).tolist()
    edge_cases = [
        [0.0] * 3,
        [],
        [],
        [1.0, 2.0],
        [3.0, -4.0],
        [5.0],
        [1e7, -1e7, 1e7],
        [0.5] * 3000,
    ]
    valid_rows = list(
        enumerate([*vectors, *[vectors[0]] * 80, *edge_cases, edge_cases[-1]], -20)
    )
    rows = [
        *valid_rows,
        valid_rows[3],
        *enumerate(INVALID_VECTORS, 1000),
        (None, [9.0] * 3),
    ]
    df = documents(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS score", "2 rank", "3 query_id"
    )
    ImpactIndex.build(df, str(tmp_path), scale=16, levels=4, shard_rows=50)
    actual = ImpactIndex(spark, str(tmp_path)).search(df, k=4, block_components=300_000)
    assert sort_rows(actual.collect()) == sort_rows(
        brute_force_top_k(valid_rows, [*valid_rows, valid_rows[3]], 4, 16)
    )


def test_incremental_loads_are_idempotent(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(90, 4)).tolist()))
    ImpactIndex.build(
        documents(spark, rows[:40], VECTOR_SCHEMA),
        str(tmp_path),
        scale=16,
        shard_rows=7,
    )
    index = ImpactIndex(spark, str(tmp_path))
    for _ in range(2):
        index.add(documents(spark, rows[40:], VECTOR_SCHEMA), "later")
    actual = index.search(documents(spark, rows[::9], VECTOR_SCHEMA), k=5)
    assert sort_rows(actual.collect()) == sort_rows(
        brute_force_top_k(rows[::9], rows, 5, 16)
    )
    with pytest.raises(FileExistsError):
        ImpactIndex.build(documents(spark, rows, VECTOR_SCHEMA), str(tmp_path), scale=8)


def test_withdrawn_load_is_excluded_and_can_be_replaced(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(40, 4)).tolist()))
    queries = documents(spark, rows[::9], VECTOR_SCHEMA)
    index = ImpactIndex.build(
        documents(spark, rows[:25], VECTOR_SCHEMA), str(tmp_path), scale=16
    )
    for _ in range(2):
        index.withdraw(INITIAL_LOAD)
    assert ImpactIndex(spark, str(tmp_path)).search(queries, k=3).isEmpty()
    index.add(documents(spark, rows[20:], VECTOR_SCHEMA), INITIAL_LOAD)
    actual = index.search(queries, k=3)
    assert sort_rows(actual.collect()) == sort_rows(
        brute_force_top_k(rows[::9], rows[20:], 3, 16)
    )
    with pytest.raises(KeyError):
        index.withdraw("misspelt")


def test_interrupted_load_is_not_visible_and_can_be_retried(spark, tmp_path):
    def write_then_fail(path):
        spark.range(2).write.parquet(path)
        raise InterruptedError

    with pytest.raises(FileNotFoundError):
        IndexFolder(spark, str(tmp_path))
    IndexFolder.create(spark, str(tmp_path), scale=1)
    index_folder = IndexFolder(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        index_folder.add("rows", write_then_fail)
    assert index_folder.read("id bigint").isEmpty()
    index_folder.add("rows", spark.range(3).write.parquet)
    assert index_folder.read("id bigint").count() == 3


def test_empty_input_returns_no_rows(spark, tmp_path):
    actual = jobs.top_scoring_embeddings(spark, write_corpus(tmp_path))
    assert (
        actual.columns == ["query_id", "rank", "vec_id", "score"] and actual.isEmpty()
    )


@pytest.mark.parametrize("levels", [1, 3, 32])
@pytest.mark.parametrize("length", [1, 5, 64])
def test_pruning_never_drops_a_true_top_k_result(levels, length):
    rng = np.random.default_rng(length)
    vectors = np.int64(
        30 * rng.standard_t(2, (600, length)) * (rng.random((600, length)) < 0.7)
    )
    shard = Shard.of(np.arange(600), vectors, levels)
    for query_id, query in enumerate([*vectors[:40], *-np.abs(vectors[40:50])]):
        scores = np.delete(vectors @ query, query_id)
        top_k_ids = np.delete(np.arange(600), query_id)[scores >= np.sort(scores)[-10]]
        assert set(top_k_ids) <= set(
            shard.prove(query, query_id, 10, NO_SCORE).possible_rows
        )


def test_scan_terminates_early_and_high_threshold_reads_fewer_postings():
    vectors = np.int64(128 * np.random.default_rng(1).normal(size=(8000, 64)))
    shard = Shard.of(np.arange(8000), vectors)
    baseline = shard.prove(vectors[0], 0, 10, NO_SCORE)
    assert (
        baseline.postings_read < 0.9 * len(shard.postings)
        and len(baseline.possible_rows) < 200
    )
    with_threshold = shard.prove(vectors[0], 0, 10, vectors[0] @ vectors[0])
    assert with_threshold.postings_read < 0.6 * baseline.postings_read


def test_query_blocks_respect_size_limit_and_contain_each_query_once(spark, tmp_path):
    queries = spark.range(100).selectExpr(
        "id AS vec_id", "array_repeat(id, 7) AS embedding"
    )
    blocks = []

    def process_block(block):
        blocks.append(block.value["vec_id"].to_pylist())
        return spark.range(len(blocks[-1]))

    assert (
        run_query_blocks(
            queries, process_block, str(tmp_path / "answers"), 1, 300
        ).count()
        == 100
    )
    assert sorted(sum(blocks, [])) == list(range(100)) and max(map(len, blocks)) <= 30


def test_inner_products_are_exact_beyond_float64_and_raise_on_int64_overflow():
    large = np.array([[2**29 + 1, 2**29 - 3]])
    assert (
        compute_exact_inner_products(large, large).item()
        == (2**29 + 1) ** 2 + (2**29 - 3) ** 2
    )
    with pytest.raises(OverflowError):
        compute_exact_inner_products(8 * large, 8 * large)
