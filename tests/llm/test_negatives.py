import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    INVALID_VECTORS,
    documents,
    quantized_dot_product,
    sort_rows,
    run_duckdb_query,
    write_corpus,
)
from tests.support import assert_same_rows, make_df
from troycast.llm import hilbert, jobs, statements
from troycast.llm.index_folder import INITIAL_LOAD
from troycast.llm.negatives import CandidatePool, MiningSettings, mine_hard_negatives
from troycast.llm.searching import NO_SCORE
from troycast.llm.vectors import unpack
from troycast.llm.zone_store import Anchors, Windows, ZoneStore, write_blocks

LABELLED_VECTOR_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def brute_force_negatives(anchors, candidates, settings):
    for anchor_id, anchor_label, anchor in anchors:
        scored = sorted(
            (
                -quantized_dot_product(anchor, vector, settings.scale),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in candidates
            if len(vector) == len(anchor)
        )
        positives = [
            (-score, vec_id)
            for score, vec_id, same_label in scored
            if same_label and vec_id != anchor_id
        ]
        negatives = [
            (-score, vec_id) for score, vec_id, same_label in scored if not same_label
        ]
        for positive_score, positive_id in set(positives[: settings.positives]):
            low, high = (
                settings.low_percent * positive_score,
                settings.high_percent * positive_score,
            )
            in_range = [
                (score, vec_id)
                for score, vec_id in negatives
                if low <= 100 * score <= high
            ]
            for rank, (score, negative_id) in enumerate(
                in_range[: settings.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.fixture(scope="module")
def plane(spark, tmp_path_factory):
    """Write a square grid of points as blocks; a third of the rows duplicate a single point."""
    points = [[x, y] for x in range(-32, 32) for y in range(-32, 32)] + [
        [-30, -30]
    ] * 2048
    rows = [(i, 0, point) for i, point in enumerate(points)]
    df = make_df(spark, "vec_id bigint, label bigint, embedding array<bigint>", rows)
    return write_blocks(
        df, str(tmp_path_factory.mktemp("plane") / "blocks"), block_rows=32
    )


def test_job_matches_reference_sql(spark, small_dir):
    actual = jobs.hard_negatives(spark, small_dir).toArrow()
    expected = run_duckdb_query(statements.HARD_NEGATIVES_SQL, small_dir)
    assert actual.schema.types == expected.schema.types and len(actual) > 50
    assert_same_rows(actual, expected)


def test_handles_ties_and_edge_cases_across_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 3)).tolist()
    edge_cases = [
        *[[0.0] * 3] * 3,
        *[[]] * 4,
        *[[1.0, 2.0]] * 4,
        [5.0],
        [1e7] * 3,
        *[[0.5] * 3000] * 4,
    ]
    valid_vectors = [*vectors, *[vectors[0]] * 80, *edge_cases]
    valid_rows = [(i - 20, i % 3 - 1, vector) for i, vector in enumerate(valid_vectors)]
    valid_rows += [
        (900, 77, [1.0, 1.0, 1.0]),
        (901, 77, [-1.0, -1.0, -1.0]),
        (902, 78, [1.0] * 3),
    ]
    invalid_rows = [(i, 1, vector) for i, vector in enumerate(INVALID_VECTORS, 1000)]
    rows = [
        *valid_rows,
        valid_rows[3],
        *invalid_rows,
        (None, 1, [9.0] * 3),
        (2000, None, [9.0] * 3),
    ]
    df = documents(spark, rows, LABELLED_VECTOR_SCHEMA).selectExpr(
        "*", "1 AS windows", "2 rank", "3 score"
    )
    settings = MiningSettings(positives=3, negatives=4, low_percent=70, scale=8)
    actual = mine_hard_negatives(
        df, df, settings, block_rows=6, anchor_components=500_000
    )
    expected = sort_rows(
        brute_force_negatives(valid_rows, [*valid_rows, valid_rows[3]], settings)
    )
    assert len(expected) > 2000 and sort_rows(actual.collect()) == expected


def test_withdrawn_load_is_excluded_from_positives_and_negatives(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(size=(60, 3)).tolist()
    rows = [(i, i % 3, vector) for i, vector in enumerate(vectors)]
    pool = CandidatePool.build(
        documents(spark, rows[:20], LABELLED_VECTOR_SCHEMA), str(tmp_path)
    )
    anchors = documents(spark, rows[::11], LABELLED_VECTOR_SCHEMA)
    pool.withdraw(INITIAL_LOAD)
    assert pool.mine(anchors).isEmpty()
    pool.add(documents(spark, rows[20:], LABELLED_VECTOR_SCHEMA), "later")
    expected = brute_force_negatives(rows[::11], rows[20:], MiningSettings())
    assert sort_rows(pool.mine(anchors).collect()) == sort_rows(expected)


def test_stored_pool_supports_incremental_loads_and_custom_settings(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(120, 3)).tolist()
    rows = [(i, i % 4, vector) for i, vector in enumerate(vectors)]
    CandidatePool.build(
        documents(spark, rows[:50], LABELLED_VECTOR_SCHEMA), str(tmp_path), block_rows=4
    )
    pool = CandidatePool(spark, str(tmp_path))
    anchors = documents(spark, rows[::11], LABELLED_VECTOR_SCHEMA)
    for _ in range(2):
        pool.add(documents(spark, rows[50:], LABELLED_VECTOR_SCHEMA), "later")
    settings = MiningSettings(positives=2, negatives=3, low_percent=50, high_percent=95)
    expected = sort_rows(brute_force_negatives(rows[::11], rows, settings))
    assert (
        len(expected) > 40
        and sort_rows(pool.mine(anchors, settings).collect()) == expected
    )
    with pytest.raises(ValueError, match="scale"):
        pool.mine(anchors, MiningSettings(scale=8))


def test_score_window_bounds_are_inclusive(spark, tmp_path):
    negatives = [(i, [score / 256], 2) for i, score in enumerate([11, 10, 8, 7], 2)]
    rows = [(0, [1 / 256], 0), (1, [10 / 256], 1), *negatives]
    actual = jobs.hard_negatives(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).collect()
    assert sort_rows(actual) == [(0, 1, 1, 3, 10, 10), (0, 1, 2, 4, 10, 8)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.hard_negatives(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize(("length", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(length, bits):
    cells = np.array(list(np.ndindex((2**bits,) * length)), np.uint16)
    positions = (
        hilbert.compute_hilbert_index_bits(cells, bits)
        @ 2 ** np.arange(length * bits)[::-1]
    )
    assert sorted(positions) == list(range(len(cells)))
    ordered_cells = cells[np.argsort(positions)].astype(int)
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()


def test_zone_maps_bound_all_scores_in_each_block(plane):
    blocks = plane.toArrow()
    vectors = np.random.default_rng(0).integers(-50, 50, (20, 2))
    anchors = pa.table(
        {"vec_id": range(20), "label": [0] * 20, "embedding": vectors.tolist()}
    )
    lower, upper = Anchors(anchors).score_bounds(blocks)
    for block_idx, packed_vectors in enumerate(blocks["vectors"]):
        scores = vectors @ unpack(packed_vectors).T
        assert (lower[:, block_idx] <= scores.min(axis=1)).all()
        assert (scores.max(axis=1) <= upper[:, block_idx]).all()


def test_narrow_score_window_prunes_most_blocks_and_files(spark, plane):
    windows = [[{"tag": 0, "low": 50, "high": 55}]]
    anchor = pa.table(
        {"vec_id": [-1], "label": [1], "embedding": [[1, 1]], "windows": windows}
    )
    overlaps_window = (
        Windows(anchor, same_label=False).ceilings(plane.toArrow()) > NO_SCORE
    )
    assert 0 < overlaps_window.mean() < 0.05
    broadcast_anchor = spark.sparkContext.broadcast(anchor)
    assert (
        0
        < len(ZoneStore(plane).files_to_read(broadcast_anchor, False))
        < len(plane.inputFiles()) / 2
    )
    assert ZoneStore(plane).files_to_read(broadcast_anchor, same_label=True) == []


def test_duplicate_vectors_are_distributed_across_files(plane):
    blocks_per_file = [
        row[1] for row in plane.groupBy("_metadata.file_name").count().collect()
    ]
    assert max(blocks_per_file) < sum(blocks_per_file) / 4
