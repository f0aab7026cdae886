import numpy as np
import pytest
from pytest import approx

from tests.llm.corpora import INVALID_VECTORS, documents
from troycast.llm.moment_store import MomentStore
from troycast.llm.whitening import compute_identity_error, with_whitened

OFFSET = 1e12


def make_embeddings_df(spark, vectors):
    return documents(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )


def test_incremental_fit_matches_batch_fit_excluding_withdrawn_loads(spark, tmp_path):
    rng = np.random.default_rng(0)
    store = MomentStore.create(spark, str(tmp_path), length=3)
    loads = [
        rng.integers(-9, 9, (n_rows, 3)) + rng.integers(-30, 30, 3)
        for n_rows in (50, 1, 20)
    ]
    store.add(make_embeddings_df(spark, [[1e30, -1e30, 0.0], [0.0] * 3]), "wild")
    for i, load in [*enumerate(loads), (0, loads[0])]:
        store.add(make_embeddings_df(spark, (load + OFFSET).tolist()), f"load-{i}")
    store.add(
        make_embeddings_df(spark, [*INVALID_VECTORS, [], [1.0], [2.0]]), "unusable"
    )
    store.withdraw("wild")

    model = MomentStore(spark, str(tmp_path)).fit(components=3)
    union = np.vstack(loads)
    assert model.count == 71 and model.sums == tuple((union + OFFSET).sum(axis=0))
    expected = np.linalg.eigvalsh(np.cov(union.T, bias=True))[::-1]
    assert model.variances == approx(expected, rel=1e-12)
    whitened_df = with_whitened(
        make_embeddings_df(spark, (union + OFFSET).tolist()), model
    )
    assert compute_identity_error(whitened_df, 3) < 1e-10
    assert np.mean([row.whitened for row in whitened_df.collect()], axis=0) == approx(
        0, abs=1e-10
    )


def test_validates_vector_length_and_empty_store_has_no_components(spark, tmp_path):
    with pytest.raises(ValueError, match="length"):
        MomentStore.create(spark, str(tmp_path), length=5000)
    model = MomentStore.create(spark, str(tmp_path), length=3).fit(components=2)
    assert model.count == 0 and not len(model.variances)
