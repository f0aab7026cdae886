import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    numbered,
    check_passthrough_and_collect,
    random_words,
    read_rows,
)
from tests.support import make_df
from troycast.llm import jaccard, jobs
from troycast.llm.components import connected_components
from troycast.llm.jaccard import (
    deduplicate_by_component,
    find_near_duplicate_components,
)
from troycast.llm.signatures import (
    SimilaritySettings,
    compute_parity_bitmap,
    compute_prefix_signatures,
)
from troycast.llm.staging import staging


def assert_equals_brute_force(spark, rows, similarity=SimilaritySettings(), **options):
    actual = find_near_duplicate_components(
        documents(spark, rows), similarity, **options
    )
    expected = brute_force.components(
        rows, similarity.shingle_words, similarity.percent
    )
    report = actual.select("doc_id", "n_shingles", "component_id")
    assert sort_rows(report.collect()) == sort_rows(expected)


def test_matches_brute_force_on_sample_data(spark, small_dir):
    expected = brute_force.components(
        read_rows(small_dir, "documents", "doc_id", "text")
    )
    assert sort_rows(jobs.near_duplicates(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_handles_thresholds_chains_large_clusters_and_edge_cases(spark):
    at_threshold, below_threshold, chain, base, long_doc = (
        random_words(n, n) for n in (104, 105, 400, 150, 40_000)
    )
    texts = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:79],
        long_doc,
        replace_random_words(long_doc, 1, 500),
    ]
    texts += [chain[start : start + 104] for start in range(0, 290, 12)]
    texts += [replace_random_words(base, seed, 1 + seed % 6) for seed in range(150)]
    texts += [random_words(9, 60)] * 40 + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\nb ",
        "b a",
        "a " * 9,
    ]
    unique_text = " ".join(random_words(10, 9))
    rows = [
        *numbered(texts),
        (None, "a b"),
        (None, unique_text),
        (900, "x"),
        (900, "x"),
        (900, "one"),
    ]
    assert_equals_brute_force(spark, rows, block_bytes=50_000)


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(1, 75, (2, 60)), SimilaritySettings(2, 40, (4,))]
)
def test_finds_all_matches_when_every_token_is_frequent(spark, similarity):
    texts = [
        random_words(seed, 3 + seed % 25, 26 // similarity.shingle_words**2)
        for seed in range(300)
    ]
    assert_equals_brute_force(spark, numbered(texts), similarity)


def test_finds_all_matches_when_max_direct_blocks_is_exceeded(spark):
    texts = [
        replace_random_words(random_words(seed % 20, 120), seed, seed % 5)
        for seed in range(120)
    ]
    rows = numbered([*texts, *EDGE_CASE_TEXTS])
    assert_equals_brute_force(spark, rows, block_bytes=9_000, max_direct_blocks=1)


def test_finds_all_matches_in_templated_text_with_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    original_verify = jaccard._verify
    pair_counts = []
    template = [
        [random_words(4 * slot + choice, 22) for choice in range(4)]
        for slot in range(20)
    ]
    docs = [[rng.choice(sentences) for sentences in template] for _ in range(380)]
    docs += [
        [*map(rng.choice, template[: i % 5]), *docs[i][i % 5 :]] for i in range(20)
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    assert_equals_brute_force(spark, numbered([sum(doc, []) for doc in docs]))
    assert 0 < sum(pair_counts) < 100


def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference():
    rng = np.random.default_rng(0)
    for size in (1, 30, 700, 9000):
        tokens = rng.integers(2**64, size=size, dtype=np.uint64)
        a, b = rng.random((2, size)) < 0.9
        hamming_distance = np.bitwise_count(
            compute_parity_bitmap(tokens[a]) ^ compute_parity_bitmap(tokens[b])
        ).sum()
        assert min((a ^ b).sum(), 512) / 2 <= hamming_distance <= (a ^ b).sum()


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_similar_sets_share_a_signature_within_size_bounds(percent):
    similarity = SimilaritySettings(percent=percent, class_limits=(3, 20))
    rng = np.random.default_rng(0)
    n_similar_pairs = 0
    for n_tokens in [3, 9, 20, 40, 70, 150, 300] * 3:
        tokens = np.sort(rng.integers(2**64, size=n_tokens, dtype=np.uint64))
        frequencies = rng.choice(
            [2, 5, 9, 50], n_tokens, p=rng.dirichlet([0.3, 1, 1, 1])
        )
        masks = [
            rng.random(n_tokens) < rng.uniform(percent / 105, 1) for _ in range(25)
        ]
        masks_with_signatures = [
            (
                mask,
                dict(
                    zip(
                        *compute_prefix_signatures(
                            tokens[mask], frequencies[mask], similarity
                        )
                    )
                ),
            )
            for mask in masks
        ]
        for (a, bounds_a), (b, bounds_b) in combinations(masks_with_signatures, 2):
            if a.any() and 100 * (a & b).sum() >= percent * (a | b).sum():
                n_similar_pairs += 1
                assert any(
                    bounds_a[s] >= b.sum() and bounds_b[s] >= a.sum()
                    for s in bounds_a.keys() & bounds_b
                )
    assert n_similar_pairs > 100


def test_frequent_tokens_are_indexed_only_in_combination():
    tokens = np.sort(
        np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64)
    )
    frequencies = np.repeat([1, 2, 100], [10, 5, 185])
    signatures, _ = compute_prefix_signatures(tokens, frequencies, SimilaritySettings())
    assert set(signatures) & set(tokens) == set(tokens[10:15])
    assert 5 < len(signatures) < 2 * len(tokens)


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a b"),
        (None, "c"),
        (7, None),
        (8, None),
    ]
    docs = documents(spark, rows)
    deduped_df = deduplicate_by_component(docs, find_near_duplicate_components(docs))
    expected = [(2, "A B"), (7, None), (8, None), (None, "c")]
    assert check_passthrough_and_collect(deduped_df, docs, "doc_id", "text") == expected


def test_connected_components_on_long_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 900)),
        (950, 950),
    ]
    with staging(spark, "test") as stage:
        roots = connected_components(
            make_df(spark, "node bigint, other bigint", edges), stage
        )
        actual = dict(roots.collect())
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 900), 999], 100
    )
