import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    check_passthrough_and_collect,
)
from troycast.llm import jobs, mixing

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
SOURCES = {"": 30, "B": 900, "a": 300, "é": 5, "😀": 200, None: 100}
MAX_DOC_WORDS = 30
RNG = random.Random(0)
ROWS = [
    *(
        (1000 * source_idx + row_idx, "w\t" * RNG.randint(1, MAX_DOC_WORDS), source)
        for source_idx, (source, count) in enumerate(SOURCES.items())
        for row_idx in range(count)
    ),
    *((-1 - i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(-50, "the same row", "B"), (None, "no id", "B")] * 3,
]


@pytest.fixture(scope="module")
def mix(spark):
    return jobs.training_mix(documents(spark, ROWS, SOURCE_DOCS_SCHEMA))


def sum_by_source(rows, column):
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


def test_each_source_is_sampled_close_to_its_redistributed_target(mix):
    report = mix.report().collect()
    sizes = sum_by_source(report, "size")
    sampled_sizes = sum_by_source(report, "taken")
    budget = 1.5 * sizes.total()
    targets = brute_force.compute_source_targets(
        sizes, dict(zip(SOURCES, cycle([5, 2, 1]))), budget, 2
    )
    expected_sizes = (
        (doc_id, len(brute_force.words(text))) for doc_id, text, _ in ROWS
    )
    assert sort_rows((row.doc_id, row.size) for row in report) == sort_rows(
        expected_sizes
    )
    assert {target == 2 * sizes[name] for name, target in targets.items()} == {
        True,
        False,
    }
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_sizes[name] - target) <= MAX_DOC_WORDS
        for name, target in targets.items()
    )
    assert budget - MAX_DOC_WORDS <= sampled_sizes.total() <= budget


def test_samples_match_reference_queue(mix):
    targets = {row.source: row.target for row in mix.report().collect()}
    shuffled = (
        mix.queue.orderBy("lot", "doc_id").select("doc_id", "size", "source").collect()
    )
    queue = []
    for source_idx, source in enumerate(SOURCES):
        source_rows = [row for row in shuffled if row.source == source and row.size]
        for i, cumulative_size in enumerate(
            accumulate(row.size for row in source_rows * 2)
        ):
            queue.append(
                (
                    cumulative_size / targets[source],
                    source_idx,
                    *divmod(i, len(source_rows)),
                    source_rows,
                )
            )
    budget = 1.5 * sum(row.size for row in shuffled)
    used_budget = 0
    expected = []
    for _, _, epoch, i, source_rows in sorted(queue):
        if used_budget + source_rows[i].size > budget:
            break
        expected.append(
            (used_budget, source_rows[i].doc_id, epoch, source_rows[i].size)
        )
        used_budget += source_rows[i].size
    assert (
        sorted(mix.draws.select("position", "doc_id", "epoch", "size").collect())
        == expected
    )
    reported_sizes = Counter()
    expected_sizes = Counter()
    for row in mix.report().collect():
        reported_sizes[row.doc_id] += row.taken
    for _, doc_id, _, size in expected:
        expected_sizes[doc_id] += size
    assert reported_sizes == expected_sizes


def test_positions_are_contiguous_and_sources_are_evenly_interleaved(mix):
    samples = sorted(
        check_passthrough_and_collect(
            mix.documents(), mix.docs, "position", "text", "source"
        )
    )
    sizes = [len(brute_force.words(text)) for _, text, _ in samples]
    assert [position for position, _, _ in samples] == [0, *accumulate(sizes)][:-1]
    sampled_sizes = sum_by_source(mix.report().collect(), "taken")
    first_half = Counter()
    assert sum(sizes) == sampled_sizes.total()
    for (position, _, source), size in zip(samples, sizes):
        first_half[source] += size * (position < sampled_sizes.total() / 2)
    assert all(
        abs(first_half[name] - sampled_sizes[name] / 2) <= 2 * MAX_DOC_WORDS
        for name in SOURCES
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    rerun = jobs.training_mix(
        documents(spark, ROWS[::-1], SOURCE_DOCS_SCHEMA).repartition(7)
    )
    assert sort_rows(rerun.report().collect()) == sort_rows(mix.report().collect())


def test_skips_unlisted_and_empty_sources_and_does_not_truncate_long_text(spark):
    rows = [
        (1, "w " * 50_000, "x"),
        (2, "c", "unlisted"),
        (3, None, "empty"),
        (4, "d", None),
    ]
    weight_fn = mixing.weights_by_name({"x": 1, "empty": 9, None: 1})
    mix = mixing.mix_sources(
        documents(spark, rows, SOURCE_DOCS_SCHEMA),
        weight_fn,
        budget_share=5,
        max_epochs=3,
    )
    report = mix.report().select("doc_id", "target", "taken").collect()
    assert sort_rows(report) == [(1, 150_000, 150_000), (2, 0, 0), (3, 0, 0), (4, 3, 3)]
