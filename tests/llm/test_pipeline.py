import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    read_rows,
    write_corpus,
)
from troycast.llm import jobs

JOBS = [
    jobs.benchmark_contamination,
    jobs.personal_data,
    jobs.nearest_embeddings,
    jobs.token_counts,
    jobs.source_mix,
    jobs.near_duplicates,
    jobs.archived_pages,
    jobs.deduplicated_substrings,
    jobs.quality_scores,
    jobs.deduplicated_lines,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def steps(spark, tiny_dir, tmp_path_factory):
    """Map each stage to its input and output (doc_id, text) rows for the sample plus edge cases."""
    rows = read_rows(
        tiny_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    long_text = "\n".join(" ".join(reversed(text.split())) for _, text, *_ in rows)
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, long_text], 1000),
        (None, rows[1][1]),
        rows[2],
        (None, None),
    ]
    source_df = documents(spark, rows, SCHEMAS["documents"])
    docs = source_df
    before = [row[:2] for row in rows]
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp("stage") / name)
        stage(spark, docs, tiny_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert (
            docs.dtypes == source_df.dtypes or stage is corpus_pipeline.mix_for_training
        )
        after = check_passthrough_and_collect(docs, source_df, "doc_id", "text")
        rows_by_stage[name], before = (before, after), after
    return rows_by_stage


def test_classifier_drops_low_quality_and_keeps_clean_documents(steps, tiny_dir):
    retained_ids = {doc_id for doc_id, _ in steps["quality_classifier"][1]}
    labels = read_rows(tiny_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels
    ) >= 0.97 * len(labels)


def test_line_dedup_removes_repeated_lines_from_classifier_output(steps):
    before, after = steps["line_dedup"]
    expected = (
        (doc_id, "\n".join(lines))
        for doc_id, _, lines in brute_force.remove_repeated_lines(before)
    )
    assert sort_rows((doc_id, text or "") for doc_id, text in after) == sort_rows(
        expected
    )
    assert before != after


def test_near_dedup_keeps_first_document_per_cluster(steps):
    before, after = steps["ngram_jaccard_join"]
    representatives = {
        row for row, x in zip(before, brute_force.components(before)) if x[0] == x[2]
    }
    assert after == sort_rows(representatives) != before


def test_contaminated_documents_are_removed(steps, tiny_dir):
    before, after = steps["benchmark_decontamination"]
    report = brute_force.find_contamination(
        before, read_rows(tiny_dir, "benchmark", "item_id", "text")
    )
    assert (
        after
        == [row for row, report_row in zip(before, report) if not report_row[-1]]
        != before
    )


def test_source_mixing_fills_token_budget_from_remaining_documents(steps):
    before, after = (
        [len(brute_force.words(text)) for _, text in rows]
        for rows in steps["source_mixing"]
    )
    assert 1.5 * sum(before) - max(before) <= sum(after) <= 1.5 * sum(before)


def test_full_pipeline_returns_documents_in_training_order(spark, tiny_dir):
    rows = corpus_pipeline.run(spark, tiny_dir).collect()
    assert len({row.position for row in rows}) == len(rows) > 100
    assert all(row.n_chars == len(row.text) and row.epoch in (0, 1) for row in rows)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
