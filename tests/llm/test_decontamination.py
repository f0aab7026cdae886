import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    sort_rows,
    numbered,
    check_passthrough_and_collect,
    random_words,
    read_rows,
    write_corpus,
)
from tests.support import make_df
from troycast.llm import decontamination, jobs

QUESTION = random_words(1, 20)
OTHER = random_words(2, 14)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[3:17]).upper()),
    (None, " ".join(OTHER)),
    (3, "École, Normale!"),
    (4, "needle"),
    (5, None),
    (6, " ... "),
]
TEXTS = [
    random_words(3, 30) + QUESTION + random_words(4, 5) + QUESTION[:13],
    "-_".join(QUESTION).upper(),
    QUESTION[:12] + random_words(5, 9) + QUESTION[8:],
    OTHER[:13] + random_words(6, 247),
    OTHER[:13] + random_words(6, 248),
    "ÉCOLE normale, but not école normale",
    "needle needle needles",
    random_words(7, 60_000) + QUESTION,
    *EDGE_CASE_TEXTS,
]
ROWS = [
    *numbered(TEXTS),
    (900, "needle"),
    (900, "needle"),
    (900, "hay"),
    (None, "a needle"),
]


def test_report_matches_brute_force(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=ROWS, benchmark=BENCHMARK_ITEMS)
    actual = jobs.benchmark_contamination(spark, data_dir).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force.find_contamination(ROWS, BENCHMARK_ITEMS)
    )


def test_matches_brute_force_on_sample_data(spark, small_dir):
    docs = read_rows(small_dir, "documents", "doc_id", "text")
    items = read_rows(small_dir, "benchmark", "item_id", "text")
    actual = jobs.benchmark_contamination(spark, small_dir).collect()
    assert sort_rows(actual) == sort_rows(brute_force.find_contamination(docs, items))
    assert any(row.contaminated for row in actual)


def test_benchmark_over_broadcast_limit_is_processed_in_batches(spark):
    docs = documents(spark, ROWS)
    items = documents(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    matches = decontamination.find_benchmark_matches(
        docs, items, max_broadcast_bytes=2000
    )
    report = decontamination.build_contamination_report(docs, matches).select(
        "doc_id", "n_words", "n_hit"
    )
    expected = (
        row[:3] for row in brute_force.find_contamination(ROWS, BENCHMARK_ITEMS)
    )
    assert sort_rows(report.collect()) == sort_rows(expected)


@pytest.fixture(scope="module")
def haystack(spark):
    rows = [
        (1, " Hay: NEEDLE, hay;\nneedle needle. End"),
        (2, "hay " * 20 + "needle"),
        (3, None),
    ]
    docs = documents(spark, rows)
    return docs, decontamination.find_benchmark_matches(
        docs, make_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    )


def test_span_removal_preserves_remaining_text(haystack):
    actual = check_passthrough_and_collect(
        decontamination.remove_matched_spans(*haystack), haystack[0], "doc_id", "text"
    )
    assert actual == [(1, " Hay: hay;\nEnd"), (2, "hay " * 20), (3, None)]


def test_drops_only_documents_at_least_five_percent_contaminated(haystack):
    clean_df = decontamination.drop_contaminated(*haystack)
    assert check_passthrough_and_collect(clean_df, haystack[0], "doc_id") == [
        (2,),
        (3,),
    ]


def test_empty_benchmark_produces_no_matches(spark, tmp_path):
    actual = jobs.benchmark_contamination(
        spark, write_corpus(tmp_path, documents=ROWS)
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force.find_contamination(ROWS, []))


def test_matches_do_not_fan_out_when_items_share_an_ngram(spark, tmp_path, monkeypatch):
    instruction = random_words(8, 25)
    original_scan = decontamination.scan_for_windows
    row_counts = []
    items = [(i, " ".join([*instruction, f"question{i}"])) for i in range(2000)]
    rows = [(1, " ".join([*instruction, "and"] * 100))]

    def scan_spy(*args):
        row_counts.append(original_scan(*args).count())
        return original_scan(*args)

    monkeypatch.setattr(decontamination, "scan_for_windows", scan_spy)
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=items)
    actual = jobs.benchmark_contamination(spark, data_dir).collect()
    assert sort_rows(actual) == sort_rows(brute_force.find_contamination(rows, items))
    assert row_counts == [100 * 13]


def test_scan_tokenizes_once_and_uses_no_python_udfs(spark, tiny_dir):
    windows = make_df(
        spark, "window_no bigint, wanted array<string>", [(1, ["a", "b"])]
    )
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    scan_df = decontamination.scan_for_windows(docs, windows, head_words=2)
    plan = scan_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan and "SortMergeJoin" not in plan
