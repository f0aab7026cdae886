import pytest

from tests.llm.corpora import DOCS_SCHEMA, sort_rows
from tests.support import make_df, get_physical_plan
from troycast.llm.documents import (
    select_keyed_text,
    prepare_shuffle_hash_join,
    rewrite_documents,
    join_findings,
)
from troycast.llm.staging import materialize

ROWS = [*((i, f"text {i}") for i in range(99)), (None, "text without an id")]


@pytest.mark.parametrize("is_narrow", [False, True])
def test_large_findings_increase_join_partitions_without_extra_shuffles(
    spark, is_narrow
):
    docs = make_df(spark, DOCS_SCHEMA, ROWS)
    marks_df = select_keyed_text(docs).selectExpr(
        "doc_id", "text_hash", "array_repeat(text, 20) AS marks"
    )
    findings = prepare_shuffle_hash_join(
        materialize(marks_df, "marks"), task_bytes=8_000
    )
    if is_narrow:
        joined_df = join_findings(select_keyed_text(docs), findings).selectExpr(
            "doc_id", "marks[0]"
        )
    else:
        joined_df = rewrite_documents(docs, findings, text="found.marks[0]")
    plan = get_physical_plan(joined_df)
    assert "ShuffledHashJoin" in plan and plan.count("Exchange hashpartitioning") == 2
    assert joined_df.rdd.getNumPartitions() == 20
    assert sort_rows(joined_df.collect()) == sort_rows(ROWS)


def test_small_or_empty_findings_are_not_repartitioned(spark):
    for rows in (ROWS, []):
        assert "Exchange" not in get_physical_plan(
            prepare_shuffle_hash_join(
                select_keyed_text(make_df(spark, DOCS_SCHEMA, rows))
            )
        )
