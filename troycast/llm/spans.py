"""Merge overlapping word spans within a document and remove them from its text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from troycast.functions.sql import CUMULATIVE_FRAME, over
from troycast.llm.documents import DOCUMENT_KEY
from troycast.operators.frames import derive, summarize


def merge_spans(ranges: DataFrame, /, *tag_cols: str) -> DataFrame:
    """Merge ranges (``DOCUMENT_KEY``, ``start``, exclusive ``stop``) into one row per document.

    Each row has the sorted, disjoint ``spans``, the number of words they cover as ``n_covered``,
    and an array of distinct non-null values for each column in ``tag_cols``.
    """
    order_by = "start, stop DESC"
    preceding_window = over(
        DOCUMENT_KEY, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged = derive(
        ranges, opens=f"int(start > coalesce(max(stop) {preceding_window}, -1))"
    )
    cumulative_window = over(DOCUMENT_KEY, f"{order_by}, opens DESC", CUMULATIVE_FRAME)
    numbered = derive(flagged, span_no=f"sum(opens) {cumulative_window}")
    merged = summarize(
        numbered,
        [*DOCUMENT_KEY, "span_no"],
        start="min(start)",
        stop="max(stop)",
        **{tag: f"collect_set({tag})" for tag in tag_cols},
    )
    return summarize(
        merged,
        DOCUMENT_KEY,
        spans="sort_array(collect_list(struct(start, stop)))",
        n_covered="sum(stop - start)",
        **{tag: f"array_distinct(flatten(collect_list({tag})))" for tag in tag_cols},
    )


def remove_spans_sql(text: str, spans: str, separators: str) -> str:
    """Build a SQL expression that removes the words in ``spans`` and their trailing separators.

    The text is unchanged when ``spans`` is null.
    """
    leading_separators = f"regexp_extract({text}, r'^[{separators}]*', 0)"
    tokens = f"regexp_extract_all({text}, r'[^{separators}]+[{separators}]*', 0)"
    gap_start = f"coalesce(get({spans}, gap - 1).stop, 0)"
    gap_end = f"coalesce(get({spans}, gap).start, size(pieces))"
    gap_text = (
        f"array_join(slice(pieces, {gap_start} + 1, {gap_end} - {gap_start}), '')"
    )
    joined_gaps = (
        f"array_join(transform(sequence(0, size({spans})), gap -> {gap_text}), '')"
    )
    # Bind the tokens via a one-element array so the text is tokenized once, not once per gap.
    remaining_text = f"transform(array({tokens}), pieces -> {joined_gaps})[0]"
    return (
        f"if(isnull({spans}), {text}, concat({leading_separators}, {remaining_text}))"
    )
