"""Shared helpers for text operators: tokenization, document keys and joining findings.

A document table has an integer ``doc_id`` and a ``text`` column. Operators compute *findings*,
narrow result rows for the affected documents, and join them back at the end to minimize shuffling
of text. The join key is ``DOCUMENT_KEY``: the id and a hash of the text. Rows with the same id and
text get the same finding, while rows with different texts stay distinct even if their ids are
duplicated or null.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troycast.functions.sql import quote_identifier
from troycast.operators.frames import project, summarize
from troycast.session import SHUFFLE_PARTITIONS

DOCUMENT_KEY = ("doc_id", "text_hash")
WHITESPACE = r"\x20\x09-\x0D"

_DOCUMENT_JOIN_CONDITION = (
    "doc.doc_id <=> found.doc_id AND xxhash64(doc.text) = found.text_hash"
)
# The join keys Spark derives from that condition, which is null-safe because ids may be null.
_JOIN_KEYS = ("coalesce(doc_id, 0L)", "isnull(doc_id)", "text_hash")

# Per-task memory budget for findings, the build side of the hash join. Documents are streamed.
FINDINGS_TASK_BYTES = 64 << 20
# Upper bounds on the build-side size of a finding and of each of its array elements.
_FINDING_BYTES, _ENTRY_BYTES = 160, 72


def lower_ascii(text: str) -> str:
    """Return SQL that lowercases A to Z and leaves all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def split_words(text: str, separators: str = WHITESPACE) -> str:
    """Return SQL that tokenizes on the regex class ``separators``. Null gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'[^{separators}]+', 0)"


def word_count(text: str, separators: str = WHITESPACE) -> str:
    """Return SQL that counts the words in ``text``."""
    return f"bigint(size({split_words(text, separators)}))"


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``, treating null text as empty."""
    return project(
        docs,
        doc_id="bigint(doc_id)",
        text_hash="xxhash64(text)",
        text="coalesce(text, '')",
    )


def prepare_shuffle_hash_join(
    findings: DataFrame, task_bytes: int = FINDINGS_TASK_BYTES
) -> DataFrame:
    """Hint a shuffle hash join for materialized findings that grow with the corpus.

    This avoids broadcasting the findings and sorting the texts. A hash join cannot spill, so the
    findings' size is estimated, and they are repartitioned if the session has too few shuffle
    partitions to keep each within ``task_bytes``.
    """
    array_cols = (
        quote_identifier(name)
        for name, dtype in findings.dtypes
        if dtype.startswith("array")
    )
    count_expr = " + ".join(
        ["0L", *(f"coalesce(array_size({name}), 0)" for name in array_cols)]
    )
    size_df = summarize(
        findings, [], bytes=f"sum({_FINDING_BYTES} + {_ENTRY_BYTES} * ({count_expr}))"
    )
    num_partitions = math.ceil((size_df.first().bytes or 0) / task_bytes)
    if num_partitions > int(findings.sparkSession.conf.get(SHUFFLE_PARTITIONS)):
        findings = findings.repartition(num_partitions, *map(F.expr, _JOIN_KEYS))
    return findings.hint("shuffle_hash")


def join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join findings to a narrow DataFrame on ``DOCUMENT_KEY``; unmatched rows get nulls."""
    condition = F.expr(
        "doc.doc_id <=> found.doc_id AND doc.text_hash = found.text_hash"
    )
    value_cols = [
        f"found.{name}" for name in findings.columns if name not in DOCUMENT_KEY
    ]
    return (
        df.alias("doc")
        .join(findings.alias("found"), condition, "left")
        .select("doc.*", *value_cols)
    )


def drop_flagged_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop documents that have a finding, preserving all columns."""
    return docs.alias("doc").join(
        findings.alias("found"), F.expr(_DOCUMENT_JOIN_CONDITION), "left_anti"
    )


def rewrite_documents(
    docs: DataFrame, findings: DataFrame, /, **columns: str
) -> DataFrame:
    """Set ``columns`` from SQL expressions over each document (``doc``) and finding (``found``).

    All other columns are preserved in their original order, regardless of their names.
    """
    joined = docs.alias("doc").join(
        findings.alias("found"), F.expr(_DOCUMENT_JOIN_CONDITION), "left"
    )
    return replace_columns(joined, docs.columns, **columns)


def replace_columns(
    joined: DataFrame, names: list[str], /, **columns: str
) -> DataFrame:
    """Select ``names`` from the ``doc`` side of a join, replacing or adding ``columns``."""
    projection = {
        name.lower(): F.expr(f"doc.{quote_identifier(name)}") for name in names
    }
    projection |= {name: F.expr(expr).alias(name) for name, expr in columns.items()}
    return joined.select(*projection.values())
