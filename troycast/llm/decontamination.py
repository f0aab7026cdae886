"""Detect benchmark text in training documents and remove the matching spans or documents.

The benchmark's distinct n-grams of normalized words are broadcast as a hash set. It is probed at
every position of every document, and candidates are verified by comparing the actual words. Only
matches are shuffled, one per position and n-gram regardless of how many items share that n-gram.
Items are joined once per document and n-gram. Everything runs as built-in Spark expressions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An n-gram
(or window) is ``window_words`` consecutive words of an item; a shorter item is a single n-gram.

Edge cases: null or empty text has no words, so it produces no n-grams or matches. Texts are never
truncated. Each input row gets its own result, even with a duplicate or null ``doc_id``. Duplicate
items count once; an item with a null id produces matches but is not listed. An empty benchmark
matches nothing. Extra columns are ignored by the report and preserved by the removal functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troycast.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    lower_ascii,
    rewrite_documents,
    join_findings,
    drop_flagged_documents,
    word_count,
    split_words,
)
from troycast.llm.spans import remove_spans_sql, merge_spans
from troycast.llm.staging import materialize, staging
from troycast.operators.frames import derive, project, summarize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
MAX_BROADCAST_BYTES = 128 << 20

# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Positions are prefiltered on this many words, so few require hashing a full n-gram.
_PREFIX_WORDS = 3
# An upper bound on the size of a row in a broadcast hash table.
_ROW_BYTES_EXPR = "160 + 16 * size(wanted) + octet_length(concat_ws('', wanted))"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, word ``spans`` and ``item_ids`` for each matching document.

    ``benchmark`` has ``item_id`` and ``text`` columns. If the estimated size of its n-grams exceeds
    ``max_broadcast_bytes``, they are hash-partitioned before being broadcast, and the corpus is
    scanned once per partition.
    """
    with staging(docs.sparkSession, "benchmark-scan") as stage:
        item_ngrams = extract_benchmark_ngrams(benchmark, window_words)
        distinct_ngrams = item_ngrams.select("wanted").distinct()
        ngrams = stage(
            derive(distinct_ngrams, window_no="monotonically_increasing_id()")
        )
        stats = summarize(
            ngrams, [], bytes=f"sum({_ROW_BYTES_EXPR})", width="min(size(wanted))"
        ).first()
        num_parts = max(1, math.ceil((stats.bytes or 0) / max_broadcast_bytes))
        head_words = min(_PREFIX_WORDS, stats.width or _PREFIX_WORDS)
        parts = (
            ngrams.filter(f"pmod(xxhash64(wanted), {num_parts}) = {i}")
            for i in range(num_parts)
        )
        scans = [stage(scan_for_windows(docs, part, head_words)) for part in parts]
        matches = reduce(DataFrame.union, scans)
        item_lookup = item_ngrams.join(ngrams, "wanted").select("window_no", "item_id")
        item_matches = (
            matches.select(*DOCUMENT_KEY, "window_no")
            .distinct()
            .join(item_lookup, "window_no")
        )
        doc_items = summarize(
            item_matches, DOCUMENT_KEY, item_ids="sort_array(collect_set(item_id))"
        )
        findings = project(
            join_findings(merge_spans(matches, "n_words"), doc_items),
            *DOCUMENT_KEY,
            "spans",
            n_words="bigint(n_words[0])",
            n_hit="n_covered",
            item_ids="item_ids",
        )
        return materialize(findings, "benchmark-hits")


def build_contamination_report(
    docs: DataFrame,
    matches: DataFrame,
    min_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return each document's ``doc_id``, match details and ``contaminated`` flag."""
    word_counts = project(
        select_keyed_text(docs), *DOCUMENT_KEY, n_words=word_count("text", SEPARATORS)
    )
    return project(
        join_findings(word_counts, matches.drop("n_words")),
        "doc_id",
        "n_words",
        n_hit="coalesce(n_hit, 0)",
        item_ids="coalesce(item_ids, array())",
        spans="coalesce(spans, array())",
        contaminated=f"coalesce({_is_contaminated(min_percent)}, false)",
    )


def drop_contaminated(
    docs: DataFrame,
    matches: DataFrame,
    min_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop documents in which at least ``min_percent`` percent of the words match the benchmark."""
    return drop_flagged_documents(docs, matches.filter(_is_contaminated(min_percent)))


def remove_matched_spans(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all documents with the matched word spans removed from their text."""
    return rewrite_documents(
        docs, matches, text=remove_spans_sql("doc.text", "found.spans", SEPARATORS)
    )


def extract_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct pairs of ``item_id`` (cast to string) and n-gram (column ``wanted``)."""
    items = project(
        benchmark, item_id="string(item_id)", words=_normalised_words("text")
    )
    start_expr = f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1)))"
    positions = derive(items.filter("size(words) > 0"), start=start_expr)
    return project(
        positions, "item_id", wanted=f"slice(words, start, {window_words})"
    ).distinct()


def scan_for_windows(docs: DataFrame, windows: DataFrame, head_words: int) -> DataFrame:
    """Find every occurrence of the n-grams in ``windows``, which must be small enough to broadcast.

    Each n-gram must have at least ``head_words`` words. Whole-stage codegen fuses the steps into a
    single loop, in which all positions of a document share one word array.
    """
    prefixes = project(
        windows, head=_prefix_hash("wanted", "0", head_words), width="size(wanted)"
    )
    hashed_ngrams = derive(windows, window_hash="xxhash64(wanted)")
    tokenized = project(
        select_keyed_text(docs), *DOCUMENT_KEY, words=_normalised_words("text")
    )
    # A plain explode would make Spark tokenize each text again just to check that it has words.
    positions = derive(
        tokenized, start="explode_outer(sequence(0, greatest(size(words) - 1, 0)))"
    )
    with_prefix = derive(positions, head=_prefix_hash("words", "start", head_words))
    candidates = with_prefix.join(F.broadcast(prefixes.distinct()), "head")
    ngram = "slice(words, start + 1, width)"
    # BETWEEN tests equality here; "=" would make the word array part of the hash join key.
    join_condition = (
        f"xxhash64({ngram}) = window_hash AND {ngram} BETWEEN wanted AND wanted"
    )
    matches = candidates.join(F.broadcast(hashed_ngrams), F.expr(join_condition))
    span_columns = {"stop": "start + width", "n_words": "size(words)"}
    return project(matches, *DOCUMENT_KEY, "window_no", "start", **span_columns)


def _normalised_words(text: str) -> str:
    return split_words(lower_ascii(text), SEPARATORS)


def _prefix_hash(words: str, start: str, head_words: int) -> str:
    return f"xxhash64({', '.join(f'get({words}, {start} + {n})' for n in range(head_words))})"


def _is_contaminated(min_percent: int) -> str:
    return f"100 * n_hit >= {min_percent} * n_words"
