import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
    write_corpus,
)
from troycast.llm import jobs
from troycast.llm.fm_index import FMIndex, WaveletTree
from troycast.llm.substrings import (
    SubstringSettings,
    remove_duplicate_spans,
    find_duplicate_spans,
)

SEQUENCES = st.lists(
    st.tuples(st.text("abc", max_size=30), st.integers(0, 4)), min_size=1
)


def to_index_arrays(sequences, alphabet):
    symbols = [
        ord(char) if char in alphabet else 0 for text, _ in sequences for char in text
    ]
    lengths, owners = zip(*((len(text), owner) for text, owner in sequences))
    return np.array(symbols, np.int32), np.array(lengths), np.array(owners)


@settings(max_examples=150)
@given(SEQUENCES, SEQUENCES)
def test_matching_statistics_equal_brute_force(indexed, streamed):
    def longest_match_length(suffix, owner):
        earlier_text = "|".join(
            text for text, other_owner in indexed if other_owner < owner
        )
        return max(
            length
            for length in range(len(suffix) + 1)
            if suffix[:length] in earlier_text
        )

    alphabet = "".join(text for text, _ in indexed)
    actual = FMIndex(*to_index_arrays(indexed, alphabet)).matching_statistics(
        *to_index_arrays(streamed, alphabet)
    )
    expected = [
        longest_match_length(text[i:], owner)
        for text, owner in streamed
        for i in range(len(text))
    ]
    assert actual.tolist() == expected


def test_wavelet_tree_computes_range_counts_and_minima():
    rng = np.random.default_rng(0)
    values = rng.integers(50, size=640)
    queries = rng.integers(50, size=300)
    ranges = np.sort(rng.integers(640, size=(2, 300)), axis=0) + [[0], [1]]
    tree = WaveletTree(values)
    counts = [
        (values[start:stop] == value).sum()
        for value, start, stop in zip(queries, *ranges)
    ]
    assert np.diff(tree.descend(queries, ranges), axis=0)[0].tolist() == counts
    assert tree.smallest(ranges).tolist() == [
        values[start:stop].min() for start, stop in ranges.T
    ]


def test_job_matches_brute_force(spark, tmp_path, tiny_dir):
    shared = random_words(1, 50)
    long_doc = random_words(2, 40_000)
    texts = [
        shared,
        shared[:49],
        ["x", *shared],
        [*shared[:49], "y"],
        " ".join(shared).upper(),
    ]
    texts += [
        long_doc,
        replace_random_words(long_doc, 1, 600),
        random_words(3, 60) * 3,
        *(["ha"] * n for n in (49, 50, 3000)),
    ]
    rows = [
        (1000 + doc_id, text) for doc_id, text in numbered([*texts, *EDGE_CASE_TEXTS])
    ]
    rows += [
        (None, " ".join(shared)),
        *[(2000, " ".join(random_words(4, 70) + shared))] * 2,
    ]
    rows += read_rows(tiny_dir, "documents", "doc_id", "text")
    actual = jobs.deduplicated_substrings(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force.find_substring_removals(rows))


@pytest.mark.parametrize("crowded_passages", [1, 60, 10**6])
def test_anchor_skew_threshold_does_not_change_result(spark, crowded_passages):
    rows = numbered(
        [random_words(seed % 110, 10 + seed % 50, 4) for seed in range(150)]
    )
    rows += [(None, rows[0][1]), (rows[1][0], rows[2][1])]
    docs = documents(spark, rows)
    duplicate_spans = find_duplicate_spans(
        docs, SubstringSettings(7, 3, 1000, crowded_passages)
    )
    deduped_rows = check_passthrough_and_collect(
        remove_duplicate_spans(docs, duplicate_spans, True),
        docs,
        "doc_id",
        "n_removed",
        "text",
    )
    actual = (
        (doc_id, n_removed, brute_force.sha256(text.strip()))
        for doc_id, n_removed, text in deduped_rows
    )
    expected = (
        (doc_id, *rest)
        for doc_id, _, *rest in brute_force.find_substring_removals(rows, 7)
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_span_removal_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, " x\n\na\tb  c y\tz\n"), (3, None)])
    deduped_df = remove_duplicate_spans(
        docs, find_duplicate_spans(docs, SubstringSettings(3, 2))
    )
    expected = [(1, "a b c"), (2, " x\n\ny\tz\n"), (3, None)]
    assert check_passthrough_and_collect(deduped_df, docs, "doc_id", "text") == expected
