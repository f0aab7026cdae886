"""PII detection and redaction tests. All addresses, cards, accounts and numbers are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    numbered,
    check_passthrough_and_collect,
    read_rows,
    write_corpus,
)
from troycast.llm import jobs, pii

TEXT_FRAGMENTS = [
    *"@.-+ ()_a0é😀\n",
    "25",
    "256",
    "b.c",
    "1.2.3",
    "4111111111111111",
    "+1 555 010",
]


def find_base_spans(text):
    return [span[:3] for span in pii.find_spans(text) if span.kind in pii.BASE_KINDS]


def extract_pii_matches(text):
    return [(span.kind, text[span.start : span.stop]) for span in pii.find_spans(text)]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert find_base_spans(text) == brute_force.find_pii_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        "a@b.c_d@e.f",
        "a@b.c@d.e",
        "@a.b@c.d",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0001.1.1.1",
    ],
)
def test_matches_are_leftmost_and_failures_are_not_retried(text):
    assert find_base_spans(text) == brute_force.find_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to GB82 WEST 1234 5698 7654 32 TODAY",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to GB83WEST12345698765432", []),
        (
            "GB82WEST12345698765432 DE89370400440532013000",
            [("iban", "GB82WEST12345698765432"), ("iban", "DE89370400440532013000")],
        ),
        ("REF AB12 DE89370400440532013000", [("iban", "DE89370400440532013000")]),
        ("4111111111111111 12/26", [("other_card", "4111111111111111")]),
        ("4111 1111 1111 1111 12/26", [("other_card", "4111 1111 1111 1111")]),
        ("from 2001:db8::8a2e:370:7334.", [("ipv6", "2001:db8::8a2e:370:7334")]),
        ("at 10:30:15, std::vector", []),
        ("my SSN is 123-45-6789", [("ssn", "123-45-6789")]),
        ("part 123-45-6789", []),
        ("call (555) 010-0199", [("national_phone", "(555) 010-0199")]),
        ("call +1 (555) 010-0199", [("phone", "+1 (555) 010-0199")]),
        ("visa 4222222222222", [("other_card", "4222222222222")]),
        ("visa 4222222222223", []),
        ("card order 4222222222222", []),
    ],
)
def test_extended_kinds_are_validated_by_checksum_and_context(text, expected):
    assert extract_pii_matches(text) == expected


def test_context_adjusts_score_without_dropping_base_spans():
    scores = [
        pii.find_spans(f"{word} 10.0.0.1")[0].score
        for word in ("version", "see", "host")
    ]
    assert scores[0] < pii.MIN_SCORE < scores[1] < scores[2]


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "1.", "+1", "a@", "@a.b", "AB12", ":"]
)
def test_adversarial_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    assert extract_pii_matches(piece * 200_000 + " x x@y.z")[-1] == ("email", "x@y.z")
    assert time.process_time() - start_time < 20


def test_job_matches_brute_force(spark, tmp_path, tiny_dir):
    rows = read_rows(tiny_dir, "documents", "doc_id", "text") + numbered(
        EDGE_CASE_TEXTS
    )
    rows += [
        (None, "😀 1.2.3.4@a.b"),
        *[(7, "+4111111111111111 4111-1111-1111-1111x")] * 2,
    ]

    def build_expected_row(doc_id, text):
        spans = brute_force.find_pii_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in pii.BASE_KINDS)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        # Two adjacent cards have too many digits for a base span, but the first matches on its own.
        all_spans = "other_card:1:17" if text == rows[-1][1] else serialized_spans
        return doc_id, *counts, brute_force.sha256(serialized_spans), all_spans

    actual = jobs.personal_data(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)


def test_redaction_replaces_only_pii_spans(spark):
    docs = documents(
        spark, [(1, "é 1.2.3.4@a.b, or 10.0.0.1!"), (2, None), (3, ""), (4, "fine")]
    )
    assert check_passthrough_and_collect(
        pii.redact_pii(docs), docs, "doc_id", "text"
    ) == [
        (1, "é <EMAIL>, or <IP>!"),
        (2, None),
        (3, ""),
        (4, "fine"),
    ]
