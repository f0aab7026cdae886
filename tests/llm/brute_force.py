"""Unoptimised pure-Python reference implementations of the operators."""

import hashlib
import re
import string
from collections import defaultdict
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_contamination(docs, items, width=13):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize(text):
            for start in range(max(1, len(tokens) - width + 1)):
                item_ids_by_ngram[tuple(tokens[start : start + width])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(tokens), len(hit_positions), len(
            matched_ids
        ), digest, 0 < len(tokens) <= 20 * len(hit_positions)


def find_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(x - 9 * (x > 9) for x in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def components(docs, width=5, percent=75):
    shingle_sets = []
    for _, text in docs:
        tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(min(len(tokens), 1), len(tokens) - width + 1))
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    groups = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if groups[a] is not groups[b] and (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ):
            if 100 * overlap >= percent * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                merged = groups[a] | groups[b]
                for i in merged:
                    groups[i] = merged
    for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups):
        yield doc_id, len(shingles), min(
            {docs[i][0] for i in group} - {None}, default=None
        )


def find_substring_removals(docs, width=50):
    def iter_ngrams(text):
        tokens = words(text)
        return (
            " ".join(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        )

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in iter_ngrams(text):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in docs:
        removed_positions = set()
        for start, ngram in enumerate(iter_ngrams(text)):
            if min_id_by_ngram.get(ngram) != doc_id:
                removed_positions.update(range(start, start + width))
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]
        yield doc_id, len(words(text)), len(removed_positions), sha256(
            " ".join(remaining_words)
        )


def remove_repeated_lines(docs, indexed_docs=None, min_chars=20, min_docs=3):
    """Yield each document's id, original line count and remaining lines after deduplication."""

    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs if indexed_docs is None else indexed_docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= min_docs
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        yield doc_id, len(lines), [
            x for x in lines if max_id_by_line.get(normalize(x), doc_id) == doc_id
        ]


def compute_source_targets(sizes, weights, budget, max_epochs):
    targets, active = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights[source]
    }
    while active:
        remaining_budget = budget - sum(
            targets[source] for source in sizes.keys() - active
        )
        scale = remaining_budget / sum(weights[source] for source in active)
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in active
        }
        capped = {
            source
            for source in active
            if scale * weights[source] > max_epochs * sizes[source]
        }
        active = active - capped if capped else set()
    return targets
