"""Detect and redact personally identifiable information (PII).

Regular expressions find candidate spans, validators check them (Luhn for cards, mod-97 for IBANs,
range checks for IP addresses), and preceding context words raise or lower each span's score. Valid
matches of the four base kinds are always reported. The other kinds are more prone to false
positives and must reach ``min_score``, which usually requires a context word. No shuffle is needed.

Edge cases: null or empty text has no spans and is unchanged by redaction. Text of any length is
scanned in full, in linear time. Rows are processed independently, so duplicate rows and null ids
are preserved. Spans with the same start offset follow the order of ``RECOGNIZERS``. Other columns
pass through; an existing column with the same name as an output column is overwritten.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.4

# Context words that indicate a non-personal identifier, such as an order or version number.
NON_PII_CONTEXT_WORDS = frozenset(
    "build ean invoice isbn order serial sku tracking version".split()
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Consume only the first letter so that overlapping IBAN candidates are still matched.
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9].)(?=([A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_HEX_GROUPS = re.compile(r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:]++")
_LETTERS = re.compile(r"[^\W\d_]+")

_SPAN_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("stop", pa.int32()),
        ("score", pa.float64()),
    ]
)
_SPANS_TYPE = "array<struct<kind: string, start: int, stop: int, score: double>>"

Ranges = Iterator[tuple[int, int]]


class PiiSpan(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``stop`` (exclusive)."""

    kind: str
    start: int
    stop: int
    score: float


@dataclass(frozen=True)
class PiiRecognizer:
    """The candidate finder, validator and scoring rules for one kind of PII."""

    name: str
    propose: Callable[[str], Ranges]
    confirm: Callable[[str], bool]
    score: float
    telling_words: frozenset[str]
    is_base: bool = False


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether the account number passes the IBAN mod-97 checksum."""
    compact = account.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _make_regex_finder(pattern: str) -> Callable[[str], Ranges]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Ranges:
    """Match domains, then scan backward; matching local parts first takes quadratic time."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()


def _find_iban_candidates(text: str) -> Ranges:
    """Yield candidates longest first, since a trailing uppercase word looks like an IBAN group."""
    for match in _IBAN.finditer(text):
        spaces = (
            match.start(1) + offset
            for offset, char in enumerate(match[1])
            if char == " "
        )
        yield from (
            (match.start(), stop)
            for stop in (match.end(1), *sorted(spaces, reverse=True))
        )


def _find_ipv6_candidates(text: str) -> Ranges:
    for match in _HEX_GROUPS.finditer(text):
        search_start = max(0, match.start() - 4)
        yield search_start + len(
            text[search_start : match.start()].rstrip(string.hexdigits)
        ), match.end()


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(
        digits := _extract_digits(value)
    ) <= max_digits and passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_ssn(value: str) -> bool:
    area, group, serial = value.split("-")
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


_MAIL_WORDS = frozenset("contact correo courriel email kontakt mail mailto".split())
_HOST_WORDS = frozenset("address client host ip login server".split())
_CARD_WORDS = frozenset(
    "amex card carte credit debit kreditkarte mastercard tarjeta visa".split()
)
_PHONE_WORDS = frozenset(
    "call cell fax mobile phone tel telefon teléfono téléphone".split()
)
_BANK_WORDS = frozenset("account bank compte cuenta iban konto transfer".split())
_SSN_WORDS = frozenset("security social ssn taxpayer".split())

# Each pattern starts with a plain character class, which the regex engine can skip ahead to. A
# lookbehind after that first character keeps a match from starting in the middle of a number.
_IPV4 = _make_regex_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = _make_regex_finder(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_LAYOUT = _make_regex_finder(
    r"[2-6](?<![\w.].)(?:[0-9]{13,18}|[0-9]{3}(?:[ .-][0-9]{4}){3})(?!\w)"
)
_SHORT_CARD = _make_regex_finder(r"[2-6](?<![\w.].)[0-9]{12}(?!\w)")
_NATIONAL_PHONE = _make_regex_finder(
    r"[(0-9](?<![\w+].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?!\w)"
)
_SSN = _make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])")

RECOGNIZERS = (
    PiiRecognizer("email", _find_emails, bool, 0.9, _MAIL_WORDS, is_base=True),
    PiiRecognizer("ip", _IPV4, _is_ipv4, 0.6, _HOST_WORDS, is_base=True),
    PiiRecognizer(
        "card", _DIGIT_RUN, _make_card_validator(14, 19), 0.7, _CARD_WORDS, is_base=True
    ),
    PiiRecognizer(
        "phone",
        _INTERNATIONAL_PHONE,
        _make_digit_count_validator(10, 15),
        0.6,
        _PHONE_WORDS,
        is_base=True,
    ),
    PiiRecognizer("iban", _find_iban_candidates, passes_mod97, 0.8, _BANK_WORDS),
    PiiRecognizer("ipv6", _find_ipv6_candidates, _is_ipv6, 0.6, _HOST_WORDS),
    # Card numbers followed by more digits (e.g. an expiry date), then the rare 13-digit cards.
    PiiRecognizer(
        "other_card", _CARD_LAYOUT, _make_card_validator(14, 19), 0.6, _CARD_WORDS
    ),
    PiiRecognizer(
        "other_card", _SHORT_CARD, _make_card_validator(13, 13), 0.4, _CARD_WORDS
    ),
    PiiRecognizer("ssn", _SSN, _is_ssn, 0.3, _SSN_WORDS),
    PiiRecognizer(
        "national_phone",
        _NATIONAL_PHONE,
        _make_digit_count_validator(7, 12),
        0.2,
        _PHONE_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.name for recognizer in RECOGNIZERS if recognizer.is_base)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[PiiSpan]:
    """Return PII spans sorted by start, skipping non-base matches already fully covered."""
    spans: list[PiiSpan] = []
    covered = bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for start, stop in recognizer.propose(text):
            is_eligible = recognizer.is_base or 0 in covered[start:stop]
            if is_eligible and recognizer.confirm(text[start:stop]):
                score = _score_with_context(
                    recognizer, text[max(0, start - CONTEXT_CHARS) : start]
                )
                if recognizer.is_base or score >= min_score:
                    spans.append(PiiSpan(recognizer.name, start, stop, score))
                    covered[start:stop] = b"\x01" * (stop - start)
    return sorted(spans, key=lambda span: span.start)


def mask_spans(text: str, spans: Iterable[PiiSpan]) -> str:
    """Replace spans (presorted by start) with tags such as ``<EMAIL>``, merging any overlaps."""
    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.stop)
    return "".join([*segments, text[cursor:]])


def with_pii_spans(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``pii`` column with the kind, start, stop and score of each PII span in ``text``."""

    @F.arrow_udf(_SPANS_TYPE)
    def detect_pii(texts: pa.Array) -> pa.Array:
        spans_per_text = (find_spans(text.as_py() or "", min_score) for text in texts)
        return pa.array(
            [[span._asdict() for span in spans] for spans in spans_per_text],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return docs.withColumn("pii", detect_pii(_sanitize_utf8_text()))


def redact_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in the ``text`` column with placeholder tags."""

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        masked = [
            text and mask_spans(text, find_spans(text, min_score)) for text in raw_texts
        ]
        return pa.array(masked, texts.type)

    return docs.withColumn("text", redact_texts(_sanitize_utf8_text()))


def _sanitize_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _score_with_context(recognizer: PiiRecognizer, preceding_text: str) -> float:
    words = set(_LETTERS.findall(preceding_text.lower()))
    bonus = CONTEXT_BONUS if words & recognizer.telling_words else 0.0
    penalty = CONTEXT_PENALTY if words & NON_PII_CONTEXT_WORDS else 0.0
    return round(min(1.0, max(0.0, recognizer.score + bonus - penalty)), 2)
