"""Test the PII parsers against reference regular expressions. All personal data here is synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import pii, queries
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    with_edge_case_rows,
    write,
)

FRAGMENTS = [
    *"@ . - + ( ) _ % a Z é ٣ 😀 0 1 25 256 007 a@b.c 1.2.3.4 4111 4111111111111111 +1 555-0100 12345".split(),
    *[" ", "\n"],
]


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_with_regex(text: str | None) -> list[tuple[int, int, str]]:
    spans = (
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def scanner():
    return pii.PiiScanner()


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_basic_pii_spans_match_reference_regexes(scanner, text):
    assert [
        span for span in scanner.spans(text) if span.kind in PATTERNS
    ] == find_pii_with_regex(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ('api_token = "04dbebab91ab8568" set', 'api_token = "<SECRET>" set'),
        ("Password: hunter2hunter2.", "Password: <SECRET>."),
        ("ftp://ann:pw@localhost/x", "ftp://<LOGIN>@localhost/x"),
        ("IBAN: DE89 3704 0044 0532 0130 00 PAID", "IBAN: <IBAN> PAID"),
        (
            "Account number: 12-345678, SSN 078-05-1120",
            "Account number: <ACCOUNT>, SSN <ACCOUNT>",
        ),
        ("Tel. (030) 555 0100.", "Tel. <TEL>."),
        ("from 2001:db8::8a2e:7334.", "from <IPV6>."),
        ("at 221 Old Baker Street, left", "at <ADDRESS>, left"),
        ("😀 1.2.3.4@mail.example.com!", "😀 <EMAIL>!"),
    ],
)
def test_redaction(scanner, text, redacted):
    assert scanner.redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "a token of thanks; the key: patience",
        "hotel 12345678, monkey = 12345678",
        "see https://example.com/a at 12:30:45 or std::vector",
        "IBAN DE00 3704 0044 0532 0130 00",
        "on account of 3 things down the Long Road",
        "version 4.0.1 and 300.1.1.1",
    ],
)
def test_no_false_positives_on_non_pii_text(scanner, text):
    assert not scanner.spans(text)


def test_counts_and_digests_match_reference(spark, tmp_path):
    pii_text = "é😀 a.b@c.example, 10.0.0.255 4111 1111 1111 1111 x +1 (017) 555-7713."
    rows = with_edge_case_rows(
        make_document_rows(
            [pii_text, "plain", pii_text * 3000, "1-" * 20_000, "@." * 20_000]
        )
    )
    expected = Counter()
    for row in rows:
        spans = find_pii_with_regex(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (sum(span[2] == kind for span in spans) for kind in PATTERNS)
        expected[
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    assert (
        collect_row_counts(
            queries.personal_data(spark, write(tmp_path, "documents", rows))
        )
        == expected
    )


def test_transforms_preserve_rows_and_columns(spark):
    docs = create_documents_df(spark, make_document_rows(["to a@b.example", None, ""]))
    assert pii.redact(docs).columns == pii.find_spans(docs).columns == docs.columns
    assert collect_row_counts(pii.redact(docs), "text") == Counter(
        [("to <EMAIL>",), (None,), ("",)]
    )
    assert not pii.find_spans(create_documents_df(spark, [])).collect()
