"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over each text finds anchors such as at-signs, digits, URL schemes and
keywords. A small parser then expands each anchor to the boundaries of the entity and validates it.
Text without anchors is scanned only once, and no shuffle is needed.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm import pii_parsers as parse
from ebbwatch.llm.tables import pushdown_barrier
from ebbwatch.llm.texts import map_slices

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), measured in code points."""

    start: int
    end: int
    kind: str


class PiiRule(NamedTuple):
    """A PII type, its parser, and the literals (``marks``) or keywords (``cues``) that trigger the parser."""

    kind: str
    parser: Callable[[str, int, int, int], parse.Match | None]
    marks: Sequence[str] = ()
    cues: Sequence[str] = ()


RULES = (
    PiiRule("email", parse.email, marks=["@"]),
    PiiRule("ip", parse.ipv4, marks=string.digits),
    PiiRule("card", parse.card, marks=string.digits),
    PiiRule("phone", parse.phone, marks=[f"+{digit}" for digit in string.digits]),
    PiiRule("ipv6", parse.ipv6, marks=[":"]),
    PiiRule("login", parse.url_login, marks=["://"]),
    PiiRule(
        "tel",
        parse.cued_phone,
        cues=["tel", "telephone", "phone", "mobile", "fax", "sms"],
    ),
    PiiRule(
        "secret",
        parse.secret,
        cues=["password", "passwd", "secret", "token", "key", "apikey"],
    ),
    PiiRule(
        "account",
        parse.account,
        cues=["account", "account no", "account number", "ssn", "passport"],
    ),
    PiiRule("iban", parse.iban, cues=["iban"]),
    PiiRule(
        "address",
        parse.street,
        cues=["Street", "Avenue", "Road", "Lane", "Boulevard", "Drive"],
    ),
)


class PiiScanner:
    """Scans text for PII that matches a set of rules."""

    def __init__(self, rules: Sequence[PiiRule] = RULES) -> None:
        self._rules = rules
        rules_by_anchor = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            case_variants = (
                to_case(cue)
                for cue in rule.cues
                for to_case in (str.upper, str.capitalize, str.title)
            )
            for anchor in {*rule.marks, *rule.cues, *case_variants}:
                rules_by_anchor[anchor].append(rule_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, rule_ids in rules_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), rule_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return PII spans sorted by start, then by rule. Each rule's matches are leftmost and non-overlapping."""
        prev_match_ends = [0] * len(self._rules)
        matches = []
        for last_index, (length, rule_ids) in self._anchors.iter(text):
            start = last_index + 1 - length
            if text[start] in parse.LETTERS and text[start - 1 : start].isalpha():
                continue
            for rule_id in rule_ids:
                floor = prev_match_ends[rule_id]
                if start >= floor and (
                    match := self._rules[rule_id].parser(
                        text, start, last_index + 1, floor
                    )
                ):
                    prev_match_ends[rule_id] = match.end
                    if match.valid:
                        matches.append((match.start, rule_id, match.end))
        return [
            Span(start, end, self._rules[rule_id].kind)
            for start, rule_id, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        """Replace each span with a tag such as ``<EMAIL>``, merging overlapping spans into one tag."""
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])


def find_spans(docs: DataFrame, rules: Sequence[PiiRule] = RULES) -> DataFrame:
    """Add a ``spans`` column of (start, end, kind) structs, replacing any existing column with that name.

    Null or empty text has no spans. A match that fails validation is skipped entirely. Texts are scanned
    independently and without truncation, so duplicate rows get the same spans and empty input stays empty.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner(rules)
        span_type = pa.struct(
            {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
        )
        return pa.array(
            [scanner.spans(text or "") for text in texts.to_pylist()],
            pa.list_(span_type),
        )

    return docs.withColumn(
        "spans",
        pushdown_barrier(map_slices(scan_batch, F.make_valid_utf8("text"), SPANS_TYPE)),
    )


def redact(docs: DataFrame, rules: Sequence[PiiRule] = RULES) -> DataFrame:
    """Replace PII in the ``text`` column with tags. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner(rules)
        return pa.array(
            [text and scanner.redact(text) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        "text",
        pushdown_barrier(map_slices(redact_batch, F.make_valid_utf8("text"), "string")),
    )
