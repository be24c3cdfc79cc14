"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re

from ordersieve.llm.pii import CORE_RECOGNIZERS, find_pii, redact_pii
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    generate_random_strings,
    generate_prose,
)

CARD_NUMBER = "4111111111111111"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(match)[::-1])
    )
    return 13 <= len(extract_digits(match)) <= 19 and sum(terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def collect_pii_spans(spark, texts, **options):
    return [
        row["pii_spans"]
        for row in collect_sorted_by_id(find_pii(make_docs_df(spark, texts), **options))
    ]


def test_core_spans_match_reference_detectors(spark):
    fragments = [
        *"a@._-+() \n🙂é01",
        "b.c",
        "x@y.z",
        "255.",
        "256.",
        "007.",
        "1.2.3.4",
        CARD_NUMBER,
    ]
    fragments += ["+49 30", "12345", "99999999999.", " version "]
    texts = [*EDGE_CASE_TEXTS, *generate_random_strings(fragments, 1500, 25)]
    for text, spans in zip(
        texts,
        collect_pii_spans(spark, texts, recognizers=CORE_RECOGNIZERS),
        strict=True,
    ):
        assert [(span["kind"], span["start"], span["end"]) for span in spans] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ], text


def test_detection_uses_checksums_and_context_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "pay BE68 5390 0754 7034 EUR 20": [("iban", 0.8)],
        "pay AT611904300234573201 BIC unknown": [("iban", 0.8)],
        "card 4111111111111112": [],
        f"{CARD_NUMBER} 12/29": [("adjoining_card", 0.6)],
        "10.0.0.1": [("ip", 0.7)],
        "version 10.0.0.1": [("ip", 0.5)],
        "at 2001:db8::8a2e:370 since 12:30:45": [("ipv6", 0.6)],
        "SSN: 123-45-6789": [("ssn", 0.75)],
        "SSN: 666-45-6789": [],
        "123-45-6789": [],
        "SSN" + " far" * 20 + " 123-45-6789": [],
        "routing 123456780": [("routing_number", 0.65)],
        "routing 123456781": [],
        "Call (555) 555-0100": [("national_phone", 0.65)],
        "Call +1 (555) 555-0100": [("phone", 1.0)],
        "recall (555) 555-0100": [],
        'api_key = "0123456789abcdef0123456789"': [("secret", 0.7)],
        'commit = "0123456789abcdef0123456789"': [],
    }
    scores = [
        [(s["kind"], s["score"]) for s in spans]
        for spans in collect_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, scores)) == cases


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        **{text: text for text in (*EDGE_CASE_TEXTS, generate_prose(1, 100))},
        "🙂 ann@example.com\ufeff, 10.0.0.1": "🙂 [EMAIL]\ufeff, [IP]",
        f"{CARD_NUMBER}@example.com stays one": "[EMAIL] stays one",
        "x +1 10.20.30.40 y": "x [PHONE] y",
        "root@10.0.0.1.example.com!10.0.0.2": "[EMAIL]![IP]",
    }
    assert [
        row["text"]
        for row in collect_sorted_by_id(redact_pii(make_docs_df(spark, cases)))
    ] == list(cases.values())


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["7" * 400_000, "1 " * 200_000, "a" * 400_000 + "@", "a@" + "b." * 200_000]
    docs_df = make_docs_df(spark, [*texts, "é a@b.c " * 30_000])
    assert [row["text"] for row in collect_sorted_by_id(redact_pii(docs_df))] == [
        *texts[:3],
        "[EMAIL].",
        "é [EMAIL] " * 30_000,
    ]
