"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import jobs
from starmart.llm.pii import PiiDetector, evidence
from starmart.llm.pii_patterns import CERTAIN_KINDS, find_candidates
from starmart.llm.weak_supervision import PRIOR_TRUE, estimate_accuracies
from tests.llm.support import index_by_id, documents, read_rows
from tests.support import assert_rows

CARD = "4111 1111 1111 1111"
PII_CASES = {
    "Please call 555-010-4477 today": ("tel", "555-010-4477"),
    "Her SSN is 123-45-6780.": ("ssn", "123-45-6780"),
    "Pay to DE89 3704 0044 0532 0130 00 now": ("iban", "DE89 3704 0044 0532 0130 00"),
    "He was born on 1980-02-03 here": ("birthdate", "1980-02-03"),
    "We met Jane Doe there": ("name", "Jane Doe"),
    "Ask Mrs Orla Quennell": ("name", "Orla Quennell"),
    "She lives at 12 Madeup Street now": ("address", "12 Madeup Street"),
    'token = "9f8e7d6c5b4a39281706f5e4"': ("secret", "9f8e7d6c5b4a39281706f5e4"),
    "Write to jane [at] example [dot] org": ("mailbox", "jane [at] example [dot] org"),
}
NON_PII_TEXTS = [
    "Released under the Apache License on 2020-02-03",
    "See commit 9f8e7d6c5b4a39281706f5e4 and order 555-010-4477",
    "Some 2390409500648960 grains in New York",
    "DE00 3704 0044 0532 0130 01",
]


def find_reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card_number(match: str) -> bool:
        digits = extract_digits(match)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector() -> PiiDetector:
    texts = [*PII_CASES, *NON_PII_TEXTS]
    return PiiDetector.from_counts(
        Counter(
            evidence(text, span) for text in texts for span in find_candidates(text)
        )
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a@.+- (é٣1", "@b.c", "007", "256", "1.2.3", "5550104", CARD])
    )
)
def test_rule_based_spans_match_reference_implementation(fragments):
    text = "".join(fragments)
    actual = [span for span in find_candidates(text) if span.kind in CERTAIN_KINDS]
    assert actual == find_reference_pii_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1", "a-", "Ab ", "(a.", "a[at]"]
)
def test_long_repetitive_texts_take_linear_time(detector, unit):
    assert all(span.kind != "card" for span in detector.find("7 " + unit * 40_000))


def test_estimates_labeling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < PRIOR_TRUE, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(patterns, counts) == pytest.approx(accuracies, abs=0.02)


@pytest.mark.parametrize("text", [*PII_CASES, *NON_PII_TEXTS])
def test_classifier_distinguishes_pii_from_non_pii(detector, text):
    actual = [(span.kind, text[span.start : span.end]) for span in detector.find(text)]
    assert actual == ([PII_CASES[text]] if text in PII_CASES else [])


def test_redaction_replaces_only_detected_spans(spark):
    texts = [
        f"😀 a.b@example.org, {CARD}; 10.0.0.1",
        "1.2.3.4@example.org",
        NON_PII_TEXTS[0],
        "",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    assert_rows(
        PiiDetector.fit(docs).redact(docs).select("text", "n_chars"),
        [
            ("😀 [EMAIL], [CARD]; [IP]", 23),
            ("[EMAIL]", 7),
            *((text, None) for text in texts[2:]),
        ],
    )


def test_report_keeps_rule_based_spans_and_adds_only_secrets(spark, data_dir):
    actual = index_by_id(jobs.personal_data(spark, data_dir))
    extra_kind_counts = Counter()
    for document in read_rows(data_dir, "documents"):
        spans = find_reference_pii_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in CERTAIN_KINDS]
        row = actual[document["doc_id"]]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert row.spans.startswith(",".join(serialized_spans))
        extra_kind_counts.update(
            re.findall("[a-z]+", row.spans)[len(serialized_spans) :]
        )
    assert set(extra_kind_counts) == {"secret"}
