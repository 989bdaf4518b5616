"""All addresses, numbers, names and keys in these tests are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import index_by_id, documents, read_sample_rows
from tests.support import to_dicts, sample_dir
from tickloom.llm import pii, queries
from tickloom.llm.pii_candidates import KINDS, find_candidates

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NUMBERS = ["1.2.", "255", "256", "0000", "4111111111111111", "+1 555 0100"]
FRAGMENTS = [*"@.-+ ()\naé😀01", "a@b.c", *NUMBERS]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value[::-1] if char.isdigit()]
        luhn = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join), min_size=1)
)
def test_certain_spans_match_reference_patterns(texts):
    candidates = {i: spans for i, _, spans in find_candidates(pa.array(texts))}
    for i, text in enumerate(texts):
        certain_spans = [
            (KINDS[s.kind], s.start, s.end) for s in candidates.get(i, []) if s.certain
        ]
        assert certain_spans == reference_spans(text)


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    y_true = rng.choice([1, -1], 20_000, p=[0.4, 0.6])
    votes = y_true[:, None] * np.where(rng.random((len(y_true), 4)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    zeros = np.zeros(len(patterns), int)
    estimated, labels = pii.estimate_labels(zeros, zeros == 1, patterns, counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (y_true > 0))
    assert (
        np.mean((labels[inverse] > 0.5) == (y_true > 0)) > majority_vote_accuracy + 0.02
    )


def test_classifier_redacts_pii_without_false_positives(spark):
    redactions = {
        "Write to jo@example.org or 10.0.0.1.": "Write to [EMAIL] or [IP].",
        "😀\nmail jo [at] example [dot] org now": "😀\nmail [EMAIL] now",
        "Call (555) 010-0199 or +1 555 010 0199.": "Call [PHONE] or [PHONE].",
        "From 1.2.3.4 4111111111111111 was used": "From [IP] [CARD] was used",
        "Dear Dr. Zorba Quill, meet Anna Vexley.": "Dear Dr. [NAME], meet [NAME].",
        'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "[SECRET]"',
        "IBAN DE89 3704 0044 0532 0130 00, SSN 123-45-6789": "IBAN [IBAN], SSN [SSN]",
    }
    clean_texts = [
        "The General Public License, version 3.",
        "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
        "order 9876543210123 at 12:30:45 on John Street",
        "",
        None,
    ]
    docs = documents(spark, [(None, text) for text in [*redactions, *clean_texts] * 2])
    redacted = to_dicts(pii.redact(docs, pii.train_span_classifier(docs)))
    assert [row["text"] for row in redacted] == [*redactions.values(), *clean_texts] * 2


def test_detects_pii_nested_in_rejected_candidate(spark):
    redactions = {
        "see customer-ssn-219-09-9999 here": "see customer-ssn-[SSN] here",
        "token = Ab-ssn-219-09-9999-x7Kq": "token = [SECRET]",
    }
    docs = documents(spark, enumerate(redactions))
    classifier = pii.train_span_classifier(docs)
    assert [row["text"] for row in to_dicts(pii.redact(docs, classifier))] == [
        *redactions.values()
    ]
    actual = to_dicts(pii.find_pii(docs, classifier))
    assert [[span["kind"] for span in row["spans"]] for row in actual] == [
        ["ssn"],
        ["secret"],
    ]


def test_preserves_luhn_invalid_numbers_among_many_valid_cards(spark):
    rng = np.random.default_rng(0)
    numbers = [str(number) for number in rng.integers(10**15, 10**16, 200)]
    non_cards = [
        f"see {number} there" for number in numbers if not reference_spans(number)
    ]
    visa_numbers = map(str, rng.integers(4 * 10**15, 5 * 10**15, 3000))
    cards = [
        f"see {number} there" for number in visa_numbers if reference_spans(number)
    ]
    # Valid examples teach the model to trust format and context, which then outweigh one wrong digit.
    cards_with_context = [
        *["my card 4012 8888 8888 1881"] * 50,
        "my card 4111 1111 1111 1112",
    ]
    docs = documents(spark, enumerate([*non_cards, *cards, *cards_with_context]))
    redacted = to_dicts(
        pii.redact(docs, pii.train_span_classifier(docs)).orderBy("doc_id")
    )
    masked = ["see [CARD] there"] * len(cards) + ["my card [CARD]"] * len(
        cards_with_context
    )
    assert [row["text"] for row in redacted] == [*non_cards, *masked]


def test_scans_long_texts_in_linear_time(spark):
    prefixes = [
        unit * 100_000 for unit in ("a", "7", "a@", "1 ", "+1", "a-", "Ab", "a.")
    ]
    docs = documents(
        spark, enumerate(f"{prefix} (at) , jo@example.org" for prefix in prefixes)
    )
    for row in to_dicts(pii.find_pii(docs, pii.train_span_classifier(docs))):
        email_span = {
            "kind": "email",
            "start": len(row["text"]) - 14,
            "end": len(row["text"]),
        }
        assert [span for span in row["spans"] if span["certain"]] == [
            email_span | {"certain": True}
        ]


def test_untrained_classifier_still_redacts_certain_spans(spark):
    untrained = pii.train_span_classifier(documents(spark, []))
    assert pii.find_pii(documents(spark, []), untrained).collect() == []
    docs = documents(spark, [(1, "Big Sky a@b.c")])
    assert pii.redact(docs, untrained).first().text == "Big Sky [EMAIL]"


def test_query_counts_and_hashes_certain_spans(spark):
    result = index_by_id(queries.personal_data_spans(spark, sample_dir("sf0.01")))
    for doc in read_sample_rows("documents", "sf0.01"):
        row, spans = result[doc["doc_id"]], reference_spans(doc["text"])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized) <= set(row["spans"].split(","))
        assert re.search("[0-9@]", doc["text"]) or not row["spans"]
