"""PII detection by weak supervision, with no labelled examples.

The labelers in `pii_candidates` vote on every candidate span in the corpus. Each span is reduced to
a compact pattern of its kind, votes and shape, and Spark counts the patterns, of which only a few
thousand are possible. From those counts, expectation-maximisation estimates each labeler's accuracy
(Dawid and Skene, 1979), and the resulting soft labels train the final span classifier.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode

from tickloom.llm.batches import map_slices, text_or_empty
from tickloom.llm.pii_candidates import (
    AGAINST,
    FOR,
    KINDS,
    LABELERS,
    Evidence,
    Span,
    find_candidates,
    drop_covered_spans,
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, certain: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "certain": pa.bool_()}
)
_SHAPE_LEVELS = 4
# The prior assumes labelers are better than chance, weighted as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_ACCURACY_RANGE = (0.55, 0.99)
_PREVALENCE_RANGE = (0.2, 0.8)
_EM_STEPS, _NEWTON_STEPS, _RIDGE = 200, 30, 0.02


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on span patterns, with the labeler accuracies estimated in training."""

    weights: np.ndarray
    accuracies: dict[str, float]

    def probability(self, pattern: tuple[int, ...]) -> float:
        return float(_sigmoid(_build_features(np.array([pattern])) @ self.weights)[0])


def train_span_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Train a classifier on the candidate spans in the full text of every document.

    If there are no candidates, the classifier accepts nothing.
    """

    def extract_patterns(texts: pa.Array) -> pa.Array:
        patterns = [[]] * len(texts)
        for index, text, spans in find_candidates(texts):
            patterns[index] = [_extract_pattern(text, span) for span in spans]
        return pa.array(patterns, pa.list_(pa.list_(pa.int8())))

    doc_patterns = map_slices(
        text_or_empty(text_col), lambda: extract_patterns, "array<array<tinyint>>"
    )
    pattern_counts = (
        docs.select(explode(doc_patterns).alias("pattern"))
        .groupBy("pattern")
        .count()
        .collect()
    )
    width = len(_extract_pattern("", Span(0, 0, 0, False)))
    table = np.array(
        sorted([*pattern, n] for pattern, n in pattern_counts), int
    ).reshape(-1, width + 1)
    patterns, counts = table[:, :-1], table[:, -1]
    accuracies, labels = estimate_labels(*_parts(patterns)[:3], counts)
    weights = _fit_logistic(_build_features(patterns), labels, np.log2(1 + counts))
    return SpanClassifier(weights, dict(zip(LABELERS, accuracies.tolist())))


def find_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    *,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace a `spans` column of PII matches with `kind`, `start`, `end` and `certain`.

    Offsets are in code points, ends are exclusive, and spans are sorted by start, then in `KINDS`
    order. Spans matched by strict rules are `certain` and always kept, even where kinds overlap;
    others must score above `min_probability`. Null and empty texts have no spans. Rows are scanned
    independently, so duplicates are preserved and empty input gives empty output.
    """

    def make_detector() -> Callable[[pa.Array], pa.Array]:
        filter_spans = _make_span_filter(classifier, min_probability)

        def detect_spans(texts: pa.Array) -> pa.Array:
            rows = [[]] * len(texts)
            for index, text, spans in find_candidates(texts):
                pii_spans = filter_spans(text, spans)
                rows[index] = [
                    (KINDS[s.kind], s.start, s.end, s.certain) for s in pii_spans
                ]
            return pa.array(rows, pa.list_(_ARROW_SPAN_TYPE))

        return detect_spans

    return docs.withColumn(
        "spans", map_slices(text_or_empty(text_col), make_detector, _SPANS_TYPE)
    )


def redact(
    docs: DataFrame,
    classifier: SpanClassifier,
    *,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span that `find_pii` detects with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null.
    """

    def make_redactor() -> Callable[[pa.Array], pa.Array]:
        filter_spans = _make_span_filter(classifier, min_probability)

        def redact_texts(texts: pa.Array) -> pa.Array:
            redacted = [None] * len(texts)
            for index, text, spans in find_candidates(texts):
                if spans := filter_spans(text, spans):
                    redacted[index] = _mask_spans(text, spans)
            return pa.array(redacted, pa.string())

        return redact_texts

    masked = map_slices(text_or_empty(text_col), make_redactor, "string")
    return docs.withColumn(text_col, coalesce(masked, col(text_col)))


def estimate_labels(
    kinds: np.ndarray, certain: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's probability of being PII.

    Labeler errors are assumed to be independent. Spans flagged `certain` are labelled 1, and other
    spans with no positive vote are labelled 0. Each kind's prevalence excludes its `certain` spans,
    since a large number of valid card numbers is no evidence that the invalid ones are PII.
    """
    votes_for = votes == FOR
    votes_against = votes == AGAINST
    counts = counts * (votes != 0).any(axis=1)
    n_uncertain = counts * ~certain
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    prevalence = np.full(len(KINDS), 0.5)
    for _ in range(_EM_STEPS):
        log_odds = _logit(prevalence)[kinds] + votes @ _logit(accuracies)
        labels = np.where(certain, 1, _sigmoid(log_odds))
        n_correct = (counts * labels) @ votes_for + (
            counts * (1 - labels)
        ) @ votes_against
        n_votes = counts @ (votes_for | votes_against)
        accuracies = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            n_votes + _PRIOR_VOTES
        )
        accuracies = accuracies.clip(*_ACCURACY_RANGE)
        n_pii, n_spans = (
            np.bincount(kinds, n, len(KINDS))
            for n in (n_uncertain * labels, n_uncertain)
        )
        prevalence = ((n_pii + 1) / (n_spans + 2)).clip(*_PREVALENCE_RANGE)
    return accuracies, np.where(certain | votes_for.any(axis=1), labels, 0)


def _extract_pattern(text: str, span: Span) -> tuple[int, ...]:
    evidence = Evidence.of(text, span)
    length_bin = min(len(evidence.value) // 10, _SHAPE_LEVELS - 1)
    digit_bin = (
        (_SHAPE_LEVELS - 1)
        * sum(map(str.isdigit, evidence.value))
        // max(len(evidence.value), 1)
    )
    is_assigned = evidence.before.rstrip(" \"'").endswith(("=", ":"))
    votes = (labeler(evidence) for labeler in LABELERS.values())
    return span.kind, int(span.certain), *votes, length_bin, digit_bin, int(is_assigned)


def _parts(patterns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split patterns into kinds, certainty flags, votes and shape features."""
    votes, shapes = np.hsplit(patterns[:, 2:], [len(LABELERS)])
    return patterns[:, 0], patterns[:, 1] == 1, votes, shapes


def _build_features(patterns: np.ndarray) -> np.ndarray:
    kinds, certain, votes, shapes = _parts(patterns)
    kind_one_hot = np.eye(len(KINDS))[kinds]
    votes_by_kind = [votes * kind_one_hot[:, [kind]] for kind in range(len(KINDS))]
    shape_one_hot = [np.eye(_SHAPE_LEVELS)[level] for level in shapes.T]
    any_positive = (votes == FOR).any(axis=1)
    return np.column_stack(
        [kind_one_hot, certain, any_positive, votes, *votes_by_kind, *shape_one_hot]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + _RIDGE * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights


def _make_span_filter(classifier: SpanClassifier, min_probability: float):
    predict_proba = cache(classifier.probability)

    def filter_spans(text: str, spans: list[Span]) -> list[Span]:
        accepted = [
            s
            for s in spans
            if s.certain or predict_proba(_extract_pattern(text, s)) > min_probability
        ]
        return drop_covered_spans(accepted, by_proposals=True)

    return filter_spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
