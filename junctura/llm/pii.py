"""Detect PII in documents using weak supervision (Ratner et al., "Data Programming", 2016)."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from junctura.functions.sql import literal
from junctura.llm.corpus import sample_by_hash, stage, select_texts
from junctura.llm.kernels.labelers import LABELERS, N_FEATURES, find_candidates
from junctura.llm.learning import SparseMatrix, minimize_adam, logit, sigmoid

BASE_KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_SPANS = 100_000
# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
RELIABILITY_RANGE = (0.55, 0.98)
EM_STEPS = 200
# L2 penalty that shrinks the classifier's weights toward the label model's, in units of training spans.
REGULARIZATION_STRENGTH = 10.0


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, by expectation-maximisation over vote patterns and counts.

    Assumes independent labeler errors and a uniform class prior.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_STEPS):
        pii_prob = sigmoid(votes @ logit(reliability))
        expected_correct = (counts * pii_prob) @ (votes > 0) + (
            counts * (1 - pii_prob)
        ) @ (votes < 0)
        estimate = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliability = np.clip(estimate, *RELIABILITY_RANGE)
    return reliability


def _to_vote_matrix(column) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(-1, len(LABELERS)).astype(float)


def _fit_classifier(spans: DataFrame, max_spans: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression on soft labels from the weighted votes, and return its vote and feature weights."""
    # Safe to collect: there are at most 3 ** len(LABELERS) distinct vote patterns.
    vote_patterns = spans.groupBy("votes").count().toArrow()
    labeler_weights = logit(
        estimate_reliabilities(
            _to_vote_matrix(vote_patterns["votes"]), vote_patterns["count"].to_numpy()
        )
    )

    sample = sample_by_hash(
        spans.filter("exists(votes, vote -> vote != 0)"),
        "doc_id, start, kind",
        max_spans,
    ).toArrow()
    votes = _to_vote_matrix(sample["votes"])
    col_indices = pc.list_flatten(sample["features"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(votes)), pc.list_value_length(sample["features"]).to_numpy()
    )
    features = SparseMatrix(
        row_indices, col_indices, np.ones(len(row_indices)), len(votes), N_FEATURES
    )
    labels = sigmoid(votes @ labeler_weights)
    initial_weights = np.concatenate([labeler_weights, np.zeros(N_FEATURES)])

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        # Also train on each span with its votes masked, so shape and context features learn to predict without them.
        feature_logits = features.times(weights[len(labeler_weights) :])
        error = (
            sigmoid(feature_logits + votes @ weights[: len(labeler_weights)]) - labels
        )
        loss_gradient = np.concatenate(
            [
                error @ votes,
                features.transposed_times(error + sigmoid(feature_logits) - labels),
            ]
        )
        return loss_gradient + REGULARIZATION_STRENGTH * (weights - initial_weights)

    return np.split(
        minimize_adam(compute_gradient, initial_weights, steps=150, rate=0.1),
        [len(labeler_weights)],
    )


def _array_literal(weights: np.ndarray) -> str:
    """Return SQL for an array that is parsed as one string and constant-folded, regardless of its length."""
    return f"CAST(split('{' '.join(f'{weight:.6g}' for weight in weights)}', ' ') AS array<double>)"


def detect_pii(
    docs: DataFrame,
    threshold: float = 0.6,
    max_training_spans: int = MAX_TRAINING_SPANS,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``is_base``, ``probability``) per document.

    Regex, gazetteer and context labelers vote on every candidate span. Their reliabilities are estimated from the
    votes across the corpus, and a classifier is trained on the resulting labels for a hash-based sample of at most
    ``max_training_spans`` candidates. A candidate is reported if its predicted probability is at least ``threshold``.

    Base spans are always reported: ``email`` and ``ip`` addresses, ``card`` numbers that pass the Luhn check and
    international ``phone`` numbers. The classifier adds other formats of these, plus ``iban``, ``ssn``,
    ``birth_date``, ``address`` and ``name``, where they overlap no other span. Any sequence of capitalised words is a
    name candidate and any grouped digits are a phone candidate, so neither has to appear in a lookup list.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in the order above.
    Null and empty texts have no spans; see ``junctura.llm`` for other input edge cases. The corpus is scanned once
    and is not shuffled.
    """
    span_fields = "kind: string, start: bigint, end: bigint, is_base: boolean"
    schema = f"doc_id bigint, candidates array<struct<{span_fields}, votes: array<tinyint>, features: array<int>>>"
    candidates = stage(select_texts(docs).mapInArrow(find_candidates, schema))
    weights = _fit_classifier(
        candidates.selectExpr("doc_id", "inline(candidates)"), max_training_spans
    )
    vote_weights_sql, feature_weights_sql = map(_array_literal, weights)
    terms_sql = f"zip_with(c.votes, {vote_weights_sql}, (v, w) -> v * w) || transform(c.features, f -> {feature_weights_sql}[f])"
    probability_sql = (
        f"1 / (1 + exp(-aggregate({terms_sql}, 0D, (total, term) -> total + term)))"
    )
    scored_spans_sql = f"transform(candidates, c -> struct(c.kind, c.start, c.end, c.is_base, {probability_sql} AS probability))"
    is_reported_sql = f"s.is_base OR s.probability >= {literal(threshold)}"
    return candidates.selectExpr(
        "doc_id", f"filter({scored_spans_sql}, s -> {is_reported_sql}) AS spans"
    )
