"""A positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic and unlabelled documents.

It minimises the non-negative risk of Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017. No document is assumed to be non-toxic.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from junctura.functions.sql import exprs, literal
from junctura.llm.corpus import (
    semi_join_ids,
    sample_by_hash,
    stage,
    stage_with_metrics,
    select_texts,
)
from junctura.llm.kernels import cues
from junctura.llm.learning import SparseMatrix, minimize_adam, logit, sigmoid

MAX_CONFIRMED = 10_000
MAX_UNLABELLED = 40_000
MAX_SAMPLE_VALUES = 2_000_000
# Maximum expected fraction of false positives among the terms selected by the Benjamini-Hochberg threshold alone.
FALSE_DISCOVERY_RATE = 0.3
TRAINING_STEPS = 400
# L1 regularization strength, in misclassified confirmed documents per unit of weight.
SPARSITY_PENALTY = 0.05


class ToxicityModel(NamedTuple):
    cues: np.ndarray  # sorted hashes of the selected terms (words and stems)
    weights: np.ndarray  # two per term: one for its presence and one for its repetition
    bias: float


class TrainingSample(NamedTuple):
    features: SparseMatrix  # the last column is all ones, for the intercept
    shares: (
        np.ndarray
    )  # sample weights: the fraction of the population that each row represents

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted mean score and its gradient."""
        scores = sigmoid(self.features.times(weights))
        return self.shares @ scores, self.features.transposed_times(
            self.shares * scores * (1 - scores)
        )


def _sample_doc_ids(ids: DataFrame, max_docs: int) -> DataFrame:
    return stage(sample_by_hash(ids.select("doc_id"), "doc_id", max_docs))


def _count_document_frequencies(
    texts: DataFrame, prefilter: np.ndarray | None = None
) -> DataFrame:
    partial_counts = texts.mapInArrow(
        partial(cues.count_cues, prefilter),
        "cue bigint, n_docs bigint, n_repeating bigint",
    )
    return partial_counts.groupBy("cue").agg(
        *exprs("sum(n_docs) AS n_docs", "sum(n_repeating) AS n_repeating")
    )


def _log_likelihood_ratio_sql(
    seen: str, in_corpus: str, confirmed_share: float, prior: float
) -> str:
    """Build SQL for the binomial log-likelihood ratio of a confirmed-document count; 0 unless far above expected."""
    expected = f"({literal(confirmed_share)} * {in_corpus})"
    unconfirmed = f"({in_corpus} - {seen})"
    is_overrepresented = f"{seen} > 1 AND {literal(prior)} * {seen} >= {literal(prior + (1 - prior) / 3)} * {expected}"
    unconfirmed_llr = f"coalesce({unconfirmed} * ln(try_divide({unconfirmed}, {in_corpus} - {expected})), 0D)"
    return f"IF({is_overrepresented}, {seen} * ln({seen} / {expected}) + {unconfirmed_llr}, 0D)"


def _significance_threshold(scored_terms: DataFrame, n_candidates: int) -> float:
    """Return the log-likelihood ratio cutoff, which decreases as more terms score highly (Benjamini-Hochberg)."""
    max_threshold = math.log(n_candidates) / 2
    level_sql = f"floor(least(surprise, {literal(max_threshold)}) * 20) / 20D AS level"
    level_counts = sorted(
        scored_terms.groupBy(*exprs(level_sql)).count().collect(), reverse=True
    )
    tail_fractions = (
        n_above / n_candidates
        for n_above in accumulate(count for _, count in level_counts)
    )
    return min(
        [
            max_threshold,
            *(
                level
                for (level, _), fraction in zip(level_counts, tail_fractions)
                if math.exp(-level) <= FALSE_DISCOVERY_RATE * fraction
            ),
        ]
    )


def _select_significant_features(
    toxic_texts: DataFrame, texts: DataFrame, prior: float
) -> np.ndarray:
    """Return sorted hashes of terms that occur or repeat significantly more in confirmed documents than overall."""
    candidates, metrics = stage_with_metrics(
        _count_document_frequencies(toxic_texts).filter("n_docs > 1"), "count(*) AS n"
    )
    if not metrics["n"]:
        return np.zeros(0, dtype=np.int64)
    leading_bits = (
        candidates.selectExpr(f"int(shiftright(cue, {64 - cues.PREFILTER_BITS}))")
        .distinct()
        .toArrow()[0]
    )
    corpus_counts = _count_document_frequencies(
        texts, cues.build_prefilter(leading_bits.to_numpy())
    ).toDF("cue", "holding", "repeating")
    llr_sql = partial(
        _log_likelihood_ratio_sql,
        confirmed_share=toxic_texts.count() / texts.count(),
        prior=prior,
    )
    score_sql = f"{llr_sql('n_docs', 'holding')} + {llr_sql('n_repeating', 'repeating')} AS surprise"
    scored_terms = stage(
        corpus_counts.join(candidates, "cue")
        .selectExpr("cue", score_sql)
        .filter("surprise > 0")
    )
    significant_terms = scored_terms.filter(
        f"surprise >= {literal(_significance_threshold(scored_terms, metrics['n']))}"
    )
    return np.sort(significant_terms.select("cue").toArrow()[0].to_numpy())


def _build_training_sample(
    texts: DataFrame, term_hashes: np.ndarray, max_values: int
) -> TrainingSample:
    """Collect the feature matrix. Above ``max_values`` values, the longest rows are downsampled and reweighted."""
    schema = "doc_id bigint, columns array<int>, values array<float>"
    features = texts.mapInArrow(partial(cues.list_features, term_hashes), schema)
    features, metrics = stage_with_metrics(
        features, "count(*) AS rows", "sum(size(columns)) AS values"
    )
    budget_per_row = (
        max_values / metrics["rows"] if metrics["values"] > max_values else max_values
    )
    features = features.selectExpr(
        "*", f"greatest(1D, size(columns) / {literal(budget_per_row)}) AS stands_for"
    )
    table = (
        features.filter("(xxhash64(doc_id, 1) / pow(2, 64) + 0.5) * stands_for <= 1")
        .toArrow()
        .sort_by("doc_id")
    )

    row_ids = np.arange(len(table))
    n_columns = cues.COLUMNS_PER_TERM * len(term_hashes)
    row_indices = np.concatenate(
        [np.repeat(row_ids, pc.list_value_length(table["columns"]).to_numpy()), row_ids]
    )
    column_indices = np.concatenate(
        [pc.list_flatten(table["columns"]).to_numpy(), np.full(len(table), n_columns)]
    )
    values = np.concatenate(
        [pc.list_flatten(table["values"]).to_numpy(), np.ones(len(table))]
    )
    sample_weights = table["stands_for"].to_numpy()
    return TrainingSample(
        SparseMatrix(row_indices, column_indices, values, len(table), n_columns + 1),
        sample_weights / sample_weights.sum(),
    )


def non_negative_risk(
    positive: TrainingSample,
    unlabelled: TrainingSample,
    prior: float,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the sigmoid-loss risk and the gradient to descend. ``prior`` is the positive rate in the unlabelled data.

    The negative-class risk is the loss on the unlabelled rows minus the positives' contribution. An estimate below
    zero indicates overfitting, so it is clipped to zero and its negated gradient is returned to push it back up.
    """
    (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = (
        positive.mean_score(weights),
        unlabelled.mean_score(weights),
    )
    negative_risk = unlabelled_mean - prior * positive_mean
    negative_grad = unlabelled_grad - prior * positive_grad
    if negative_risk < 0:
        return prior * (1 - positive_mean), -negative_grad
    return (
        prior * (1 - positive_mean) + negative_risk,
        negative_grad - prior * positive_grad,
    )


def _fit_weights(
    positive: TrainingSample, unlabelled: TrainingSample, prior: float
) -> np.ndarray:
    def gradient(weights: np.ndarray) -> np.ndarray:
        l1_grad = (
            SPARSITY_PENALTY
            * prior
            * positive.shares.min()
            * np.append(np.sign(weights[:-1]), 0)
        )
        return non_negative_risk(positive, unlabelled, prior, weights)[1] + l1_grad

    return minimize_adam(
        gradient,
        np.append(np.ones(positive.features.n_columns - 1), logit(prior)),
        TRAINING_STEPS,
        rate=0.2,
    )


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = MAX_CONFIRMED,
    max_unlabelled: int = MAX_UNLABELLED,
    max_sample_values: int = MAX_SAMPLE_VALUES,
) -> ToxicityModel:
    """Train a toxicity classifier, using the documents whose ``doc_id`` is in ``confirmed`` as positives.

    ``prior`` is the fraction of all documents that are toxic. The classifier is fitted on at most ``max_confirmed`` and
    ``max_unlabelled`` documents, sampled by id hash. If a sample has more than ``max_sample_values`` feature values,
    its documents with the most terms are downsampled and reweighted. Terms from the confirmed sample are counted over
    the full corpus. All significant terms are selected, with no top-k limit, so no tie-breaking is needed.

    Duplicate, null and unknown confirmed ids are ignored. If there are no confirmed documents or no significant terms,
    the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    texts = select_texts(docs)
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    matched_ids = texts.select("doc_id").join(
        confirmed.select("doc_id").distinct(), "doc_id"
    )
    toxic_texts = stage(
        semi_join_ids(texts, _sample_doc_ids(matched_ids, max_confirmed))
    )
    term_hashes = _select_significant_features(toxic_texts, texts, prior)
    if not len(term_hashes):
        return ToxicityModel(term_hashes, np.zeros(0), float(logit(prior)))
    unlabelled_texts = semi_join_ids(texts, _sample_doc_ids(texts, max_unlabelled))
    weights = _fit_weights(
        *(
            _build_training_sample(df, term_hashes, max_sample_values)
            for df in (toxic_texts, unlabelled_texts)
        ),
        prior,
    )
    return ToxicityModel(term_hashes, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each document, based only on its full text, without a shuffle.

    Identical texts get identical scores. Null and empty texts score the same as a text with none of the model's terms.
    See ``junctura.llm`` for other edge cases.
    """
    compute_margins = partial(cues.list_margins, model.cues, model.weights)
    margins = select_texts(docs).mapInArrow(
        compute_margins, "doc_id bigint, margin double"
    )
    return margins.selectExpr(
        "doc_id", f"1 / (1 + exp(-margin - {literal(model.bias)})) AS score"
    )
