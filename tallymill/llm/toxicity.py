"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980) on sparse word features.

A single weight vector maps a text to a score s, and ordered thresholds split the score range into grades:
P(grade > k) = sigmoid(s - threshold[k]). The features are the words and word stems that occur at a much
higher rate in toxic documents. Each weight is the sum of a shared and a per-term component, so rare terms
borrow strength from frequent ones. Both components are non-negative, so no word can offset a toxic term.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallymill.functions.literals import literal
from tallymill.llm.batches import (
    Batches,
    make_arrow_udf,
    build_list_array,
    map_batches,
    run_starts,
    slice_batches,
)
from tallymill.llm.documents import sanitize_utf8, select_texts, sample_training_docs
from tallymill.llm.fitting import minimize, sigmoid
from tallymill.llm.words import HashSet, TokenizedTexts
from tallymill.operators.frames import aggregate, materialize, sort_keys

TOXICITY_THRESHOLD = 0.5

_STEM_BYTES = range(4, 9)
_SHORT_TEXT_WORDS = 50
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SeverityTrainingConfig:
    """Sample and vocabulary size limits, feature selection criteria and regularization strengths.

    A term must appear in at least ``min_docs`` toxic documents, at ``min_lift`` or more times its per-word rate in
    clean documents, with a log-likelihood ratio (Dunning, 1993) of at least ``min_evidence``.
    """

    max_docs: int = 20_000
    max_terms: int = 2048
    min_docs: int = 3
    min_lift: float = 8.0
    min_evidence: float = 20.0
    l1: float = 0.05
    l2: float = 0.02


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per hashed term and a threshold between each pair of adjacent ``grades``."""

    terms: HashSet
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def severity(self, text: str | Column) -> Column:
        """Return a struct of ``expected_severity``, the most likely ``grade`` and the ``probability`` of grade > 0."""
        return make_arrow_udf(
            self._rate, "expected_severity double, grade int, probability double"
        )(sanitize_utf8(text))

    def rate(self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD) -> DataFrame:
        """Score the full text of each row and return ``doc_id``, a ``toxic`` flag and the ``severity`` fields.

        Null and empty texts have no terms, so they get the minimum severity. Ties resolve to the lower grade.
        Very long texts, duplicate rows and null ids get no special handling. Empty input gives empty output,
        and other columns are ignored regardless of name.
        """
        rated = select_texts(docs).select(
            "doc_id", self.severity("text").alias("rating")
        )
        return rated.selectExpr(
            "doc_id", f"rating.probability >= {threshold} AS toxic", "rating.*"
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter out the rows of ``docs`` that ``rate`` flags as toxic, preserving all columns."""
        return docs.filter(self.severity("text")["probability"] < threshold)

    def _rate(self, texts: pa.Array) -> list[np.ndarray]:
        rows, term_indices, values = _extract_features(self.terms, texts)
        scores = np.bincount(rows, values * self.weights[term_indices], len(texts))
        grade_probs = np.diff(
            sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1
        )
        return [
            grade_probs @ self.grades,
            self.grades[grade_probs.argmax(axis=1)],
            grade_probs @ (self.grades > 0),
        ]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grades_per_flag: int = 1,
    training: SeverityTrainingConfig = SeverityTrainingConfig(),
) -> SeverityModel:
    """Fit a model on at most ``training.max_docs`` rows of ``labels`` (``doc_id`` and a zero-based grade ``label``).

    For binary labels (1 = toxic, 0 = clean), ``grades_per_flag`` splits the toxic documents into that many
    equal-sized grades, using the score quantiles of an initial single-threshold model.

    Null labels and labels for unknown documents are ignored. If there is only one grade, the model always
    predicts it. If there are no labels, it always predicts grade 0.
    """
    sample = sample_training_docs(
        docs, labels.selectExpr("doc_id", "int(label) AS label"), training.max_docs
    )
    sample = sample.withColumn("text", sanitize_utf8("text"))
    terms = _select_predictive_terms(sample, training)
    vector = make_arrow_udf(
        partial(_extract_feature_lists, terms), "terms array<int>, values array<double>"
    )("text")
    table = (
        sample.select("doc_id", "label", vector.alias("vector"))
        .select("doc_id", "label", "vector.*")
        .toArrow()
    )
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "values")
    )

    def fit_model(targets: np.ndarray) -> SeverityModel:
        grades, ranks = np.unique(targets if len(targets) else [0], return_inverse=True)
        if len(grades) == 1:
            return SeverityModel(
                terms, np.zeros(len(terms.hashes)), np.zeros(0), grades
            )
        weights, thresholds = _fit_cumulative_link(
            rows, columns, values, ranks, len(terms.hashes), training
        )
        return SeverityModel(terms, weights, thresholds, grades)

    targets = table["label"].to_numpy()
    model = fit_model(targets)
    if grades_per_flag == 1 or not targets.any():
        return model
    scores = np.bincount(rows, values * model.weights[columns], len(targets))
    bin_edges = np.quantile(
        scores[targets > 0], np.arange(1, grades_per_flag) / grades_per_flag
    )
    return fit_model(np.where(targets > 0, 1 + np.searchsorted(bin_edges, scores), 0))


def _fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    n_terms: int,
    training: SeverityTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the cumulative-link model and return its weights and thresholds.

    The parameter vector holds the per-term weights, the shared weight, the first threshold and the threshold gaps.
    """
    n_grades, n_coefs = ranks.max() + 1, n_terms + 1

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_terms] + params[n_terms], np.cumsum(params[n_coefs:])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = np.bincount(rows, values * weights[columns], len(ranks))
        upper = cutpoints[ranks + 1] - scores
        lower = cutpoints[ranks] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors for numerical stability in the tails.
        gap_factor = -np.expm1(lower - upper)
        neg_log_likelihood = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_lower = 1 / gap_factor - 1 + sigmoid(lower)
        grad_weights = -np.bincount(
            columns, values * (grad_upper + grad_lower)[rows], n_terms
        )
        grad_thresholds = (
            np.bincount(ranks, grad_upper, n_grades)[:-1]
            + np.bincount(ranks, grad_lower, n_grades)[1:]
        )
        grad_l2 = training.l2 * params[:n_coefs]
        grad_coefs = np.append(grad_weights, grad_weights.sum()) + grad_l2
        gradient = np.concatenate([grad_coefs, np.cumsum(grad_thresholds[::-1])[::-1]])
        return (neg_log_likelihood + grad_l2 @ params[:n_coefs] / 2) / len(
            ranks
        ), gradient / len(ranks)

    lower_bounds = np.concatenate(
        [np.zeros(n_coefs), [-np.inf], np.full(n_grades - 2, _MIN_THRESHOLD_GAP)]
    )
    l1_penalty = np.concatenate(
        [np.full(n_coefs, training.l1 / len(ranks)), np.zeros(n_grades - 1)]
    )
    cum_counts = np.cumsum(np.bincount(ranks))[:-1]
    initial = np.concatenate(
        [
            np.zeros(n_coefs),
            np.diff(np.log(cum_counts / (len(ranks) - cum_counts)), prepend=0),
        ]
    )

    # Precondition: the shared weight affects scores far more than a rare term's and would force a tiny step size.
    term_sq_norms = np.bincount(columns, values**2, n_terms)
    shared_sq = np.bincount(rows, values) ** 2
    scales = np.sqrt(
        len(ranks)
        / (
            1
            + np.concatenate(
                [term_sq_norms, [shared_sq.sum()], np.full(n_grades - 1, len(ranks))]
            )
        )
    )

    def scaled_loss(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(scaled_params * scales)
        return value, gradient * scales

    def proximal_step(scaled_params: np.ndarray, step: float) -> np.ndarray:
        return np.maximum(
            scaled_params - step * l1_penalty * scales, lower_bounds / scales
        )

    return unpack_params(
        minimize(scaled_loss, proximal_step, np.maximum(initial, lower_bounds) / scales)
        * scales
    )


def _select_predictive_terms(
    sample: DataFrame, training: SeverityTrainingConfig
) -> HashSet:
    counts = map_batches(
        sample, _count_terms, "term bigint, docs bigint, toxic bigint, clean bigint"
    )
    sums = (
        "sum(docs) AS docs",
        "double(sum(toxic)) AS toxic",
        "double(sum(clean)) AS clean",
    )
    counts = materialize(
        aggregate(counts, ["term"], *sums).filter(
            f"term IS NULL OR docs >= {training.min_docs}"
        )
    )
    n_toxic, n_clean = counts.filter("term IS NULL").select(
        "toxic", "clean"
    ).first() or (0, 0)
    if not (n_toxic and n_clean):
        return HashSet(np.zeros(0, np.uint64))

    def llr_expr(column: str, n_words: float) -> str:
        return f"if({column} > 0, {column} * ln({column} / (toxic + clean) / {literal(n_words / (n_toxic + n_clean))}), 0)"

    candidates = counts.filter(
        f"term IS NOT NULL AND toxic >= clean * {literal(training.min_lift * n_toxic / n_clean)}"
    )
    candidates = candidates.selectExpr(
        "term",
        f"2 * ({llr_expr('toxic', n_toxic)} + {llr_expr('clean', n_clean)}) AS evidence",
    )
    candidates = candidates.filter(f"evidence >= {training.min_evidence}").orderBy(
        *sort_keys(["evidence DESC", "term"])
    )
    return HashSet(
        np.sort(
            candidates.limit(training.max_terms)
            .toArrow()["term"]
            .to_numpy()
            .view(np.uint64)
        )
    )


def _count_terms(batches: Batches) -> Iterator[Sequence]:
    """Count toxic documents and toxic and clean occurrences per slice and term. A null term holds the word totals."""
    for batch in slice_batches(batches):
        words = TokenizedTexts.folded(batch["text"])
        is_toxic = batch["label"].to_numpy() > 0
        rows, terms = _hash_terms(words)
        encoded = pa.array(terms.view(np.int64)).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        in_toxic = is_toxic[rows]
        pairs = np.sort(codes[in_toxic] * len(batch) + rows[in_toxic])
        code_groups = (
            pairs[run_starts(pairs)] // len(batch),
            codes[in_toxic],
            codes[~in_toxic],
        )
        yield encoded.dictionary, *(
            np.bincount(group, minlength=len(encoded.dictionary))
            for group in code_groups
        )
        yield [None], [0], [words.counts()[is_toxic].sum()], [
            words.counts()[~is_toxic].sum()
        ]


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem. Stems let inflected forms share features."""
    rows = words.rows()
    lengths = words.ends - words.starts
    hashed_terms = [(rows, words.hashes())]
    for stem_bytes in _STEM_BYTES:
        is_longer = lengths > stem_bytes
        hashed_terms.append((rows[is_longer], ~words.hashes(stem_bytes)[is_longer]))
    return tuple(map(np.concatenate, zip(*hashed_terms)))


def _extract_features(
    known: HashSet, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rows, term indices and values. Counts are normalized by sqrt(length) to limit dilution by padding."""
    words = TokenizedTexts.folded(texts)
    rows, terms = _hash_terms(words)
    matches, term_indices, _ = known.find(terms)
    pairs, counts = np.unique(
        rows[matches] * len(known.hashes) + term_indices, return_counts=True
    )
    rows, term_indices = np.divmod(pairs, max(len(known.hashes), 1))
    relative_lengths = np.maximum(words.counts() / _SHORT_TEXT_WORDS, 1)
    return rows, term_indices, counts / np.sqrt(relative_lengths[rows])


def _extract_feature_lists(known: HashSet, texts: pa.Array) -> list[pa.Array]:
    rows, term_indices, values = _extract_features(known, texts)
    return [
        build_list_array(term_indices, rows, len(texts)),
        build_list_array(values, rows, len(texts)),
    ]
