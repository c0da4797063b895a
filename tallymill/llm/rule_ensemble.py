"""A quality classifier built from a small set of interpretable rules (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on statistics of labelled texts. The path to each node is a conjunctive rule,
and lasso logistic regression selects a sparse subset. The selected rules compile to a single SQL expression, so
scoring a corpus needs neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.literals import literal
from tallymill.llm.documents import select_texts, sample_training_docs
from tallymill.llm.fitting import minimize, soft_threshold, sigmoid
from tallymill.llm.statistics import (
    CHARACTER_CLASSES,
    add_optimizer_barrier,
    with_text_counts,
    with_duplicate_line_counts,
)

STATISTIC_EXPRS = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
    "distinct_word_share": "size(array_distinct(words)) / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    **{
        f"{name}_share": f"class_counts[{i}] / greatest(word_chars, 1)"
        for i, name in enumerate(CHARACTER_CLASSES)
    },
}

_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class EnsembleTrainingConfig:
    """Training sample limit, tree hyperparameters and lasso regularization strength."""

    max_docs: int = 20_000
    trees: int = 40
    depth: int = 3
    min_leaf_docs: int = 2
    learning_rate: float = 0.25
    row_share: float = 0.7
    statistic_share: float = 0.6
    lasso: float = 0.0005


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return (
            f"{self.statistic} {'>' if self.above else '<='} {literal(self.threshold)}"
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are ``intercept`` plus the weights of all matching ``rules``."""

    intercept: float
    rules: dict[Rule, float]

    def __str__(self) -> str:
        """Return the log odds as a SQL expression over the columns of ``compute_text_statistics``."""
        terms = (
            f"if({' AND '.join(map(str, rule))}, {literal(weight)}, 0D)"
            for rule, weight in self.rules.items()
        )
        return "\n+ ".join([literal(self.intercept), *terms])

    def column(self) -> Column:
        """Return the probability of label 1 as a column."""
        return F.expr(f"1 / (1 + exp(-({self})))")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, using only its full text.

        All statistics are zero for null and empty texts, and a value equal to a threshold is not above it. Very
        long texts, duplicate rows and null ids get no special handling. Empty input gives empty output, and
        other columns are ignored regardless of name.
        """
        return compute_text_statistics(select_texts(docs), "doc_id").select(
            "doc_id", self.column().alias("score")
        )


def compute_text_statistics(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the statistics in ``STATISTIC_EXPRS`` for each ``text``."""
    statistics = (f"double({expr}) AS {name}" for name, expr in STATISTIC_EXPRS.items())
    return add_optimizer_barrier(
        with_duplicate_line_counts(with_text_counts(texts)).selectExpr(
            *passthrough_cols, *statistics
        )
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    config: EnsembleTrainingConfig = EnsembleTrainingConfig(),
) -> RuleEnsemble:
    """Train on at most ``config.max_docs`` rows of ``labels`` (``doc_id`` and a ``label`` of 0 or 1).

    Null labels and labels with no matching document are ignored. With fewer than two classes the model has no
    rules, and every text is scored with the add-one smoothed proportion of label 1.
    """
    sample = compute_text_statistics(
        sample_training_docs(docs, labels, config.max_docs),
        "doc_id",
        "int(label) AS label",
    )
    table = sample.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    features = {name: table[name].to_numpy() for name in STATISTIC_EXPRS}
    targets = (table["label"].to_numpy() > 0).astype(float)
    prior = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))

    # Deduplicate rules that match the same documents, keeping the shortest (the first on ties).
    candidates = {}
    for rule in sorted(
        _generate_candidate_rules(features, targets, prior, config), key=len
    ):
        candidates.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(candidates.values())
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matches = np.stack([_evaluate_rule(rule, features) for rule in rules], axis=1)
    intercept, *weights = _fit_lasso(rule_matches, targets, prior, config.lasso)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    targets: np.ndarray,
    prior: float,
    config: EnsembleTrainingConfig,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees on the log loss and yield the path to each non-root node as a rule."""
    if len(np.unique(targets)) < 2:
        return
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(column, kind="stable") for name, column in features.items()
    }
    logits = np.full(len(targets), prior)
    for _ in range(config.trees):
        probabilities = sigmoid(logits)
        residuals = targets - probabilities
        hessians = probabilities * (1 - probabilities)
        in_sample = rng.random(len(targets)) < config.row_share
        sampled_features = rng.choice(
            list(features), round(len(features) * config.statistic_share), replace=False
        ).tolist()
        nodes = [((), np.ones(len(targets), bool))]
        while nodes:
            path, in_node = nodes.pop()
            in_node_sample = in_node & in_sample
            splits = []
            for name in sampled_features if len(path) < config.depth else ():
                rows = sort_indices[name][in_node_sample[sort_indices[name]]]
                splits.append(
                    (
                        *_find_best_split(
                            features[name][rows],
                            residuals[rows],
                            hessians[rows],
                            config,
                        ),
                        name,
                    )
                )
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                logits[in_node] += (
                    config.learning_rate
                    * residuals[in_node_sample].sum()
                    / (hessians[in_node_sample].sum() + _LEAF_L2_PENALTY)
                )
                continue
            for above in (False, True):
                child_path = (*path, Condition(name, above, threshold))
                nodes.append(
                    (child_path, in_node & _evaluate_rule(child_path[-1:], features))
                )
                yield child_path


def _find_best_split(
    sorted_values: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: EnsembleTrainingConfig,
) -> tuple[float, float]:
    """Return the gain and threshold of the best split of ``sorted_values``."""
    splits = np.flatnonzero(np.diff(sorted_values) > 0)
    splits = splits[
        (splits + 1 >= config.min_leaf_docs)
        & (len(sorted_values) - splits > config.min_leaf_docs)
    ]
    if not len(splits):
        return 0.0, 0.0

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)

    cum_residuals = np.cumsum(residuals)
    cum_hessians = np.cumsum(hessians)
    gains = score_leaf(cum_residuals[splits], cum_hessians[splits])
    gains += score_leaf(
        cum_residuals[-1] - cum_residuals[splits],
        cum_hessians[-1] - cum_hessians[splits],
    )
    best = splits[gains.argmax()]
    return float(gains.max() - score_leaf(cum_residuals[-1], cum_hessians[-1])), float(
        sorted_values[best : best + 2].mean()
    )


def _evaluate_rule(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce(
        [(features[c.statistic] > c.threshold) == c.above for c in rule]
    )


def _fit_lasso(
    rule_matches: np.ndarray, targets: np.ndarray, prior: float, penalty: float
) -> list[float]:
    """Fit the intercept and weights, merging documents with the same rule matches and label into one weighted row."""
    table = np.column_stack([np.ones(len(targets), bool), rule_matches, targets > 0])
    _, first_indices, counts = np.unique(
        np.packbits(table, axis=1), axis=0, return_index=True, return_counts=True
    )
    design, targets, sample_weights = (
        table[first_indices, :-1].astype(float),
        targets[first_indices],
        counts / len(targets),
    )
    # Penalize longer rules slightly more, so that the simpler of two similar rules is selected.
    penalties = np.append(0, np.linspace(penalty, 1.2 * penalty, rule_matches.shape[1]))

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits),
            (sample_weights * (sigmoid(logits) - targets)) @ design,
        )

    initial_weights = np.append(prior, np.zeros(rule_matches.shape[1]))
    return minimize(
        compute_loss_and_gradient,
        lambda weights, step: soft_threshold(weights, step * penalties),
        initial_weights,
    ).tolist()
