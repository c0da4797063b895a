"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty drives most of them
to zero. Probabilities are calibrated by temperature scaling on held-out examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.batches import (
    Batches,
    make_arrow_udf,
    build_list_array,
    map_batches,
    run_starts,
    slice_batches,
)
from tallymill.llm.documents import sanitize_utf8, select_texts, sample_training_docs
from tallymill.llm.fitting import soft_threshold, softmax
from tallymill.llm.statistics import let, split_words
from tallymill.llm.words import texts_to_bytes
from tallymill.operators.frames import aggregate

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HAS_LETTER = r"text RLIKE '\\p{L}'"
_CALIBRATION_INTERVAL = 5
_EXCERPT_WORDS = 8
_TEMPERATURES = np.geomspace(0.05, 20, 121)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training sample limits and FTRL hyperparameters. Smaller samples are trained for more epochs."""

    max_docs: int = 4000
    max_languages: int = 256
    updates: int = 12_000
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per active feature in ``features`` and one column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row, using only its full text.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties are broken by language name, ascending. Very long texts, duplicate rows and null ids get
        no special handling. Empty input gives empty output, and other columns are ignored regardless of name.
        """
        prediction = make_arrow_udf(self._guess, "lang string, score double")(
            sanitize_utf8("text")
        ).alias("guess")
        return (
            select_texts(docs)
            .select("*", prediction)
            .selectExpr("doc_id", f"if({_HAS_LETTER}, guess, NULL) AS guess")
            .selectExpr(
                "doc_id",
                f"nvl(guess.lang, '{UNDETERMINED}') AS lang_pred",
                "nvl(guess.score, 0D) AS score",
            )
        )

    def _guess(self, texts: pa.Array) -> list:
        if not self.languages:
            return [pa.nulls(len(texts)), pa.nulls(len(texts))]
        rows, features, values = _tf_idf(texts, self.idf)
        indices = np.full(_NUM_FEATURES, -1, np.int32)
        indices[self.features] = np.arange(len(self.features))
        indices = indices[features]
        is_active = indices >= 0
        rows, indices, values = rows[is_active], indices[is_active], values[is_active]
        scores = np.stack(
            [
                np.bincount(rows, values * column[indices], len(texts))
                for column in self.weights.T
            ],
            axis=1,
        )
        probabilities = softmax(scores / self.temperature)
        return [
            pa.array(self.languages).take(probabilities.argmax(axis=1)),
            probabilities.max(axis=1),
        ]


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on the rows of ``docs`` that have a ``doc_id``, a ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all of ``docs``. The weights are fitted on a language-balanced sample
    of at most ``config.max_docs`` documents. Each is used both in full and as a short excerpt, since short texts
    are harder to classify. Raises ``ValueError`` if the sample has more than ``max_languages`` languages.
    """
    texts = select_texts(docs).select(sanitize_utf8("text").alias("text"))
    counts = aggregate(
        map_batches(texts, _count_document_frequencies, "feature int, docs bigint"),
        ["feature"],
        "sum(docs)",
    )
    frequencies = np.zeros(_NUM_FEATURES + 1)
    np.put(frequencies, *(column.to_numpy() for column in counts.toArrow().columns))
    idf = (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )

    table = _sample_vectors(docs, idf, config)
    languages = tuple(sorted(set(table["label"].to_pylist())))
    if len(languages) > config.max_languages:
        raise ValueError(
            f"The sample has {len(languages)} languages, and the limit is {config.max_languages}."
        )
    features = np.unique(pc.list_flatten(table["features"]).to_numpy())
    train_set, calibration_set = _split_examples(table, features, languages)
    weights = _fit_ftrl(train_set, (len(features), len(languages)), config)
    is_active = weights.any(axis=1)
    return LanguageModel(
        languages,
        idf,
        features[is_active],
        weights[is_active],
        _fit_temperature(calibration_set, weights),
    )


def _sample_vectors(
    docs: DataFrame, idf: np.ndarray, config: LanguageTrainingConfig
) -> pa.Table:
    def vectorize(texts: pa.Array) -> list[pa.Array]:
        rows, features, values = _tf_idf(texts, idf)
        return [
            build_list_array(features, rows, len(texts)),
            build_list_array(values, rows, len(texts)),
        ]

    labels = docs.selectExpr("doc_id", "string(lang) AS label")
    sample = sample_training_docs(docs, labels, config.max_docs, balanced=True)
    start = "1 + pmod(hash(text), greatest(size(words), 1))"
    length = f"1 + pmod(hash(1, text), {_EXCERPT_WORDS})"
    excerpt = let(
        "words", split_words("text"), f"concat_ws(' ', slice(words, {start}, {length}))"
    )
    augmented = sample.selectExpr(
        "doc_id", "label", f"posexplode(array(text, {excerpt})) AS (part, text)"
    )
    vector = make_arrow_udf(vectorize, "features array<int>, values array<float>")(
        sanitize_utf8("text")
    ).alias("vector")
    vectorized = augmented.filter(_HAS_LETTER).select("doc_id", "label", "part", vector)
    table = vectorized.select("doc_id", "label", "part", "vector.*").toArrow()
    return table.sort_by([(name, "ascending") for name in ("label", "doc_id", "part")])


def _split_examples(
    table: pa.Table, features: np.ndarray, languages: tuple[str, ...]
) -> tuple[list[Example], list[Example]]:
    """Split examples into training and calibration sets, holding out every fifth document of each language."""
    train_set, calibration_set = [], []
    seen_ids = {language: set() for language in languages}
    rows = zip(
        table["doc_id"].to_pylist(),
        table["label"].to_pylist(),
        table["features"],
        table["values"],
    )
    for doc_id, label, row_features, values in rows:
        seen_ids[label].add(doc_id)
        example = (
            np.searchsorted(features, row_features.values.to_numpy()),
            values.values.to_numpy(),
            languages.index(label),
        )
        (
            train_set
            if len(seen_ids[label]) % _CALIBRATION_INTERVAL
            else calibration_set
        ).append(example)
    return train_set, calibration_set


def _fit_ftrl(
    examples: list[Example], shape: tuple[int, int], config: LanguageTrainingConfig
) -> np.ndarray:
    z, n = np.zeros(shape, np.float32), np.zeros(
        shape, np.float32
    )  # Sums of adjusted and squared gradients.

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return -soft_threshold(z, config.l1) / (
            (config.smoothing + sqrt_n) / config.learning_rate + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(-(-config.updates // len(examples)) if examples else 0):
        for example_idx in rng.permutation(len(examples)):
            indices, values, label = examples[example_idx]
            example_z, example_n = z[indices], n[indices]
            sqrt_n = np.sqrt(example_n)
            weights = compute_weights(example_z, sqrt_n)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            n[indices] = example_n = example_n + gradient**2
            z[indices] = (
                example_z
                + gradient
                - (np.sqrt(example_n) - sqrt_n) / config.learning_rate * weights
            )
    return compute_weights(z, np.sqrt(n))


def _fit_temperature(examples: list[Example], weights: np.ndarray) -> float:
    """Select the temperature by log loss. Weak regularization towards 1 avoids overconfidence on small samples."""
    if not examples:
        return 1.0
    scores = np.array(
        [values @ weights[indices] for indices, values, _ in examples], float
    )
    label_indices = np.arange(len(examples)), [label for *_, label in examples]
    losses = [
        -np.log(softmax(scores / temperature)[label_indices] + 1e-300).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses + np.log(_TEMPERATURES) ** 2)])


def _count_document_frequencies(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one document frequency histogram per partition. The extra last entry holds the document count."""
    counts = np.zeros(_NUM_FEATURES + 1, np.int64)
    for batch in slice_batches(batches):
        np.add.at(counts, _count_ngrams(batch["text"])[1], 1)
        counts[-1] += len(batch)
    yield np.flatnonzero(counts), counts[counts > 0]


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors as (rows, features, values), using sublinear term frequencies."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return (
        rows,
        features,
        values / np.sqrt(np.bincount(rows, values**2)).astype(np.float32)[rows],
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows, n-gram hashes, counts) sorted by row, after lowercasing and space-padding each text."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    code_points = np.frombuffer(
        texts_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    code_points = np.maximum(code_points, ord(" "))
    key_type = np.promote_types(
        np.uint32, np.min_scalar_type(len(texts) * _NUM_FEATURES)
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=key_type) << _FEATURE_BITS,
        pc.utf8_length(padded).to_numpy(),
    )

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[offset:]
        ) * _HASH_MULTIPLIER
        within_text = rows[offset:] == rows[: len(hashes)]
        keys.append((rows[offset:] | (hashes >> (32 - _FEATURE_BITS)))[within_text])
    keys = np.concatenate(keys)
    keys.sort()
    starts = run_starts(keys)
    distinct_keys = keys[starts].astype(np.int64)
    return (
        distinct_keys >> _FEATURE_BITS,
        distinct_keys & (_NUM_FEATURES - 1),
        np.diff(starts, append=len(keys)),
    )
