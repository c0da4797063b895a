import random

import numpy as np
import pytest

from tallymill.llm.language import LanguageTrainingConfig, fit_language_model
from tallymill.llm.queries import predicted_languages
from tallymill.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    make_edge_case_documents,
    words_in,
)
from tests.support import rows_of, table

FAST_TRAINING = LanguageTrainingConfig(updates=300)


def test_predicts_language_of_held_out_documents(spark, data):
    labels = read_table(spark, data, "documents").select("doc_id", "lang")
    rows = (
        predicted_languages(spark, data)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 150 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.98 * len(rows)


def test_model_is_sparse_and_calibrated_on_short_texts(spark, data):
    docs = read_table(spark, data, "documents")
    model = fit_language_model(
        docs.filter("doc_id < 600"), LanguageTrainingConfig(updates=4000)
    )
    rng = random.Random(1)
    held_out = [
        (row.lang, words_in(row.text)) for row in docs.filter("doc_id >= 600").collect()
    ] * 3
    rows = [
        (n, " ".join(rng.choices(words, k=rng.randint(1, 6))), lang)
        for n, (lang, words) in enumerate(held_out)
    ]
    predictions = collect_by_doc_id(model.predict(table(spark, SCHEMA, rows)))
    accuracy = np.mean([predictions[n].lang_pred == lang for n, _, lang in rows])
    assert (
        accuracy > 0.85
        and abs(
            np.mean([prediction.score for prediction in predictions.values()])
            - accuracy
        )
        < 0.04
    )
    assert len(model.features) < 0.7 * np.count_nonzero(model.idf < model.idf.max())


def test_prediction_uses_end_of_long_text_and_ignores_input_label(spark):
    # Two synthetic languages.
    rows = [
        (n, *(("κάπα λάμδα μι", "el") if n % 2 else ("zip zap zop", "zz")))
        for n in range(20)
    ]
    model = fit_language_model(table(spark, SCHEMA, rows), FAST_TRAINING)
    assert (
        model.predict(table(spark, SCHEMA, [(1, "1" * 50_000 + " ΚΆΠΑ λάμδα", "zz")]))
        .first()
        .lang_pred
        == "el"
    )
    with pytest.raises(ValueError):
        fit_language_model(
            table(spark, SCHEMA, rows), LanguageTrainingConfig(max_languages=1)
        )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    predictions = rows_of(fit_language_model(docs, FAST_TRAINING).predict(docs))
    assert predictions == [
        (None, "en", 1),
        *((n, "und", 0) if n < 4 else (n, "en", 1) for n in sorted([*range(1, 11), 4])),
    ]
    empty_model = fit_language_model(docs.limit(0))
    assert rows_of(empty_model.predict(docs).drop("doc_id")) == [("und", 0)] * (
        len(EDGE_CASE_TEXTS) + 2
    )
    assert empty_model.predict(docs.limit(0)).isEmpty()
