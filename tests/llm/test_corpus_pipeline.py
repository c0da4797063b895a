import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallymill.llm.queries import TOKENIZER_FILE
from tallymill.llm.tokens import read_tokenizer
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import table

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)
STORY = generate_text("story", 3000)

# Synthetic documents: 100-159 are clean, 160-179 contain a synthetic toxic word, and the rest cover one case each.
TEXTS = {
    **{n: generate_text(n, 80) + " snarkle" * 2 * (n >= 160) for n in range(100, 180)},
    200: STORY,
    201: STORY,
    202: STORY.upper() + " postscript",
    203: f"{PASSAGE} {generate_text('first', 200)}",
    204: f"{PASSAGE} {generate_text('second', 200)}",
    205: f"{generate_text('leak', 500)} {ITEM}",
}


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(docs):
        labels = table(
            spark,
            "doc_id bigint, toxic int",
            [(n, int(n >= 160)) for n in range(100, 175)],
        )
        benchmark = table(spark, "item_id bigint, text string", [(1, ITEM)])
        for name, df in {
            "documents": docs,
            "labels": labels,
            "benchmark": benchmark,
        }.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_drops_only_expected_documents(spark, tables, tmp_path):
    data_dir = tables(
        make_edge_case_documents(spark).unionByName(
            documents(spark, TEXTS.values(), TEXTS), allowMissingColumns=True
        )
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        dropped_ids[name] = input_ids - {
            row.doc_id for row in docs.select("doc_id").collect()
        }
    assert dropped_ids == {
        "toxicity": set(range(160, 180)),
        "near_duplicates": {None, 2, 3, 201, 202},
        "repeated_passages": set(),
        "decontamination": {205},
        "packing": set(),
    }

    decode = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE)).decode
    chunks = sorted(docs.filter("doc_id IN (1, 4, 203, 204)").collect())
    for doc_id, text in {
        1: "",
        4: "one",
        203: TEXTS[203],
        204: generate_text("second", 200),
    }.items():
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert (decode(token_ids[:-1].tolist()), token_ids[-1]) == (text, 2)


def test_removes_toxic_documents_from_unlabeled_batch(spark, tables):
    data_dir = tables(documents(spark, TEXTS.values(), TEXTS))
    batch = documents(
        spark,
        [generate_text("calm", 80), generate_text("angry", 80) + " snarkle snarkle"],
        [900, 901],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.remove_toxic(spark, batch, data_dir).collect()
    ] == [900]


def test_empty_input_produces_no_chunks(spark, tables):
    assert corpus_pipeline.run(spark, tables(documents(spark, []))).isEmpty()
