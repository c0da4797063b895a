"""Pipeline that turns a table of documents into packed training sequences.

The stages filter toxic documents, remove near-duplicates, remove passages that also occur in an earlier
retained document, drop documents that contain a benchmark item, then tokenize and pack the rest. Each stage's
output is checkpointed to Parquet, so losing an executor only recomputes part of one stage.

Every stage processes texts without truncation and returns empty output for empty input. Other columns are
passed through until packing, regardless of their names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.documents import repartition_if_small
from tallymill.llm.queries import severity_model, training_pieces
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.substrings import drop_repeated_passages
from tallymill.session import new_scratch_path
from tallymill.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of a severity above 0 is at least 0.5.

    The model is trained on the labelled ``documents`` table in ``sf_dir``, so ``docs`` needs no labels.
    Null and empty texts are kept. Duplicate rows and rows with a null id are scored like any others.
    """
    return severity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates.

    Null and empty texts form one cluster. Identical rows are deduplicated, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 words or more from all but the first document that contains them.

    Documents with every word removed are dropped, as are rows with a null id. Null and empty texts are kept,
    and duplicate rows are not matched against each other.
    """
    return drop_repeated_passages(docs, window_words=50)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any ``benchmark`` item.

    Null and empty texts are kept. Duplicate rows and rows with a null id are checked like any others.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    A null or empty text becomes an end-of-document token. Duplicate rows and rows with a null id are all packed.
    """
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, keeping their results in a new folder under ``spark.checkpoint.dir``."""
    checkpoint_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, repartition_if_small(docs), sf_dir).write.parquet(
            f"{checkpoint_dir}/{name}"
        )
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
