"""Queries that run the operators on a data directory's full ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.decontamination import find_contamination
from tallymill.llm.divergence import evaluate_documents, fit_language_profiles
from tallymill.llm.documents import in_fold, repartition_if_small, select_texts
from tallymill.llm.language import fit_language_model
from tallymill.llm.packing import pack_documents
from tallymill.llm.rule_ensemble import fit_rule_ensemble
from tallymill.llm.sharding import shard_documents
from tallymill.llm.simhash import near_duplicate_groups
from tallymill.llm.statistics import split_words
from tallymill.llm.substrings import remove_repeated_spans
from tallymill.llm.tokens import read_tokenizer
from tallymill.llm.toxicity import SeverityModel, fit_severity_model
from tallymill.sources.tables import read_table

SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
GOOD_QUALITY_SCORE = 0.7
TOXIC_GRADES = 3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model (grades 0 to 3) on ``documents`` using the binary toxicity flags in ``labels``."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    return fit_severity_model(read_documents(spark, data_dir), labels, TOXIC_GRADES)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` with byte-level BPE and pack them into 1,024-token sequences."""
    return pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 size-balanced shards, with a checksum of its text after the shuffle."""
    return shard_documents(
        select_texts(read_table(spark, data_dir, "documents")), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document is long and diverse enough and matches one of the corpus's language profiles."""
    docs = read_documents(spark, data_dir)
    return evaluate_documents(docs, fit_language_profiles(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find the benchmark items with at least 80% of their five-word shingles in that document."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans duplicated from earlier documents; return word counts and a digest of the retained words."""
    digest_expr = f"sha2(concat_ws(' ', {split_words('text')}), 256) AS kept_sha256"
    return remove_repeated_spans(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", digest_expr
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(5, 0)
    predictions = fit_language_model(docs.filter(f"NOT {is_held_out}")).predict(docs)
    return predictions.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its tokens."""
    return training_pieces(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble, holding out the labels of one of four folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(4, 2)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {is_held_out}")
        .selectExpr("doc_id", "quality AS label")
    )
    scored = fit_rule_ensemble(docs, labels).score(docs)
    prediction_expr = f"int(score >= {GOOD_QUALITY_SCORE}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "score", prediction_expr
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity from 0 to 3."""
    return severity_model(spark, data_dir).rate(read_documents(spark, data_dir))
