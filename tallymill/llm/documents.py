"""Document DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8

from tallymill.functions.hashing import uniform_hash
from tallymill.operators.frames import aggregate, materialize
from tallymill.operators.joins import attach

_MIN_SPLIT_BYTES = 4 * 2**20


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table whose files are too small to give every core a split. Larger tables are not shuffled."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    file_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        docs.repartition(parallelism, "doc_id")
        if file_bytes < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's internal columns."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def filter_identified_docs(docs: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``doc_id``, which cross-document comparisons require."""
    return docs.filter("doc_id IS NOT NULL")


def sanitize_utf8(text: str | Column) -> Column:
    """Replace invalid UTF-8 bytes in ``text`` with U+FFFD, for code that operates on characters."""
    return make_valid_utf8(text)


def wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the SQL expressions ``columns``."""
    return docs.selectExpr("struct(*) AS row", *columns)


def unwrap_rows(wrapped_docs: DataFrame, **columns: str) -> DataFrame:
    """Flatten the ``row`` struct. SQL expressions in ``columns`` replace columns of the same name or are appended."""
    fields = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped_docs.schema["row"].dataType.names
    }
    fields |= {name: F.expr(expr).alias(name) for name, expr in columns.items()}
    return wrapped_docs.select(*fields.values())


def in_fold(fold_count: int, fold: int) -> str:
    """Build a SQL predicate for rows whose ``doc_id`` hashes to ``fold``, out of ``fold_count`` equal-sized folds."""
    return f"(crc32(string(doc_id)) % {fold_count} = {fold})"


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, limit: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``limit`` rows of ``labels`` (``doc_id``, ``label``) and return ``doc_id``, ``text`` and ``label``.

    Sampling is by a hash of the id, so it is deterministic; rows with a null id or label are excluded. If
    ``balanced``, labels are sampled about equally, subject to the rows available for each. The sampled ids
    are broadcast to avoid shuffling the documents, and ``limit`` bounds the broadcast size.
    """
    sample = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "label", f"{uniform_hash('bigint(doc_id)')} AS draw"
    ).dropna()
    if balanced:
        # Scaling the draw by the label's row count approximates its rank within the label, without a window.
        sample = attach(
            sample,
            aggregate(sample, ["label"], "count(*) AS size"),
            ["label"],
            "doc_id",
        )
        sample = sample.withColumn("draw", F.expr("draw * size"))
    sample = sample.orderBy("draw", "label").limit(limit).select("doc_id", "label")
    return materialize(select_texts(docs).join(broadcast(sample), "doc_id"))
