"""Test that results are unchanged when Spark recomputes shuffle files after executor loss."""

import pytest

from tallymill.llm.queries import training_pieces
from tallymill.llm.sharding import shard_documents
from tallymill.llm.simhash import near_duplicate_groups
from tallymill.llm.substrings import remove_repeated_spans
from tests.llm.corpus import documents, generate_text

OPERATORS = {
    "sharding": lambda docs: shard_documents(docs, 5),
    "simhash": near_duplicate_groups,
    "substrings": lambda docs: remove_repeated_spans(docs, group_leaves=20),
    "packing": training_pieces,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_shuffle_recomputation_is_deterministic_with_duplicate_texts(spark, name):
    docs = documents(
        spark, [generate_text(n if n % 3 else "copy", 600) for n in range(300)]
    ).repartition(5)
    result = OPERATORS[name](docs)
    baseline_rows = sorted(result.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(result.collect()) == baseline_rows
        and len({row.doc_id for row in baseline_rows}) == 300
    )
