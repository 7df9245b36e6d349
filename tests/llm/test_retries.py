"""Tests that results are unchanged when a task fails midway and is retried."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext

from milkshed.llm.mixing import mix_sources
from milkshed.llm.queries import store_and_audit_tokens
from milkshed.llm.sharding import shard_documents
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, settings

OPERATORS = {
    "mixing": mix_sources,
    "sharding": lambda docs: shard_documents(docs, 2, tolerance=0.2),
    "token store": lambda docs: store_and_audit_tokens(docs, by_doc_id=False),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_when_every_read_task_is_retried(spark, name):
    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = make_documents_df(
        spark, [generate_text(seed, 20) for seed in range(80)]
    ).coalesce(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        assert_same_rows(
            OPERATORS[name](docs.mapInArrow(fail_first_attempt, docs.schema)),
            OPERATORS[name](docs),
        )
