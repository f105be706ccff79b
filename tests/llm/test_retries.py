"""Test that operators that index, pack or write rows are idempotent under task retries."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.comparison import assert_same_rows
from tests.llm.corpora import random_words, text
from trailmart.llm import byte_bpe
from trailmart.llm.substring_dedup import SubstringDedup
from trailmart.llm.vocabularies import get_vocabulary_path
from trailmart.llm.warc import read_warc, write_warc
from trailmart.runtime import new_scratch_path


def with_task_retries(df):
    """Make each task fail after emitting its rows, then emit them in reverse order on retry."""

    def fail_first_attempt(batches):
        table = pa.Table.from_batches(batches)
        if TaskContext.get().attemptNumber() == 0:
            yield from table.to_batches()
            raise OSError("a lost executor, made up for the test")
        yield from table[::-1].to_batches()

    return df.mapInArrow(fail_first_attempt, df.schema)


def archived(docs):
    archive_dir = new_scratch_path(docs.sparkSession, "archives")
    write_warc(
        docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html"), archive_dir
    )
    return read_warc(docs.sparkSession, archive_dir).select(
        "page_id", "payload", "refers_to"
    )


def encoded(docs):
    return byte_bpe.encode(docs, get_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("operator", [archived, encoded, SubstringDedup().remove])
def test_task_retries_do_not_change_results(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rows = [
        (n, text(random_words(n % 150, 20), random_words(n % 7, 300)))
        for n in range(200)
    ]
    docs = session.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    assert_same_rows(operator(with_task_retries(docs)), operator(docs))
