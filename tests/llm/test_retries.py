"""Test that operators whose tasks perform direct file I/O return the same results when every task is retried."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from rowtide.llm import tasks
from rowtide.llm.exact_dedup import find_exact_duplicates
from rowtide.llm.token_files import read_token_files, write_id_files
from rowtide.llm.warc import read_warc, write_warc
from tests.llm.corpora import collect_multiset


@pytest.fixture
def losing_first_attempts(monkeypatch, tmp_path):
    """Return a context manager that fails each Python task once, after processing but before emitting output."""
    original_batch_maker = tasks._batch_maker
    failure_marker = tmp_path / "lost"

    def failing_batch_maker(spark, schema):
        to_batch = original_batch_maker(spark, schema)

        def to_batch_or_fail(columns):
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("a failure that is made up for the test")
            return to_batch(columns)

        return to_batch_or_fail

    @contextmanager
    def inject_failures():
        with monkeypatch.context() as patch:
            patch.setattr(tasks, "_batch_maker", failing_batch_maker)
            yield
        assert failure_marker.exists()

    return inject_failures


def test_token_files_contain_each_document_once_after_retry(
    spark, tmp_path, losing_first_attempts
):
    encoded_df = spark.range(50).selectExpr("id AS doc_id", "array(int(id), 0) AS ids")
    path = str(tmp_path / "tokens")
    with losing_first_attempts():
        write_id_files(encoded_df, path, vocabulary_size=50)
        actual = collect_multiset(
            read_token_files(spark, path), "doc_id", "start", "ids"
        )
    assert actual == {(doc_id, 2 * doc_id, (doc_id, 0)): 1 for doc_id in range(50)}


def test_warc_files_contain_each_record_once_after_retry(
    spark, tmp_path, losing_first_attempts
):
    records_df = spark.range(0, 50, 1, 3).selectExpr(
        "string(NULL) AS head", "binary(string(id)) AS block"
    )
    with losing_first_attempts():
        write_warc(records_df, str(tmp_path / "crawl"))
    result_df = read_warc(spark, str(tmp_path / "crawl")).filter(
        "head NOT LIKE '%warcinfo%'"
    )
    assert collect_multiset(result_df, "block") == {(b"%d" % i,): 1 for i in range(50)}


def test_fingerprint_exchange_finds_same_duplicates_after_retry(
    odd, losing_first_attempts
):
    with losing_first_attempts():
        actual = collect_multiset(find_exact_duplicates(odd))
    assert actual == collect_multiset(find_exact_duplicates(odd))
