"""Tests for Parquet and ORC datasets whose files have different schemas."""

import pytest

from carecorpus.sources.corpus_files import CorpusFiles, read_corpus, read_file_batch
from carecorpus.storage import list_data_files
from tests.support import assert_rows_equal

VALID_ROWS = [(1, "q1", None), (2, "q2", "a2"), (3, None, "")]


@pytest.fixture(params=["parquet", "orc"])
def files(request, table, tmp_path):
    """Create a dataset of two valid files, one with an all-null answer column."""
    files = CorpusFiles("medquad", str(tmp_path / "delivery"), request.param)
    append_rows(
        files, table(VALID_ROWS[:1], "row_id bigint, question string, answer string")
    )
    reordered = [row[::-1] for row in VALID_ROWS[1:]]
    append_rows(
        files, table(reordered, "` Answer ` string, question string, row_id bigint")
    )
    return files


def append_rows(files, df):
    df.coalesce(1).write.save(files.path, files.format, "append")


def test_all_null_column_is_not_treated_as_missing(spark, files):
    assert_rows_equal(read_corpus(spark, files).drop("source"), VALID_ROWS)


def test_file_with_missing_column_fails_batch_job_and_is_reported_in_streaming(
    spark, table, files
):
    append_rows(
        files, table([(4, "q4", "a4")], "row_id bigint, question string, reply string")
    )
    with pytest.raises(Exception, match="a file without the field answer"):
        read_corpus(spark, files).filter("answer IS NOT NULL").select(
            "row_id"
        ).collect()

    batch_df = list_data_files(spark, [files.path]).selectExpr("0 AS dataset", "path")
    error_row = None, None, None, "a file without the field answer"
    actual_df = read_file_batch(batch_df, [files]).drop("source", "file")
    assert_rows_equal(actual_df, [*((*row, None) for row in VALID_ROWS), error_row])
