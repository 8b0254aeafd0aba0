"""The text of uploaded files is split where it is read; no join carries it."""

import os

import pytest

from revlens.sources import uploads


@pytest.fixture(scope="module")
def files(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "upload_files.parquet"))


def joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_lines_take_their_header_without_a_join(files):
    assert joins(uploads.upload_lines(files)) == 0


def test_loaded_rows_are_joined_with_rejects_only(files):
    assert joins(uploads.ingest_upload_files(files)) == 2


def test_audit_joins_rejects_and_counts_only(files):
    assert joins(uploads.upload_audit(files)) == 3
