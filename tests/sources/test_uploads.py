"""Tests for CSV upload ingestion. All data, including corrupt records, is synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tabflow.operators.screening import kept, get_rejected_rows
from tabflow.plans.loans.jobs import ingest_files
from tabflow.plans.uploads.profiles import audit_files
from tabflow.sources.releases import Release, get_current_release
from tabflow.sources.tables import CSV_FILES
from tabflow.sources.uploads import load_uploads, read_typed, split_records
from tests.support import made_up
from tests.support.compare import assert_rows_equal

HEADERS = {"id": "Id", "name": "Name"}
TYPES = {"id": "int", "name": "string"}


def test_each_file_is_parsed_with_its_own_header(spark):
    uploads_df = made_up.make_uploads_df(
        spark,
        "loans",
        '﻿Id,Name\r\n1," a,b"\r\n\r\n2',
        "Name,Id,Id\n-,3.0,9",
        "Note,Id\nx,NA",
    )
    valid_df = kept(read_typed(uploads_df, HEADERS, TYPES)).select("file_id", *HEADERS)
    assert_rows_equal(
        valid_df, [(1, 1, " a,b"), (1, 2, None), (2, 3, "-"), (3, None, None)]
    )


def test_malformed_records_are_rejected_with_line_number_and_reason(spark):
    uploads_df = made_up.make_uploads_df(
        spark, "loans", '\nId,Name\n1,a,b\n\n2,"a\n3k,a', '"Id\n1'
    )
    rejected_df = get_rejected_rows(read_typed(uploads_df, HEADERS, TYPES)).drop(
        "dataset", "file_name"
    )
    assert_rows_equal(
        rejected_df,
        [
            (1, 3, "1,a,b", "more fields than the header"),
            (1, 5, '2,"a', "stray or unclosed quote"),
            (1, 6, "3k,a", "Id is not a valid int"),
            (2, 2, "1", "badly quoted header"),
        ],
    )


def test_audit_quarantines_all_malformed_records_unchanged(spark, output):
    uploads_df = made_up.make_uploads_df(
        spark, "cases", 'a,b\n-,NA\n1\n x"y \n x"y ', None
    )
    assert_rows_equal(
        audit_files(uploads_df, output),
        [(1, "cases", 2, 2, 1, 2, 3), (2, "cases", *[0] * 5)],
    )
    rejected_df = (
        get_current_release(spark, output)
        .read("rejected")
        .select("file_id", "line_number", "record")
    )
    assert_rows_equal(rejected_df, [(1, 4, ' x"y '), (1, 5, ' x"y ')])


def test_large_file_is_fully_parsed_across_partitions(spark):
    uploads_df = made_up.make_uploads_df(
        spark, "loans", "\n".join(map(str, range(1, 40_002)))
    )
    records_df = split_records(uploads_df).withColumn("task", F.spark_partition_id())
    matching_line_count = F.count_if(
        F.col("record") == F.col("line_number").cast("string")
    )
    counts_df = records_df.agg(
        F.count("record"), matching_line_count, F.count_distinct("task")
    )
    assert_rows_equal(counts_df, [(40_000, 40_000, 3)])


def test_load_uploads_reads_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "loans").mkdir()
    (tmp_path / "loans" / "new loans.csv").write_text("Id\n1\n")
    (tmp_path / "loans" / "notes.txt").write_text("not an upload")
    valid_df = kept(read_typed(load_uploads(spark, str(tmp_path)), HEADERS, TYPES))
    assert_rows_equal(
        valid_df.select("dataset", "file_name", "id"), [("loans", "new loans.csv", 1)]
    )


@pytest.mark.parametrize(("large_records", "passes"), [(0, 1), (150_000, 2)])
def test_small_uploads_use_single_scan_without_shuffle(
    spark, tmp_path, output, large_records, passes
):
    csv_texts = ["Id\n1\nx", "Id" + "\n2" * large_records]
    upload_rows = [dict(dataset="loans", csv_text=text) for text in csv_texts]
    uploads_df = CSV_FILES.read(
        spark, made_up.create_data_dir(tmp_path / "data", csv_files=upload_rows)
    )
    original_write = Release.write_split
    with patch.object(
        Release, "write_split", autospec=True, side_effect=original_write
    ) as write_spy:
        assert ingest_files(uploads_df, output).count() == 1 + large_records
    plan = (
        write_spy.call_args_list[0]
        .args[1]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (write_spy.call_count, plan.count("FileScan"), plan.count("Exchange")) == (
        passes,
        1,
        0,
    )
    rejected_df = get_current_release(spark, output).read("rejected")
    assert_rows_equal(
        rejected_df, [(1, "loans", "0.csv", 3, "x", "Id is not a valid bigint")]
    )
