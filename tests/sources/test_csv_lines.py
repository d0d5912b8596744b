"""Tests for reading CSV across input splits. All data, including corrupt records, is synthetic."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from tabflow.errors import InputError
from tabflow.sources.csv_lines import CsvFiles
from tabflow.sources.csv_tables import read_csv
from tabflow.sources.releases import publish
from tabflow.sources.tables import Table
from tabflow.sources.uploads import load_validated_table
from tests.support.compare import assert_rows_equal

PEOPLE = Table("people", "id bigint, name string", {"id": "Id", "name": "Full Name"})


@pytest.fixture(autouse=True)
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_quoted_newlines_are_preserved_across_split_boundaries(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (n, *("".join(rng.choices('a,"\n\r', k=4)) for _ in range(2)))
        for n in range(200)
    ]
    rows.append((200, "long\n" * 200, "a"))
    with open(tmp_path / "texts.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("n", "a", "b"), *rows])
    assert_rows_equal(read_csv(spark, str(tmp_path / "texts.csv"), {"n": "int"}), rows)


def test_unquoted_lines_are_numbered_in_parallel_without_shuffle(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text(
        "\n" * 400 + "\n".join(map(str, range(401, 1_001)))
    )
    lines_df = CsvFiles.scan(spark, str(tmp_path)).lines.filter("line IS NOT NULL")
    assert (
        "hashpartitioning"
        not in lines_df._jdf.queryExecution().executedPlan().toString()
    )
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 3
    assert_rows_equal(
        lines_df.select("line_number", "line"), [(n, str(n)) for n in range(402, 1_001)]
    )


def test_malformed_records_are_rejected_without_losing_valid_records(
    either_mode, tmp_path, output
):
    lines = [
        "Id,Full Name",
        '1,"open',
        "2,plain",
        '3,st"ray',
        '4,"two',
        'lines"',
        "5.5,x",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text('Full Name,Id\nNA,6.0\n"never closed,7')
    with publish(either_mode, output) as release:
        people_df = load_validated_table(release, PEOPLE, str(tmp_path))
    assert_rows_equal(people_df, [(2, "plain"), (4, "two\nlines"), (6, None)])
    quote_error = "stray or unclosed quote"
    assert_rows_equal(
        release.read("rejected").select("file_name", "line_number", "reason"),
        [
            ("a.csv", 2, quote_error),
            ("a.csv", 4, quote_error),
            ("a.csv", 7, "Id is not a valid bigint"),
            ("b.csv", 3, quote_error),
        ],
    )


def test_file_with_missing_column_fails_job(spark, tmp_path, output):
    (tmp_path / "a.csv").write_text("Id,Full Name\n1,a\n")
    (tmp_path / "b.csv").write_text("Id\n2\n")
    with pytest.raises(InputError, match="lacks Full Name"), publish(
        spark, output
    ) as release:
        load_validated_table(release, PEOPLE, str(tmp_path))


@pytest.mark.parametrize(
    ("record", "fault"),
    [("3.5,a", "Id is not a valid bigint: 3.5"), ("1,a,b", "line 3 of t.csv")],
)
def test_strict_read_accepts_header_aliases_and_raises_on_malformed_records(
    either_mode, tmp_path, record, fault
):
    path = tmp_path / "t.csv"
    path.write_text("Id,name\n1.0,a\n")
    assert_rows_equal(PEOPLE.load(either_mode, str(path)), [(1, "a")])
    path.write_text(f"Id,name\n1.0,a\n{record}")
    with pytest.raises(Exception, match=fault):
        PEOPLE.load(either_mode, str(path)).collect()
