import csv
import io

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabflow.functions.csv_text import split_fields, unescape
from tests.support.compare import evaluate_column_function


def fields_of(line):
    return F.transform(split_fields(line), unescape)


RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a", é', max_size=5), min_size=1, max_size=5), min_size=30
)


@given(RECORDS_STRATEGY, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_round_trips_stdlib_csv_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        evaluate_column_function(spark, fields_of, buffer.getvalue().splitlines())
        == records
    )


def test_malformed_quoting_returns_null(spark):
    # Synthetic malformed lines.
    lines = ['a"b,c', '"a"b,c', 'a,"b', 'a, "b"', '"a""']
    assert evaluate_column_function(spark, fields_of, lines) == [None] * len(lines)


def test_splits_very_long_lines_without_truncation(spark):
    many_fields, long_field = evaluate_column_function(
        spark, fields_of, ['"a",' * 50_000, '"' + 'x""' * 50_000 + '"']
    )
    assert many_fields == ["a"] * 50_000 + [""]
    assert long_field == ['x"' * 50_000]
