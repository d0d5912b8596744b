from hypothesis import example, given
from hypothesis import strategies as st

from tabflow.session import make_scratch_path
from tabflow.sources.csv_exports import export_csv
from tabflow.sources.csv_tables import read_csv
from tabflow.sources.uploads import FEED_NULL_WORDS
from tests.support.compare import assert_rows_equal


@given(st.lists(st.none() | st.text('a ,"\n\r\t\\#é﻿', max_size=6), min_size=20))
@example([None, "", " ", '""', "null", "NA", "a\r\nb", "\r", "#", "\\N", "\x00"])
def test_csv_export_round_trip_is_lossless(spark, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(rows, "first string, place bigint, last string")
    assert_rows_equal(export_csv(df, make_scratch_path(spark, "export")), rows)


def test_types_are_inferred_after_parsing_null_markers(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text('Id,Full.Name,Count\n1,"Roe, Mr. ""C, D"" E",-\n2,NA,-5\n3,x,\n')
    df = read_csv(spark, str(path), null_words=FEED_NULL_WORDS)
    assert df.dtypes == [("Id", "bigint"), ("Full.Name", "string"), ("Count", "double")]
    assert_rows_equal(
        df, [(1, 'Roe, Mr. "C, D" E', None), (2, None, -5.0), (3, "x", None)]
    )
