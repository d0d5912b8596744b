import pytest

from tabflow.errors import InputError
from tabflow.operators.literals import create_literal_df
from tabflow.sources.tables import Table
from tests.support.compare import collect_sorted_rows

PEOPLE = Table("people", "id bigint, age double, name string")


def test_conform_reorders_columns_and_widens_types(spark):
    df = spark.createDataFrame(
        [("a", 0, 3, 1)], "name string, extra int, age int, id int"
    )
    assert PEOPLE.conform(df).dtypes == list(PEOPLE.types.items())


def test_conform_reports_all_schema_errors(spark):
    with pytest.raises(
        InputError, match="id is string, not bigint; column age is missing$"
    ):
        PEOPLE.conform(spark.createDataFrame([], "id string"), optional=["name"])


def test_read_raises_on_missing_or_corrupt_table(spark, tmp_path):
    with pytest.raises(InputError, match="cannot load people"):
        PEOPLE.read(spark, str(tmp_path))
    # Simulate a corrupt Parquet file.
    (tmp_path / "people.parquet").write_text("not Parquet")
    with pytest.raises(InputError, match="cannot load people"):
        PEOPLE.read(spark, str(tmp_path))


def test_load_supports_csv(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text("name,id,age\n007,1,NA\n")
    assert collect_sorted_rows(PEOPLE.load(spark, str(path))) == [(1, None, "007")]


def test_literal_df_preserves_precision_and_special_characters(spark):
    rows = [(2**63 - 1, 1.2345678901234567e-9, 'é "\n\U0001d538'), (None, None, "")]
    assert collect_sorted_rows(create_literal_df(spark, rows, PEOPLE.schema)) == rows


def test_stream_raises_on_missing_column(spark, tmp_path):
    spark.range(1).write.parquet(PEOPLE.path(str(tmp_path)))
    with pytest.raises(InputError, match="column age is missing"):
        PEOPLE.stream(spark, str(tmp_path))
