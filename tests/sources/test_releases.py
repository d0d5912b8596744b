from pathlib import Path

import pytest

from tabflow.errors import NotPublishedError
from tabflow.sources.releases import get_current_release, publish_table
from tests.support.faults import stopped_before_publishing


def test_interrupted_publish_keeps_previous_release_current(spark, output):
    publish_table(spark.range(1), output, "rows")
    with stopped_before_publishing():
        publish_table(spark.range(2), output, "rows")
    assert get_current_release(spark, output).read("rows").count() == 1
    publish_table(spark.range(3), output, "rows")
    assert get_current_release(spark, output).read("rows").count() == 3


def test_publish_preserves_unrelated_files_and_previous_release(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    first_df = publish_table(spark.range(1), str(tmp_path), "rows")
    publish_table(spark.range(2), str(tmp_path), "rows")
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert first_df.count() == 1


def test_missing_or_corrupt_release_artifacts_raise(spark, output):
    with pytest.raises(NotPublishedError, match="nothing complete"):
        get_current_release(spark, output)
    publish_table(spark.range(10), output, "rows")
    release = get_current_release(spark, output)
    # Simulate corruption by truncating a Parquet file.
    next(Path(release.path("rows")).glob("*.parquet")).write_bytes(b"")
    for name in ("rows", "other"):
        with pytest.raises(NotPublishedError, match=f"{name} is missing or damaged"):
            release.read(name)
    with pytest.raises(NotPublishedError, match="lacks weights"):
        release.fact("weights")
    Path(release.path("manifest.json")).write_text("{")
    with pytest.raises(NotPublishedError, match="no readable manifest"):
        get_current_release(spark, output)


@pytest.mark.parametrize("size", [0, 3])
def test_partitioned_table_preserves_column_order_and_types(spark, output, size):
    df = spark.range(size).selectExpr("string(id) AS part", "id")
    published_df = publish_table(df, output, "rows", partition_by="part")
    assert (published_df.dtypes, published_df.count()) == (df.dtypes, size)
