"""Test learned categorical levels and the named one-hot columns derived from them."""

import pytest
from pyspark.sql import functions as F

from tabflow.operators import levels
from tabflow.operators.one_hot import OneHotEncoder
from tabflow.recipes import encoding
from tabflow.sources.releases import get_current_release, publish
from tests.support import made_up
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("fetched", [100, 0])
def test_levels_match_on_driver_and_distributed_paths(spark, monkeypatch, fetched):
    monkeypatch.setattr(levels, "FETCHED_LEVELS", fetched)
    values = ["b", "b", "\U0001d538", "Ａ", "B", "B", None]
    df = spark.createDataFrame([(value,) for value in values], "v string")
    learned_levels = levels.learn_levels(
        df, {"v": F.col("v"), "none": F.lit(None).cast("string")}
    )
    v_levels = learned_levels["v"]
    empty_levels = learned_levels["none"]
    assert_rows_equal(
        v_levels.places.table, [("B", 0), ("b", 1), ("Ａ", 2), ("\U0001d538", 3)]
    )
    assert (
        v_levels.size,
        v_levels.mode,
        v_levels.mode_count,
        empty_levels.size,
        empty_levels.mode,
    ) == (4, "B", 2, 0, None)
    indices_df = spark.createDataFrame([(None,), (0,), (3,)], "place bigint")
    encoded_df = indices_df.select(
        "place", v_levels.flags(F.col("place")), empty_levels.flags(F.lit(None))
    )
    assert_rows_equal(
        encoded_df, [(None, [0, 0, 0], []), (0, [0, 0, 0], []), (3, [0, 0, 1], [])]
    )


def test_saved_encoder_encodes_new_rows_case_sensitively(spark, output):
    train_df = spark.createDataFrame(
        [("a",), ("A",), ("",), ("x.y",), (None,)], "v string"
    )
    with publish(spark, output) as release:
        OneHotEncoder.learn(train_df, {"v": "V"}).save(release)
    new_df = spark.createDataFrame([("a",), ("unseen",), (None,)], "v string")
    encoded_df = OneHotEncoder.load(get_current_release(spark, output)).encode(new_df)
    assert encoded_df.columns == ["v", "V_A", "V_a~2", "V_x.y"]
    assert_rows_equal(
        encoded_df, [("a", 0, 1, 0), ("unseen", 0, 0, 0), (None, 0, 0, 0)]
    )


def test_one_hot_drops_first_category(spark, tmp_path):
    passengers = [dict(embarked=port) for port in ("S", "C", None, "Q")]
    encoded_df = encoding.one_hot_drop_first(
        spark, made_up.create_data_dir(tmp_path, passengers=passengers)
    )
    assert encoded_df.columns == ["passenger_id", "Embarked_Q", "Embarked_S"]
    assert_rows_equal(encoded_df, [(1, 0, 1), (2, 0, 0), (3, 0, 0), (4, 1, 0)])


def test_one_hot_drops_named_baseline_category(spark, tmp_path):
    groups = {"Actor": "Acting", "Clerk": "Analyst_Consulting", "Baker": "Service"}
    folder = made_up.create_data_dir(
        tmp_path,
        loan_history=[dict(profession=name) for name in (*groups, "Unlisted")],
        profession_groups=[
            dict(profession=p, profession_group=g) for p, g in groups.items()
        ],
    )
    encoded_df = encoding.one_hot_named_baseline(spark, folder)
    assert encoded_df.columns == ["loan_id", "Profession_Acting", "Profession_Service"]
    assert_rows_equal(encoded_df, [(1, 1, 0), (2, 0, 0), (3, 0, 1), (4, 0, 0)])
