import pytest
from pyspark.sql import functions as F

from tabflow.operators.target_encoding import TargetEncoder
from tests.support.compare import assert_rows_equal

FIELDS = {"place": "name"}


def make_labelled_df(spark, **labels):
    rows = [
        (name, label)
        for name, category_labels in labels.items()
        for label in category_labels
    ]
    return spark.createDataFrame(rows, "name string, label int")


def encode_names(spark, encoder, training, *names):
    return encoder.encode(
        spark.createDataFrame([(n,) for n in names], "name string"), training
    )


@pytest.mark.parametrize(("training", "fallback"), [(True, 0.4), (False, 0.625)])
def test_training_and_scoring_have_different_fallbacks(spark, training, fallback):
    encoder = TargetEncoder.learn(
        make_labelled_df(spark, a=[1, 0, 0, 0], b=[1]), FIELDS, "label"
    )
    assert_rows_equal(
        encode_names(spark, encoder, training, "a", "new", None),
        [("a", 0.25, True), ("new", fallback, False), (None, fallback, False)],
    )


@pytest.mark.parametrize(("training", "fallback"), [(True, None), (False, 0.125)])
def test_fallbacks_with_empty_training_data(spark, training, fallback):
    encoder = TargetEncoder.learn(make_labelled_df(spark), FIELDS, "label")
    assert_rows_equal(
        encode_names(spark, encoder, training, "a"), [("a", fallback, False)]
    )


def test_holdout_only_category_is_known_but_uses_fallback_rate(spark):
    df = make_labelled_df(spark, a=[1, 0, 0, 0], b=[1])
    encoder = TargetEncoder.learn(df, FIELDS, "label", training=F.col("name") == "a")
    assert_rows_equal(encode_names(spark, encoder, False, "b"), [("b", 0.25, True)])


def test_category_mean_on_bin_edge_has_no_rounding_error(spark):
    df = make_labelled_df(spark, **dict.fromkeys("abc", [1] + [0] * 9))
    assert (
        TargetEncoder.learn(df, FIELDS, "label").summaries["place"].category_mean == 0.1
    )
