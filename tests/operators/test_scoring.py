from tabflow.operators.scoring import LogisticModel, score_by_segment
from tests.support.compare import assert_rows_equal


def test_score_is_null_for_missing_feature_or_excluded_row(spark):
    df = spark.createDataFrame(
        [(4, True), (None, True), (4, False)], "`x.y` int, ok boolean"
    )
    scored_df = LogisticModel(1.0, {"x.y": -0.25}).score(df, "p", only=df.ok)
    assert_rows_equal(
        scored_df.select("margin", "p", "predicted"),
        [(0.0, 0.5, 0), *[(None,) * 3] * 2],
    )


def test_model_supports_1000_features(spark):
    feature_names = [f"x{index}" for index in range(1_000)]
    df = spark.range(1, 2).selectExpr(*(f"id AS {name}" for name in feature_names))
    margin = LogisticModel(1.0, dict.fromkeys(feature_names, 0.5)).margin()
    assert_rows_equal(df.select(margin), [(501.0,)])


def test_each_segment_is_scored_by_its_own_model(spark):
    df = spark.createDataFrame([(1, 2), (2, 2)], "segment int, x int")
    models = [LogisticModel(1.0, {"x_1": 1e-3}), LogisticModel(-1.0, {"x_2": -10.0})]
    scored_df = score_by_segment(df, "p", ["x"], models, "segment")
    assert_rows_equal(scored_df.select("segment", "margin"), [(1, 1.002), (2, -21.0)])


def test_margin_looks_up_weight_by_category_index(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (50_000,)], "place bigint")
    model = LogisticModel(1.0, {}, {"place": [index / 4 for index in range(1, 50_001)]})
    margins_df = df.withColumn("margin", model.margin())
    assert_rows_equal(
        margins_df, [(None, 1.0), (0, 1.0), (1, 1.25), (50_000, 12_501.0)]
    )


def test_prediction_uses_margin_when_probability_rounds_to_half(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "x int")
    predictions_df = LogisticModel(0.0, {"x": 1e-17}).decide(df, "p")
    assert_rows_equal(
        predictions_df.select("x", "p", "predicted"),
        [(1, 0.5, 1), (0, 0.5, 0), (None,) * 3],
    )
