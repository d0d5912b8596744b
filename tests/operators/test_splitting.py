from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabflow.errors import InputError
from tabflow.operators import splitting
from tests.support.compare import collect_sorted_rows


def make_labelled_df(spark, negatives, positives):
    return spark.range(negatives + positives).selectExpr(
        "id", f"int(id < {positives}) AS label"
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ((90, 11), (19, 2)),
        ((1, 1), (1, 0)),
        ((1, 2), (0, 1)),
        ((5, 5), (1, 1)),
        ((7,), (2,)),
        ((), ()),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, quotas):
    actual = splitting.allocate_class_quotas(
        dict(enumerate(sizes)), splitting.TEST_FRACTION
    )
    assert actual == dict(enumerate(quotas))


@pytest.mark.parametrize("bits_per_pass", [12, 3])
def test_lowest_hashes_per_class_form_test_set(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(splitting, "BITS_PER_PASS", bits_per_pass)
    df = make_labelled_df(spark, 9000, 1001)
    hash_window = Window.partitionBy("label").orderBy(F.expr("xxhash64(42L, id)"))
    is_test = F.row_number().over(hash_window) <= F.expr("if(label = 0, 1801, 200)")
    expected_df = df.withColumn("side", F.when(is_test, "test").otherwise("train"))
    assert collect_sorted_rows(
        splitting.stratified_split(df, "id", "label")
    ) == collect_sorted_rows(expected_df)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_df(spark, 300, 40)
    baseline_split = collect_sorted_rows(splitting.stratified_split(df, "id", "label"))
    assert (
        collect_sorted_rows(
            splitting.stratified_split(df.repartition(7), "id", "label")
        )
        == baseline_split
    )
    assert (
        collect_sorted_rows(splitting.stratified_split(df, "id", "label", seed=1))
        != baseline_split
    )


def test_empty_input_returns_empty_split(spark):
    assert (
        splitting.stratified_split(make_labelled_df(spark, 0, 0), "id", "label").count()
        == 0
    )


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(InputError, match="unique ids"):
        splitting.stratified_split(
            make_labelled_df(spark, 10, 0).withColumn("id", F.lit(1)), "id", "label"
        )


def test_folds_differ_by_at_most_one_row_per_class(spark):
    folds = splitting.stratified_folds(
        make_labelled_df(spark, 1003, 3), "id", "label", 5
    ).collect()
    sizes = Counter((row.label, row.fold) for row in folds)
    assert sorted(sizes[0, fold] for fold in range(1, 6)) == [200, 200, 201, 201, 201]
    assert sorted(sizes[1, fold] for fold in range(1, 6)) == [0, 0, 1, 1, 1]


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before = dict(splitting.stable_split(spark.range(1000), "id").collect())
    after = dict(splitting.stable_split(spark.range(10_000), "id").collect())
    assert before.items() <= after.items()
    assert Counter(after.values())["test"] == pytest.approx(2000, abs=200)
