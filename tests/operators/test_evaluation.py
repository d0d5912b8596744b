import numpy as np
import pandas as pd
import pytest

from tabflow.operators import evaluation
from tabflow.operators.scoring import LogisticModel
from tests.support.brute_force import to_pandas_by_key, pairwise_auc
from tests.support.compare import assert_rows_equal


def make_scored_df(spark, margins, labels):
    rows = list(zip(range(len(labels)), margins, labels))
    df = spark.createDataFrame(rows, "id int, x double, label int")
    return LogisticModel(0.0, {"x": 1.0}).score(df, "p")


def test_report_counts_auc_ties_as_half_and_skips_unscored_rows(spark):
    margins = [-1.0, -1.0, -1.0, 0.0, 2.0, 2.0, 3.0]
    labels = [0, 1, 0, 1, 0, 1, 1]
    report_df = evaluation.classification_report(
        make_scored_df(spark, [*margins, None], [*labels, 1]), "id", "label", "p"
    )
    log_loss = float(np.mean(np.logaddexp(0, np.where(labels, -1, 1) * margins)))
    assert_rows_equal(
        report_df,
        [(8, 5, 7, 2, 1, 2, 2, 4 / 7, log_loss, float(pairwise_auc(margins, labels)))],
    )


def test_averaged_metrics_are_null_for_empty_input(spark):
    report_df = evaluation.classification_report(
        make_scored_df(spark, [], []), "id", "label", "p"
    )
    assert_rows_equal(report_df, [(0, 0, 0, 0, 0, 0, 0, None, None, None)])


@pytest.mark.parametrize("step", [1e-9, 1.0])
def test_approx_auc_is_within_error_bound(spark, step):
    rng = np.random.default_rng(2)
    labels = (rng.random(4000) < 0.2).astype(int)
    margins = np.floor((rng.normal(size=4000) + labels) / step) * step
    scored_df = make_scored_df(spark, margins.tolist(), labels.tolist())
    auc = evaluation.approx_auc("label", "p")
    assert scored_df.agg(auc).first().auc == pytest.approx(
        pairwise_auc(margins, labels), abs=0.006
    )
    assert scored_df.where("label = 1").agg(auc).first().auc is None


def test_score_equal_to_threshold_is_predicted_negative(spark):
    boundary_scores = np.arange(101) / 100
    scored_pdf = pd.DataFrame(
        {
            "p": [*boundary_scores, *np.nextafter(boundary_scores, 1)],
            "label": [0, 1] * 101,
        }
    )
    sweep_df = evaluation.threshold_sweep(
        spark.createDataFrame(scored_pdf), "label", "p"
    )
    expected = []
    for cutoff in range(1, 100):
        flagged_labels = scored_pdf.label[scored_pdf.p > cutoff / 100]
        num_flagged = len(flagged_labels)
        true_positives = int(flagged_labels.sum())
        rates = (
            true_positives / num_flagged,
            true_positives / 101,
            (num_flagged - true_positives) / 101,
        )
        expected.append((cutoff, num_flagged, true_positives, *rates))
    assert_rows_equal(sweep_df, expected)


def test_sweep_without_scored_rows_returns_all_thresholds(spark):
    sweep_df = evaluation.threshold_sweep(
        make_scored_df(spark, [None], [1]), "label", "p"
    )
    assert_rows_equal(
        sweep_df, [(cutoff, 0, 0, None, None, None) for cutoff in range(1, 100)]
    )


def test_deciles_break_score_ties_by_key(spark):
    scored_df = make_scored_df(spark, [0.3] * 73 + [None], [0] * 66 + [1] * 8)
    deciles_pdf = to_pandas_by_key(
        evaluation.calibration_deciles(scored_df, "id", "label", "p"), "decile"
    )
    assert (
        deciles_pdf.members.tolist() == np.bincount(10 * np.arange(73) // 73).tolist()
    )
    assert deciles_pdf.positives.tolist() == [0] * 9 + [7]
    assert deciles_pdf.mean_probability.nunique() == 1
