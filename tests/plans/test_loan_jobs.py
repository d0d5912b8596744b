"""Tests for loan job outputs, failure recovery and idempotency."""

from unittest.mock import patch

import pytest

from tabflow.errors import InputError, NotPublishedError, TrainingError
from tabflow.operators import lookup, newton
from tabflow.plans.loans import applicants, duckdb_sql, jobs, queries
from tabflow.plans.loans.model import LoanModel
from tabflow.sources.batches import Batch
from tabflow.sources.releases import get_current_release, find_latest_release
from tabflow.sources.stored_tables import UpsertTable
from tabflow.sources.tables import LOAN_HISTORY, LOAN_REQUESTS, PROFESSION_GROUPS
from tests.support import made_up
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.faults import stopped_before_publishing
from tests.support.made_up import DEFAULT_APPLICANT, LOAN_HEADER, make_loan_csv_line

HISTORY = [
    dict(DEFAULT_APPLICANT, risk_flag=0),
    dict(DEFAULT_APPLICANT, risk_flag=1, city_name="Elm"),
    dict(DEFAULT_APPLICANT, risk_flag=0, income=None),
    dict(DEFAULT_APPLICANT, risk_flag=9),
]


@pytest.fixture(scope="module")
def loans_dir(tmp_path_factory):
    return made_up.create_data_dir(
        tmp_path_factory.mktemp("loans"),
        loan_history=HISTORY * 5,
        loan_requests=[
            DEFAULT_APPLICANT,
            dict(DEFAULT_APPLICANT, age=17, car="No"),
            dict(DEFAULT_APPLICANT, request_id=1),
        ],
        profession_groups=[
            dict(profession="Baker", profession_group="Creative_Hospitality")
        ],
    )


def get_input_paths(input_dir):
    return [
        table.path(input_dir)
        for table in (LOAN_HISTORY, LOAN_REQUESTS, PROFESSION_GROUPS)
    ]


def make_loan_csv(*lines):
    return "\n".join([LOAN_HEADER, *lines])


def test_rerun_reuses_published_model_unless_seed_differs(spark, loans_dir, output):
    with stopped_before_publishing(after=1):
        jobs.run_scoring(spark, *get_input_paths(loans_dir), output)
    with patch.object(LoanModel, "train", side_effect=InterruptedError):
        scores_df = jobs.run_scoring(spark, *get_input_paths(loans_dir), output)
        with pytest.raises(InterruptedError):
            jobs.run_scoring(spark, *get_input_paths(loans_dir), output, seed=1)
    assert_rows_equal(
        scores_df.select("request_id", "is_valid"), [(1, True), (2, False)]
    )

    model_release, scores_release = (
        get_current_release(spark, f"{output}/{name}") for name in ("model", "scores")
    )
    assert model_release.fact("row_counts") == {
        "rows": 20,
        "without_label": 5,
        "without_feature": 5,
    }
    assert_rows_equal(
        model_release.read("split").groupBy("side").count(),
        [("test", 3), ("train", 12)],
    )
    assert_rows_equal(
        scores_release.read("invalid").select("age", "violations"), [(17, "age,car")]
    )


def test_scoring_job_reads_csv_with_original_headers(either_mode, loans_dir, tmp_path):
    lines = [
        make_loan_csv_line(
            loan_id,
            row["city_name"],
            label=row["risk_flag"],
            income=row["income"] or "NA",
        )
        for loan_id, row in enumerate(HISTORY * 5, 1)
    ]
    (tmp_path / "history.csv").write_text(
        make_loan_csv(*lines, make_loan_csv_line(21, income="12k"))
    )
    history_path, *other_paths = get_input_paths(loans_dir)
    csv_scores_df = jobs.run_scoring(
        either_mode, f"{tmp_path}/history.csv", *other_paths, f"{tmp_path}/a"
    )
    assert_rows_equal(
        csv_scores_df,
        collect_sorted_rows(
            jobs.run_scoring(either_mode, history_path, *other_paths, f"{tmp_path}/b")
        ),
    )
    rejected_df = get_current_release(either_mode, f"{tmp_path}/a/model").read(
        "rejected"
    )
    assert_rows_equal(
        rejected_df.select("line_number", "reason"),
        [(22, "Income is not a valid bigint")],
    )


def test_rescore_is_atomic_and_idempotent(spark, loans_dir, output):
    history_df, groups_df = queries.read_training_tables(spark, loans_dir)
    request_rows = [
        dict(DEFAULT_APPLICANT, applicant_id=1),
        dict(DEFAULT_APPLICANT, applicant_id=2, city_name="Elm"),
    ]
    requests_df = made_up.make_df(spark, "loan_requests", request_rows)
    table = UpsertTable(spark, output)
    initial_model = jobs.publish_final_model(history_df, groups_df, f"{output}-model")
    applicants.upsert_applicant_scores(
        table, Batch("all", requests_df), initial_model, "v00000001"
    )
    initial_rows = collect_sorted_rows(table.read())
    flipped_labels_df = history_df.withColumn("risk_flag", 1 - history_df.risk_flag)
    jobs.publish_final_model(flipped_labels_df, groups_df, f"{output}-model")

    with stopped_before_publishing():
        applicants.rescore(table, requests_df, f"{output}-model")
    assert_rows_equal(table.read(), initial_rows)
    for _ in range(2):
        changes_df = applicants.rescore(table, requests_df, f"{output}-model")
        expected = [(1, "to high risk"), (2, "to low risk")]
        assert_rows_equal(
            changes_df.select("applicant_id", "decision_change"), expected
        )
    assert_rows_equal(table.read().select("model_version").distinct(), [("v00000002",)])


def test_invalid_inputs_fail_job_before_publishing(spark, empty_dir, tmp_path, output):
    _, requests_path, groups_path = get_input_paths(empty_dir)
    with pytest.raises(InputError, match="cannot load loan_history"):
        jobs.run_scoring(
            spark, str(tmp_path / "absent"), requests_path, groups_path, output
        )
    with pytest.raises(TrainingError, match="both classes"):
        jobs.run_scoring(spark, *get_input_paths(empty_dir), output)
    assert find_latest_release(spark, f"{output}/model") is None


def test_scoring_rejects_missing_or_incomplete_model(spark, loans_dir, output):
    requests_df = LOAN_REQUESTS.read(spark, loans_dir)
    with pytest.raises(NotPublishedError, match="nothing complete"):
        jobs.score_requests(requests_df, output, f"{output}-scores")
    jobs.publish_features(*queries.read_training_tables(spark, loans_dir), output)
    with pytest.raises(NotPublishedError, match="lacks fit"):
        jobs.score_requests(requests_df, output, f"{output}-scores")


def test_unconverged_retrain_keeps_previous_model_version(spark, loans_dir, output):
    history_df, groups_df = queries.read_training_tables(spark, loans_dir)
    uploads_df = made_up.make_uploads_df(
        spark, "loans", make_loan_csv(make_loan_csv_line(99, label=1))
    )
    old_model = jobs.publish_final_model(history_df, groups_df, output)
    with patch.object(newton, "MAX_ITERATIONS", 1), pytest.raises(
        TrainingError, match="converge"
    ):
        jobs.retrain(history_df, uploads_df, groups_df, output)
    assert LoanModel.load(get_current_release(spark, output)).fit == old_model.fit
    new_model = jobs.retrain(history_df, uploads_df, groups_df, output)
    assert (
        LoanModel.load(get_current_release(spark, output)).fit
        == new_model.fit
        != old_model.fit
    )


def test_upsert_keeps_latest_change_and_rejects_files_with_missing_columns(
    spark, output
):
    uploads_df = made_up.make_uploads_df(
        spark,
        "loans",
        make_loan_csv(
            make_loan_csv_line(1, income=1),
            make_loan_csv_line(3, income=""),
            make_loan_csv_line(5),
            make_loan_csv_line(""),
        ),
        make_loan_csv(
            make_loan_csv_line(1, income=2), make_loan_csv_line(1, income="NA")
        ),
        LOAN_HEADER.removesuffix(",Risk_Flag") + "\n2,7",
    )
    merged_df = jobs.upsert_history(
        made_up.make_df(spark, "loan_history", HISTORY[:3]), uploads_df, output
    )
    assert_rows_equal(
        merged_df.select("loan_id", "income", "change_kind"),
        [
            (1, None, "updated"),
            (2, 500_000, "unchanged"),
            (3, None, "unchanged"),
            (5, 500_000, "inserted"),
        ],
    )
    release = get_current_release(spark, output)
    assert_rows_equal(
        release.read("refused_files"), [(3, "2.csv", "header lacks Risk_Flag")]
    )
    rejected_df = release.read("rejected").select("file_id", "reason")
    assert_rows_equal(
        rejected_df, [(1, "Id is missing"), (3, "header lacks Risk_Flag")]
    )


def test_location_risk_refresh_is_incremental_and_idempotent(spark, output):
    history_df = made_up.make_df(spark, "loan_history", HISTORY)
    uploads_df = made_up.make_uploads_df(
        spark,
        "loans",
        make_loan_csv(make_loan_csv_line(2, "Oak", label=1)),
        make_loan_csv(make_loan_csv_line(2, "Oak")),
    )

    def refresh_city_risk(file_id):
        risk_df = jobs.refresh_location_risk(
            history_df, uploads_df.filter(f"file_id = {file_id}"), output
        )
        cities_df = risk_df.filter("place_kind = 'city'")
        return cities_df.select("place_name", "loans", "defaults", "zone_changed")

    jobs.publish_location_risk(history_df, output)
    assert_rows_equal(
        refresh_city_risk(1),
        [("Ash", 2, 0, False), ("Elm", 0, 0, True), ("Oak", 1, 1, True)],
    )
    assert_rows_equal(refresh_city_risk(2), [("Ash", 2, 0, False), ("Oak", 1, 0, True)])
    assert_rows_equal(
        refresh_city_risk(1), [("Ash", 2, 0, False), ("Oak", 1, 0, False)]
    )


def test_scoring_can_use_refreshed_rates(spark, loans_dir, output):
    history_df, groups_df = queries.read_training_tables(spark, loans_dir)
    jobs.publish_final_model(history_df, groups_df, f"{output}/model")
    jobs.publish_location_risk(history_df, f"{output}/risk")
    uploads_df = made_up.make_uploads_df(
        spark, "loans", make_loan_csv(make_loan_csv_line(99, "Oak", label=1))
    )
    risk_df = jobs.refresh_location_risk(history_df, uploads_df, f"{output}/risk")
    request_rows = [dict(DEFAULT_APPLICANT, city_name=city) for city in ("Elm", "Oak")]
    requests_df = made_up.make_df(spark, "loan_requests", request_rows)
    elm, oak = jobs.score_requests(
        requests_df, f"{output}/model", output, risk_df
    ).collect()
    assert oak.is_valid and oak.p_default == elm.p_default


def test_features_match_sql_with_lookup_broadcast_disabled(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        queries.loan_features(spark, odd_dir), odd_dir, duckdb_sql.LOAN_FEATURES
    )
