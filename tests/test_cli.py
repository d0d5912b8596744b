from pathlib import Path

import pytest

from tabflow import cli
from tabflow.sources.releases import get_current_release

# Commands are listed in dependency order. Placeholders supply table and directory paths.
CLI_SCENARIOS = {
    "regional": """
        regional-report --state Velmorath --data {data} --output {out}/report
        clean-feed --feed cases --strict --data {data} --output {out}/cases
        export-series --data {data} --output {out}/series
        load-new-reports --table summary --batches 1 --data {data} --output {out}/summary
        stream --job national-totals --data {data} --output {out}/stream
        query --name state_choices --data {data} --output {out}/choices
    """,
    "files": """
        audit-files --uploads {csv_files} --output {out}/audit
        ingest-feeds --uploads {csv_files} --aliases {state_aliases} --output {out}/feeds
        report-from-files --uploads {csv_files} --aliases {state_aliases} --output {out}/report
        summary-from-files --uploads {csv_files} --aliases {state_aliases} --output {out}/summary
        ingest-counters --uploads {csv_files} --aliases {state_aliases} --output {out}/counters
        ingest-loans --uploads {csv_files} --output {out}/loans
        amend-loans --history {loan_history} --uploads {csv_files} --output {out}/history
        refresh-risk --history {loan_history} --uploads {csv_files} --output {out}/risk
    """,
    "loans": """
        train-loans {training} --model {out}/job/model --output {out}/sides
        loan-job {training} --requests {loan_requests} --output {out}/job
        retrain-loans {training} --uploads {csv_files} --model {out}/job/model
        score-loans --requests {loan_requests} --model {out}/job/model --output {out}/scores
        update-applicants --requests {loan_requests} --model {out}/job/model --output {out}/current
        rescore-applicants --requests {loan_requests} --model {out}/job/model --output {out}/current
    """,
    "passengers": """
        survival-job --passengers {passengers} --requests {passenger_requests} --output {out}/job
        score-passengers --requests {passenger_requests} --model {out}/job/model --output {out}/new
        stream-scores --form passengers --data {data} --model {out}/job/model --output {out}/live
    """,
}


@pytest.mark.parametrize("subject", CLI_SCENARIOS)
def test_each_command_publishes_to_its_last_argument(spark, data_dir, output, subject):
    table_paths = {path.stem: path for path in Path(data_dir).glob("*.parquet")}
    training_args = "--history {loan_history} --groups {profession_groups}".format(
        **table_paths
    )
    script = CLI_SCENARIOS[subject].format(
        data=data_dir, out=output, training=training_args, **table_paths
    )
    for line in script.strip().splitlines():
        assert cli.main(line.split()) == 0
        assert any(Path(line.split()[-1]).rglob("_PUBLISHED"))


def test_csv_files_to_predictions_end_to_end(spark, tmp_path):
    csv_dir = tmp_path / "uploads" / "passengers"
    csv_dir.mkdir(parents=True)
    header = "PassengerId,Pclass,Sex,Age,SibSp,Parch,Fare"
    (csv_dir / "old.csv").write_text(
        f"{header},Survived\n1,1,female,9,0,0,8,1\n2,1,male,9,0,0,8,0"
    )
    (csv_dir / "new.csv").write_text(f"{header}\n3,1,female,,0,0,8")
    uploads_dir, table_dir, model_dir, scores_dir = (
        str(tmp_path / name) for name in ("uploads", "t", "m", "s")
    )

    cli.main(["ingest-passengers", "--uploads", uploads_dir, "--output", table_dir])
    passengers_path = get_current_release(spark, table_dir).path("passengers")
    cli.main(
        [
            "train-survival",
            "--final",
            "--passengers",
            passengers_path,
            "--model",
            model_dir,
        ]
    )
    cli.main(
        [
            "score-passenger-files",
            "--uploads",
            uploads_dir,
            "--model",
            model_dir,
            "--output",
            scores_dir,
        ]
    )
    predictions_path = get_current_release(spark, scores_dir).path("predictions")
    (row,) = spark.read.csv(predictions_path, header=True).collect()
    assert (row.passenger_id, row.predicted) == ("3", "1")


def test_imputes_and_one_hot_encodes_arbitrary_table(spark, tmp_path, capsys):
    (tmp_path / "old.csv").write_text("Id,Port\n1,S\n2,Q\n3,\n4,S\n5,C")
    (tmp_path / "new.csv").write_text("Id,Port\n6,Q\n7,X")

    def run_command(command, input_path, option, value):
        output_dir = str(tmp_path / command)
        return (
            cli.main(
                [
                    command,
                    "--rows",
                    str(input_path),
                    option,
                    value,
                    "--output",
                    output_dir,
                ]
            ),
            output_dir,
        )

    _, imputed_dir = run_command(
        "fill-modes", tmp_path / "old.csv", "--columns", "Port"
    )
    imputed_path = get_current_release(spark, imputed_dir).path("filled")
    _, encoder_dir = run_command("learn-flags", imputed_path, "--columns", "Port")
    _, encoded_dir = run_command(
        "apply-flags", tmp_path / "new.csv", "--model", encoder_dir
    )
    train_df, new_df = (
        get_current_release(spark, path).read("flags")
        for path in (encoder_dir, encoded_dir)
    )
    assert train_df.filter("Id = 3").collect() == [(3, "Port", 0, 1)]
    assert new_df.columns == ["Id", "Port_Q", "Port_S"]
    assert sorted(new_df.collect()) == [(6, 1, 0), (7, 0, 0)]
    assert run_command("fill-modes", tmp_path / "old.csv", "--columns", "Deck")[0] == 1
    assert "has no column Deck" in capsys.readouterr().err


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, output, capsys
):
    assert (
        cli.main(["regional-report", "--data", str(tmp_path), "--output", output]) == 1
    )
    assert "tabflow: cannot load state_aliases" in capsys.readouterr().err


def test_second_export_replaces_first_for_all_readers(spark, data_dir, output, capsys):
    for _ in range(2):
        cli.main(["export-series", "--data", data_dir, "--output", output])
    cli.main(["locate", "--output", output, "--part", "series"])
    assert capsys.readouterr().out == f"{output}/v00000002/series\n"
    series_df = get_current_release(spark, output).read("series")
    assert (
        0
        < series_df.count()
        == series_df.select("State", "Position").distinct().count()
    )
