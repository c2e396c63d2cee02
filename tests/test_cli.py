import numpy as np
import pandas as pd
import pytest

from barcast.cli import main
from barcast.jobs import COMMANDS
from barcast.ml.catalog import load_model


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in COMMANDS)


def test_score_command_uses_model_from_train_command(spark, small_dir, tmp_path):
    train_dir = f"{tmp_path}/trained"
    score_dir = f"{tmp_path}/scored"
    options = ["--hidden", "8-4", "--epochs", "2", "--learning-rate", "0.01"]
    main(["train_close_network", "--input", small_dir, "--output", train_dir, *options])
    assert load_model(spark, f"{train_dir}/model").network.widths == (23, 8, 4, 1)
    assert spark.read.parquet(f"{train_dir}/history").count() == 2

    main(
        [
            "score_raw_bars",
            "--input",
            small_dir,
            "--output",
            score_dir,
            f"--models={train_dir}/model",
        ]
    )
    assert spark.read.parquet(f"{score_dir}/forecasts").dropna().count() > 400


def test_export_train_and_evaluate_commands_run_end_to_end(spark, small_dir, tmp_path):
    main(["export_lagged_table", "--input", small_dir, "--output", str(tmp_path)])
    pairs = pd.concat(map(pd.read_csv, tmp_path.glob("pairs/*.csv")))
    pairs = pairs[["lag_low", "date", "close", "symbol"]].assign(
        **{"my sma.5": pairs.lag_sma5}
    )
    pairs.to_csv(tmp_path / "narrow.csv", index=False)
    main(
        [
            "train_on_csv",
            "--input",
            f"{tmp_path}/narrow.csv",
            "--output",
            f"{tmp_path}/run",
        ]
    )
    main(
        ["evaluate_run", "--input", f"{tmp_path}/run", "--output", f"{tmp_path}/report"]
    )

    model = load_model(spark, f"{tmp_path}/run/model")
    assert model.features == ["lag_low", "my sma.5"]
    assert spark.read.parquet(f"{tmp_path}/run/history").count() == 4
    test_keys = pd.read_parquet(f"{tmp_path}/run/splits/subset=test")[
        ["symbol", "date"]
    ]
    test_set = test_keys.merge(pairs.assign(date=pd.to_datetime(pairs.date)))
    errors = (
        model.forecast(test_set[model.features].to_numpy(), model.features)
        - test_set.close
    )
    scores = (
        spark.read.parquet(f"{tmp_path}/report/scores").where("split = 'test'").first()
    )
    assert (scores.n_rows, scores.rmse) == pytest.approx(
        (len(test_set), np.sqrt(np.mean(errors**2)))
    )


def test_job_without_output_tables_writes_default_result_table(
    spark, small_dir, tmp_path
):
    main(
        [
            "lag_several_bars",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--depth",
            "2",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").columns[-2:] == [
        "lag1_close",
        "lag2_close",
    ]
