import pytest

from barflow import cli


def test_job_runs_with_options_and_writes_result(spark, odd_dir, tmp_path, capsys):
    result_path = str(tmp_path / "result")
    cli.main(
        ["preview_bars", "--data", odd_dir, "--set", "rows=2", "--result", result_path]
    )
    assert "timestamp" in capsys.readouterr().out
    assert spark.read.parquet(result_path).count() == 2


def test_stage_with_missing_input_exits_with_actionable_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "pages_to_model",
                "--data",
                str(tmp_path),
                "--out",
                str(tmp_path),
                "--set",
                "stage=train",
            ]
        )
    assert exc_info.value.code == 1
    assert "Run the stage 'ingest' first" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.jobs()) <= set(capsys.readouterr().out.split())
