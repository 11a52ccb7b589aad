import pytest

from barflow.llm import jobs
from barflow.llm.__main__ import main


def test_job_runs_with_options_and_writes_result(spark, data_root, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "balanced_shards",
            "--data",
            str(data_root / "sf0.001"),
            "--set",
            "shards=3",
            "--result",
            result_path,
        ]
    )
    assert {row.shard for row in spark.read.parquet(result_path).collect()} == {0, 1, 2}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())
