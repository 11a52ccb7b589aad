"""Tests that every job with a SQL definition returns the same result as that definition."""

import pytest

from barflow.cli import jobs
from barflow.plans import sql
from tests.compare import assert_tables_equal, run_sql

JOBS_WITH_SQL = sorted(set(jobs()) & set(sql.names()))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_small_blocks(
    spark, odd_dir, small_blocks, name
):
    expected = run_sql(sql.render_definition(name), odd_dir)
    assert expected.num_rows > 0
    assert_tables_equal(jobs()[name](spark, odd_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_bars",
        "build_bars",
        "build_features",
        "volume_ema",
        "chronological_split",
        "equity_curve",
    ],
)
def test_job_matches_sql_on_market_data_with_default_settings(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_tables_equal(
        jobs()[name](spark, str(data_dir)),
        run_sql(sql.render_definition(name), data_dir),
    )
