"""Tests for linear baselines, using a direct per-market solution as a reference."""

import numpy as np
import pandas as pd
import pytest

from barflow.models.linear import INTERCEPT, fit_logistic
from barflow.plans import sql
from tests.compare import run_sql
from tests.market_data import INPUTS, minute, table

PENALTIES = np.diag([0.0] + [1.0] * len(INPUTS))


def markets(features: pd.DataFrame):
    """Yield (symbol, rows, training row count, standardised design matrix) for each market with at least 50 rows."""
    for symbol, group in features.sort_values("timestamp").groupby("symbol"):
        if len(group) >= 50:
            values = group[INPUTS].to_numpy(float)
            train_size = int(len(group) * 0.7)
            mean = values[:train_size].mean(axis=0)
            stddev = values[:train_size].std(axis=0)
            scaled = (values - mean) / np.where(
                stddev <= 1e-9 * abs(mean), np.inf, stddev
            )
            yield symbol, group, train_size, np.column_stack(
                [np.ones(len(group)), scaled]
            )


@pytest.fixture(scope="module")
def features(odd_dir) -> pd.DataFrame:
    return run_sql(sql.render_definition("build_features"), odd_dir).to_pandas()


def test_logistic_fit_with_only_positive_labels(spark):
    rows = [("A", minute(i), i % 5, 2.0, 1) for i in range(60)]
    train_df = table(
        spark,
        rows,
        "symbol string, timestamp timestamp_ntz, x double, flat double, target bigint",
    )
    weights = dict(
        fit_logistic(train_df, ["x", "flat"]).select("term", "weight").collect()
    )
    assert weights[INTERCEPT] > 10
    assert weights["flat"] == 0
