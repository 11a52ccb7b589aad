"""Tests for classification metrics and backtests on small, hand-computed examples."""

import math

import pytest
from pyspark.sql.functions import lit

from barflow.functions.metrics import predicted_class
from barflow.operators import backtest
from barflow.operators.evaluation import classification_metrics, classification_report
from barflow.operators.trips import bracket_exits, with_max_adverse_excursion
from barflow.schemas import BARS_SCHEMA
from tests.market_data import make_bars, collect_in_time_order, minute, table


def predictions(spark, labels, probabilities):
    df = table(spark, zip(labels, probabilities), "target bigint, probability double")
    return df.withColumn("prediction", predicted_class())


def signals(spark, probabilities, closes, cost=0.01):
    rows = [
        ("m", "AAA/BBB", minute(2 * i), p, close, cost)
        for i, (p, close) in enumerate(zip(probabilities, closes))
    ]
    schema = "model string, symbol string, timestamp timestamp_ntz, probability double, close double, cost double"
    return table(spark, rows, schema)


def test_classification_metrics_match_expected_values(spark):
    metrics = classification_metrics(
        predictions(spark, [1, 1, 1, 0, 0], [0.9, 0.5, 0.2, 0.6, 0.1])
    ).first()
    assert tuple(metrics) == pytest.approx(
        (1, 1, 2, 1, 0.4, 0.5, 1 / 3, 0.4, 0.685919), abs=1e-6
    )


def test_undefined_metrics_are_zero_and_log_loss_is_clipped(spark):
    metrics = classification_metrics(predictions(spark, [0, 0], [0.0, 0.0])).first()
    assert (metrics.precision, metrics.recall, metrics.f1, metrics.log_loss) == (
        0,
        0,
        0,
        0,
    )
    assert classification_metrics(
        predictions(spark, [0], [1.0])
    ).first().log_loss == pytest.approx(-math.log(1e-15))


def test_classification_report_lists_only_observed_classes(spark):
    report = classification_report(predictions(spark, [0, 0], [0.1, 0.2])).collect()
    assert [row["class"] for row in report] == [
        "0",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]
    assert classification_report(predictions(spark, [], [])).count() == 0


def test_signal_returns_have_no_lookahead_bias(spark):
    returns = backtest.signal_returns(
        signals(spark, [0.5, 0.9, 0.9, 0.1], [1, 2, 4, 2])
    )
    fee = math.log(0.99)
    assert collect_in_time_order(returns, "net_return") == pytest.approx(
        [0, fee, math.log(2), fee - math.log(2)]
    )


def test_max_adverse_excursion_includes_bars_between_signals_but_not_entry_bar(spark):
    round_trips = backtest.round_trips(
        signals(spark, [0.9, 0.1, 0.9, 0.1, 0.9], [10, 11, 10, 12, 10])
    )
    bars = make_bars(spark, closes=[1, 8, 11, 2, 3, None, 0, 4, 10])
    actual = (
        with_max_adverse_excursion(round_trips, bars).orderBy("entry_time").collect()
    )
    assert [row.worst_dip for row in actual] == pytest.approx([-0.2, 0])
    assert [row.net_return for row in actual] == pytest.approx(
        [1.1 * 0.99**2 - 1, 1.2 * 0.99**2 - 1]
    )


@pytest.mark.parametrize(
    "prices, reason, price",
    [
        ((10, 12.9, 8.1), "signal", 11),
        ((10, 13, 9), "take_profit", 13),
        ((10, 20, 7), "stop", 8),
        ((6, 7, 5), "stop", 6),
    ],
)
def test_bracket_exit_fills_at_trigger_price_or_at_open_after_gap(
    spark, prices, reason, price
):
    round_trips = backtest.round_trips(signals(spark, [0.9, 0.1], [10, 11]))
    bars = table(spark, [("AAA/BBB", minute(1), *prices)], BARS_SCHEMA)
    actual = bracket_exits(
        round_trips.withColumns({"entry_atr": lit(1.0), "cost": lit(0.01)}), bars
    ).first()
    assert (actual.exit_reason, actual.net_return) == (
        reason,
        pytest.approx(price / 10 * 0.99**2 - 1),
    )
