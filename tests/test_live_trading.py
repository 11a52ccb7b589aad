"""Tests for trading on the live feed, using a sequential simulation as a reference."""

import math
from collections import defaultdict

import pytest

from barflow.models.scoring import predict_proba
from barflow.operators.features import build_unlabelled_features
from barflow.plans import backtests, sql
from barflow.schemas import BARS_SCHEMA
from barflow.sources.tables import load
from barflow.streaming.replay import replay
from barflow.streaming.signals import PaperTrading
from tests.compare import assert_tables_equal, run_sql
from tests.market_data import make_arrow_table, minute, table
from tests.test_streaming import drain_with_crash_and_restart

LIVE_BARS_SQL = f"FROM bars UNION ALL ({sql.render_definition('joining_candles')})"
CORRECTED_BARS_SQL = (
    f"SELECT * EXCLUDE action FROM ({sql.render_definition('upsert_bar_revisions')})"
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def collect_signals(spark, data_dir, bars_sql):
    """Return (time, probability, close, cost) tuples by (model, symbol) for scored bars newer than the stored bars."""
    last_timestamps = dict(
        zip(
            *run_sql("SELECT symbol, max(timestamp) FROM bars GROUP BY 1", data_dir)
            .to_pydict()
            .values()
        )
    )
    fees = {
        row.symbol: row.taker_fee
        for row in load(spark, data_dir, "markets").dropna(subset="taker_fee").collect()
    }
    features = build_unlabelled_features(
        spark.createDataFrame(run_sql(bars_sql, data_dir), BARS_SCHEMA)
    )
    scored_df = predict_proba(
        features,
        load(spark, data_dir, "saved_models"),
        ["symbol", "timestamp", "close"],
    )
    signals = {}
    for model, symbol, time, close, probability in sorted(scored_df.collect()):
        if close > 0 and (
            symbol not in last_timestamps or time > last_timestamps[symbol]
        ):
            signals.setdefault((model, symbol), []).append(
                (time, probability, close, fees.get(symbol, 0.001) + 0.0001)
            )
    return signals


def simulate_trading(signals, daily_loss_limit=math.inf):
    prev_position = 0
    prev_close = None
    equity = 0.0
    daily_returns = defaultdict(float)
    halted = defaultdict(bool)
    for time, probability, close, cost in signals:
        day = time.date()
        market_return = math.log(close / (prev_close or close))
        halted[day] |= (
            prev_position * market_return + daily_returns[day] < -daily_loss_limit
        )
        position = int(probability > 0.5 and not halted[day])
        net_return = prev_position * market_return + abs(
            position - prev_position
        ) * math.log(1 - cost)
        daily_returns[day] += net_return
        equity += net_return
        yield time, probability, halted[
            day
        ], position, prev_position, market_return, net_return, equity
        prev_position, prev_close = position, close


def test_paper_trading_halts_at_loss_limit_and_recovers_from_crash(
    spark, data_dir, folder
):
    job = PaperTrading(
        folder,
        *(load(spark, data_dir, name) for name in ("bars", "saved_models", "markets")),
    )
    actual = drain_with_crash_and_restart(
        job,
        replay(
            load(spark, data_dir, "raw_candles"), "arrival_seq", folder / "landing", 4
        ),
    )
    expected = [
        (*key, *row)
        for key, signals in collect_signals(spark, data_dir, LIVE_BARS_SQL).items()
        for row in simulate_trading(signals, 0.02)
    ]
    assert 0 < sum(row[4] for row in expected) < len(expected)
    assert_tables_equal(actual, make_arrow_table(expected, job.trades.schema))


def test_live_and_corrected_histories_are_simulated_independently(spark, data_dir):
    live, corrected = (
        collect_signals(spark, data_dir, bars_sql)
        for bars_sql in (LIVE_BARS_SQL, CORRECTED_BARS_SQL)
    )
    expected = []
    for key in live.keys() | corrected.keys():
        live_results, corrected_results = (
            {row[0]: row for row in simulate_trading(signals.get(key, []))}
            for signals in (live, corrected)
        )
        position_mismatches = [
            live_results[time][3] != corrected_results[time][3]
            for time in live_results.keys() & corrected_results.keys()
        ]
        total_returns = (
            sum(row[6] for row in results.values())
            for results in (live_results, corrected_results)
        )
        expected.append(
            (
                *key,
                len(live_results),
                len(corrected_results),
                len(position_mismatches),
                sum(position_mismatches),
                *total_returns,
            )
        )
    actual = backtests.live_vs_backtest(spark, data_dir)
    assert_tables_equal(
        actual, make_arrow_table(expected, actual.schema.toNullable().toDDL())
    )
