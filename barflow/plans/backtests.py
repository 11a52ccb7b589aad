"""Jobs that backtest forecast-driven strategies, net of trading costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barflow.models.boosting import Boosting
from barflow.models.scoring import predict
from barflow.operators import backtest, deliveries, trips
from barflow.operators.evaluation import classification_metrics
from barflow.operators.features import LABEL, build_unlabelled_features
from barflow.operators.lookups import join_summary
from barflow.operators.splits import TEST, only, pooled_split
from barflow.plans.features import load_or_materialize_features
from barflow.plans.ingest import load_deliveries
from barflow.plans.training import train_model
from barflow.series import BY_STRATEGY, BY_SYMBOL, Series
from barflow.sources.model_files import load_models
from barflow.sources.reports import publish
from barflow.sources.tables import load, write_table
from barflow.sources.workspace import materialize, output_folder

__all__ = [
    "bracket_exits",
    "cost_sensitivity",
    "equity_curve",
    "live_vs_backtest",
    "order_size_sensitivity",
    "portfolio_returns",
    "round_trip_stats",
    "round_trips",
    "signal_returns",
    "stop_loss_sweep",
    "strategy_performance",
    "trained_signal_returns",
]


def signal_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Convert forecasts to long-or-flat positions and compute returns net of fees and slippage."""
    returns = backtest.signal_returns(
        _build_signals_with_cost(spark, data_dir), **options
    )
    return returns.select(
        *BY_STRATEGY.row_key, "position", "held", "market_return", "net_return"
    )


def equity_curve(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each strategy's equity curve and drawdown, with a buy-and-hold benchmark."""
    curve = backtest.equity_curve(_build_signals_with_cost(spark, data_dir), **options)
    return curve.select(*BY_STRATEGY.row_key, "log_equity", "log_buy_hold", "drawdown")


def strategy_performance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each strategy's total return, annual growth, maximum drawdown, and Sharpe and Sortino ratios."""
    return backtest.strategy_performance(
        backtest.equity_curve(_build_signals_with_cost(spark, data_dir), **options)
    )


def portfolio_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each model's daily return and drawdown for an equal-weighted portfolio of its markets."""
    return backtest.portfolio_returns(
        backtest.signal_returns(_build_signals_with_cost(spark, data_dir), **options)
    )


def live_vs_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure the impact of late, partial and revised candles on each saved model.

    For the period after the stored bars, compare signals on the feed as delivered with those on the corrected history.
    """
    feed = load_deliveries(spark, data_dir)
    bars = join_summary(
        load(spark, data_dir, "bars"), feed.select("symbol").distinct(), ["symbol"]
    )
    live = bars.union(deliveries.joining_candles(bars, feed).select(*bars.columns))
    corrected = deliveries.upsert_rows(
        bars, deliveries.get_latest_complete_deliveries(feed)
    )
    combined = live.withColumn("history", lit("live")).unionByName(
        corrected.withColumn("history", lit("backtest"))
    )
    features = build_unlabelled_features(
        materialize(combined), series=Series(("history", "symbol"))
    )
    tradable = deliveries.filter_after_cursor(features, bars).where(col("close") > 0)
    scored = predict(
        tradable,
        load(spark, data_dir, "saved_models"),
        ["history", *BY_SYMBOL.row_key, "close"],
    )
    signals = backtest.with_cost(materialize(scored), load(spark, data_dir, "markets"))
    return backtest.compare_histories(signals, ("live", "backtest"), **options)


def round_trips(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List completed trades with holding time, return and maximum adverse excursion, for setting stop-losses."""
    return trips.with_max_adverse_excursion(
        _build_round_trips(spark, data_dir, **options), load(spark, data_dir, "bars")
    ).drop("entry_close")


def round_trip_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each model's win rate, profit factor and quantiles of trade returns and holding times."""
    return trips.round_trip_stats(_build_round_trips(spark, data_dir, **options))


def stop_loss_sweep(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare stop-loss distances by the number of trades stopped out and the mean return, per model."""
    trips_with_cost = backtest.with_cost(
        round_trips(spark, data_dir), load(spark, data_dir, "markets")
    )
    return trips.stop_loss_sweep(trips_with_cost, **options)


def bracket_exits(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Simulate each trade's exit with stop-loss and take-profit levels based on the ATR at entry."""
    bars = load(spark, data_dir, "bars")
    trips_with_cost = backtest.with_cost(
        _build_round_trips(spark, data_dir), load(spark, data_dir, "markets")
    )
    return trips.bracket_exits(
        materialize(trips.with_entry_atr(trips_with_cost, bars)), bars, **options
    )


def cost_sensitivity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure the sensitivity of each strategy's return to trading cost and the entry probability threshold."""
    return backtest.cost_sensitivity(_signals(spark, data_dir), **options)


def order_size_sensitivity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate each strategy's capacity, modelling slippage from the bar's volume and range."""
    return backtest.order_size_sensitivity(
        _build_signals_with_cost(spark, data_dir, "high", "low", "volume"), **options
    )


def trained_signal_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost: float = backtest.DEFAULT_FEE,
    features_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Train, save and reload the classifier, then backtest its signals on the held-out test set."""
    out = output_folder(spark, out_dir, "trained_signal_returns")
    split_features = pooled_split(
        load_or_materialize_features(spark, data_dir, features_dir)
    )
    train_model(split_features, out, Boosting(**settings))
    scored = predict(
        only(split_features, TEST),
        load_models(out / "model"),
        [*BY_SYMBOL.row_key, "close", LABEL],
    )
    predictions = write_table(scored, out / "test_predictions")
    signals = predictions.where(col("close") > 0).withColumn("cost", lit(cost))
    returns = backtest.signal_returns(signals, series=BY_SYMBOL)
    totals = backtest.total_returns(returns, BY_SYMBOL)
    publish(out, test_metrics=classification_metrics(predictions), total_returns=totals)
    return returns.select(
        *BY_SYMBOL.row_key,
        LABEL,
        "probability",
        "position",
        "market_return",
        "net_return",
    )


def _signals(spark: SparkSession, data_dir: str, *bar_columns: str) -> DataFrame:
    forecasts = load(spark, data_dir, "forecasts")
    bars = load(spark, data_dir, "bars")
    return materialize(
        backtest.tradable_signals(forecasts, bars, ["close", *bar_columns])
    )


def _build_signals_with_cost(
    spark: SparkSession, data_dir: str, *bar_columns: str
) -> DataFrame:
    return backtest.with_cost(
        _signals(spark, data_dir, *bar_columns), load(spark, data_dir, "markets")
    )


def _build_round_trips(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return materialize(
        backtest.round_trips(_build_signals_with_cost(spark, data_dir), **options)
    )
