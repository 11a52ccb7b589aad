"""Jobs that replay stored tables through the streaming jobs and return their output tables.

To run a streaming job on live data, pass it ``read_landing`` of the landing folder instead of a replay.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.kill_switch import DAILY_LOSS_LIMIT
from barflow.sources.files import Location
from barflow.sources.tables import load
from barflow.sources.workspace import output_folder
from barflow.streaming.accuracy import ForecastAccuracy, union_forecasts_and_bars
from barflow.streaming.bars import CatchUpIngest, LatestCandles, TradeBars
from barflow.streaming.replay import replay
from barflow.streaming.signals import (
    LiveFeatures,
    LiveScores,
    PaperTrading,
    SpikeAlerts,
)

__all__ = [
    "catch_up_ingest",
    "stream_build_bars",
    "stream_features",
    "stream_forecast_accuracy",
    "stream_latest_candles",
    "stream_paper_trading",
    "stream_scores",
    "stream_volume_spikes",
]

# The column that defines each table's original arrival order.
ARRIVAL_ORDER_COLUMNS = {
    "candle_pages": "page_seq",
    "raw_candles": "arrival_seq",
    "trades": "received_at",
    "bars": "timestamp",
    "forecasts": "timestamp",
}


def catch_up_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Ingest landed pages into the bar store in bounded batches, resuming from each series' cursor."""
    out = output_folder(spark, out_dir, "catch_up_ingest")
    return CatchUpIngest(out).drain(
        _replay_table(data_dir, "candle_pages", out, **options)
    )


def stream_build_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness_minutes: float = 10,
    **options
) -> DataFrame:
    """Build one-minute bars from a stream with duplicate, out-of-order and late trades."""
    out = output_folder(spark, out_dir, "stream_build_bars")
    job = TradeBars(out, lateness=timedelta(minutes=lateness_minutes))
    return job.drain(_replay_table(data_dir, "trades", out, **options))


def stream_latest_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Upsert candles into a live bar table, keeping the latest version of incomplete and corrected candles."""
    out = output_folder(spark, out_dir, "stream_latest_candles")
    return LatestCandles(out).drain(
        _replay_table(data_dir, "raw_candles", out, **options)
    )


def stream_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain the feature table from a stream of bars, with the same values as the batch job."""
    out = output_folder(spark, out_dir, "stream_features")
    return LiveFeatures(out).drain(_replay_table(data_dir, "bars", out, **options))


def stream_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Score each incoming bar with the saved models."""
    out = output_folder(spark, out_dir, "stream_scores")
    return LiveScores(out, load(spark, data_dir, "saved_models")).drain(
        _replay_table(data_dir, "bars", out, **options)
    )


def stream_paper_trading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loss_limit: float = DAILY_LOSS_LIMIT,
    **options
) -> DataFrame:
    """Compute each saved model's positions and PnL net of costs from the candle feed, with a daily loss limit."""
    out = output_folder(spark, out_dir, "stream_paper_trading")
    job = PaperTrading(
        out,
        *(load(spark, data_dir, name) for name in ("bars", "saved_models", "markets")),
        loss_limit
    )
    return job.drain(_replay_table(data_dir, "raw_candles", out, **options))


def stream_volume_spikes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Emit an alert for each volume spike in the candle feed, bootstrapping from the stored history."""
    out = output_folder(spark, out_dir, "stream_volume_spikes")
    return SpikeAlerts(out, load(spark, data_dir, "bars")).drain(
        _replay_table(data_dir, "raw_candles", out, **options)
    )


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Update each model's daily accuracy as incoming bars determine the outcomes of its forecasts."""
    out = output_folder(spark, out_dir, "stream_forecast_accuracy")
    streams = (
        _replay_table(data_dir, name, out, **options) for name in ("forecasts", "bars")
    )
    return ForecastAccuracy(out).drain(union_forecasts_and_bars(*streams))


def _replay_table(data_dir: str, name: str, out: Location, **options) -> DataFrame:
    return replay(
        load(out.spark, data_dir, name),
        ARRIVAL_ORDER_COLUMNS[name],
        out / "landing" / name,
        **options
    )
