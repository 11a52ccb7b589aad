"""Test that streaming jobs produce the same output regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from barflow.functions.times import time_literal
from barflow.models.scoring import predict
from barflow.operators.features import build_features, build_unlabelled_features
from barflow.plans import sql
from barflow.plans.streams import ARRIVAL_ORDER_COLUMNS
from barflow.schemas import BARS_SCHEMA, FORECASTS_SCHEMA, RAW_CANDLES_SCHEMA
from barflow.sources.tables import load
from barflow.streaming.accuracy import ForecastAccuracy, union_forecasts_and_bars
from barflow.streaming.bars import CatchUpIngest, LatestCandles, TradeBars
from barflow.streaming.replay import replay
from barflow.streaming.runner import read_landing
from barflow.streaming.signals import LiveFeatures, LiveScores, SpikeAlerts
from tests.compare import assert_tables_equal, run_sql
from tests.market_data import make_bars, epoch_ms, minute, table


def drain_with_crash_and_restart(job, stream_df):
    """Fail after the second micro-batch is written but before Spark commits it, then restart the job."""
    original_process = job.process
    processed_batch_ids = []

    def process_and_fail_once(batch_df, batch_id):
        original_process(batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if processed_batch_ids == [0, 1]:
            raise RuntimeError("lost before the commit")

    job.process = process_and_fail_once
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        job.drain(stream_df)
    result_df = job.drain(stream_df)
    assert processed_batch_ids == [0, 1, 1, 2, 3]
    return result_df


@pytest.fixture
def stream_of(spark, odd_dir, folder):
    def make_stream(table_name, num_batches=4):
        return replay(
            load(spark, odd_dir, table_name),
            ARRIVAL_ORDER_COLUMNS[table_name],
            folder / "landing" / table_name,
            num_batches,
        )

    return make_stream


@pytest.mark.parametrize(
    "job, source, definition",
    [
        (CatchUpIngest, "candle_pages", "catch_up_ingest"),
        (TradeBars, "trades", "stream_build_bars"),
        (LatestCandles, "raw_candles", "stream_latest_candles"),
        (LiveFeatures, "bars", "stream_features"),
    ],
)
def test_batch_reprocessing_is_idempotent(
    odd_dir, folder, stream_of, job, source, definition
):
    assert_tables_equal(
        drain_with_crash_and_restart(job(folder), stream_of(source)),
        run_sql(sql.render_definition(definition), odd_dir),
    )


def test_spike_alerts_recover_after_crash(spark, odd_dir, folder, stream_of):
    alerts_df = drain_with_crash_and_restart(
        SpikeAlerts(folder, load(spark, odd_dir, "bars")), stream_of("raw_candles")
    )
    assert_tables_equal(
        alerts_df, run_sql(sql.render_definition("stream_volume_spikes"), odd_dir)
    )


def test_live_scores_recover_after_crash(spark, odd_dir, folder, stream_of):
    models_df = load(spark, odd_dir, "saved_models")
    expected_df = predict(
        build_unlabelled_features(load(spark, odd_dir, "bars")),
        models_df,
        ["symbol", "timestamp"],
    )
    assert_tables_equal(
        drain_with_crash_and_restart(LiveScores(folder, models_df), stream_of("bars")),
        expected_df,
    )


def test_moving_average_resumes_exactly_from_bounded_state_with_null_volumes(
    spark, folder, small_blocks
):
    bars_df = make_bars(
        spark, volumes=[1e100] + [1.0] * 999 + [None] * 100 + [2.0] * 60, step=60
    )
    job = LiveFeatures(folder)
    for batch_id, (start, end) in enumerate(
        [(0, 980), (980, 1050), (1050, 1090), (1090, 1160)]
    ):
        start_time = time_literal(minute(60 * start))
        end_time = time_literal(minute(60 * end - 1))
        job.process(
            bars_df.where(col("timestamp").between(start_time, end_time)), batch_id
        )
        assert job.tails.before(batch_id + 1).count() == 25
    assert_tables_equal(job.result(), build_features(bars_df), rtol=1e-12)


def test_accuracy_state_stays_bounded_while_forecast_stream_stalls(spark, folder):
    job = ForecastAccuracy(folder)
    for batch_id in range(3):
        bars_df = table(
            spark,
            [("A", minute(2000 * batch_id + i), 1, 1, 1, 1 + i, 1) for i in range(50)],
            BARS_SCHEMA,
        )
        forecasts_df = table(
            spark,
            [(1, "m", "A", minute(3), 0.9)] if batch_id == 2 else [],
            FORECASTS_SCHEMA,
        )
        job.process(union_forecasts_and_bars(forecasts_df, bars_df), batch_id)
        assert job.recent.before(batch_id + 1).count() <= 55
    assert job.result().select("settled", "hits").collect() == [(1, 1)]


@pytest.mark.parametrize("forecast_batches, bar_batches", [(1, 4), (4, 1)])
def test_accuracy_matches_reference_when_either_stream_lags(
    odd_dir, folder, stream_of, forecast_batches, bar_batches
):
    combined_df = union_forecasts_and_bars(
        stream_of("forecasts", forecast_batches), stream_of("bars", bar_batches)
    )
    daily_accuracy_df = drain_with_crash_and_restart(
        ForecastAccuracy(folder), combined_df
    )
    assert_tables_equal(
        daily_accuracy_df,
        run_sql(sql.render_definition("stream_forecast_accuracy"), odd_dir),
    )


def test_settled_forecast_can_be_replaced_in_next_batch(spark, folder):
    job = ForecastAccuracy(folder)
    rising_bars = [("A", minute(i), 1, 1, 1, 1 + i, 1) for i in range(6)]
    for batch_id, (forecast_id, probability, bars, expected_hits) in enumerate(
        [(5, 0.9, rising_bars, 1), (7, 0.1, [], 0), (6, 0.9, [], 0)]
    ):
        forecasts_df = table(
            spark, [(forecast_id, "m", "A", minute(0), probability)], FORECASTS_SCHEMA
        )
        job.process(
            union_forecasts_and_bars(forecasts_df, table(spark, bars, BARS_SCHEMA)),
            batch_id,
        )
        assert job.result().select("settled", "hits").collect() == [(1, expected_hits)]


def test_running_job_ingests_out_of_order_files(spark, folder):
    def write_landing_file(arrival_seq, close):
        raw_candle = (
            arrival_seq,
            "A",
            epoch_ms(minute(0)),
            1,
            1,
            1,
            close,
            1,
            minute(1),
        )
        table(spark, [raw_candle], RAW_CANDLES_SCHEMA).write.parquet(
            (folder / "landing").path, mode="append"
        )

    write_landing_file(arrival_seq=2, close=None)
    job = LatestCandles(folder)
    query = job.follow(
        read_landing(folder / "landing", RAW_CANDLES_SCHEMA), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_landing_file(arrival_seq=1, close=5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().select("arrival_seq", "close", "deliveries").collect() == [
        (2, None, 2)
    ]
