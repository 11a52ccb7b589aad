"""Tests for features, covering hand-computed values and edge cases."""

import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col

from barflow.functions.times import time_literal
from barflow.functions.windows import previous
from barflow.operators import indicators, smoothing
from barflow.operators.cleaning import drop_incomplete, nullify_non_finite
from barflow.operators.features import (
    ExtraFeature,
    FeatureSpec,
    build_features,
    build_unlabelled_features,
    input_columns,
)
from barflow.plans import features as jobs
from barflow.schemas import BARS_SCHEMA
from barflow.series import Series
from barflow.sources.tables import MissingInputError
from tests.compare import assert_tables_equal
from tests.market_data import (
    INF,
    INPUTS,
    NAN,
    make_bars,
    collect_in_time_order,
    minute,
    table,
)

# Features for the five complete rows of ``make_example_bars``: bars 19, 20, 22, 23 and 24. Bar 21 follows a zero volume.
EXPECTED_EXAMPLE_FEATURES = {
    "volume": [13, 0, 100, 13, 10],
    "volume_sma_10": [11.7, 10.5, 19.3, 19.5, 19.3],
    "volume_ema_10": [11.71643, 9.58617, 26.23537, 23.828939, 21.314587],
    "volume_change": [0.083333, -1, 8.090909, -0.87, -0.230769],
    "relative_volume_10": [1.111111, 0, 5.181347, 0.666667, 0.518135],
    "volume_ma_spike": [11.5, 11, 15.4, 15.4, 15.4],
    "volume_std_spike": [1.147079, 2.809757, 20.108652, 20.108652, 20.108652],
    "volume_spike": [0, 0, 1, 0, 0],
    "price_change": [-4, 7, -4, 7, -4],
    "price_change_vol": [-52, 0, -400, 91, -40],
    "body_abs": [0, 4, 3, 1, 1],
    "body_abs_vol": [0, 0, 300, 13, 10],
    "volume_lag_1": [12, 13, 11, 100, 13],
    "price_change_lag_1": [-4, -4, -4, -4, 7],
    "relative_volume_10_lag_1": [1.043478, 1.111111, 1.067961, 5.181347, 0.666667],
    "future_close": [103, 110, 102, 107, 105],
    "target": [1, 1, 1, 0, 1],
}


def make_example_bars(hole: int = 0) -> list[tuple]:
    rows = []
    for i in range(30):
        open_price = 100 + 3 * i % 7
        close = 107 if i == 28 else 100 + 7 * i % 11
        volume = {20: 0, 22: 100}.get(i, 10 + i % 4)
        time = minute(i + hole * (i > 21))
        rows.append(
            (
                "AAA/BBB",
                time,
                open_price,
                max(open_price, close) + 1,
                min(open_price, close) - 1,
                close,
                volume,
            )
        )
    return rows


def assert_example_features(features):
    actual = features.toArrow().sort_by("timestamp").to_pydict()
    for name, values in EXPECTED_EXAMPLE_FEATURES.items():
        assert actual[name] == pytest.approx(values, abs=1e-6), name


def test_windows_are_row_based_across_time_gap_without_partition_keys(spark):
    bars = table(spark, make_example_bars(hole=1440), BARS_SCHEMA).drop("symbol")
    assert_example_features(build_features(bars, series=Series(keys=())))


def test_missing_input_error_names_bars_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="needs the table 'bars'"):
        jobs.build_features(spark, str(tmp_path))


@pytest.mark.parametrize("length, rows", [(0, 0), (24, 0), (25, 1)])
def test_feature_row_requires_19_preceding_and_5_following_bars(spark, length, rows):
    assert build_features(make_bars(spark, volumes=[2.0] * length)).count() == rows


def test_features_have_no_lookahead_bias(spark):
    bars = table(spark, make_example_bars(), BARS_SCHEMA)
    before_cutoff = col("timestamp") < time_literal(minute(24))
    features_at_cutoff = build_unlabelled_features(bars.where(before_cutoff)).toArrow()
    assert len(features_at_cutoff) == 4
    assert_tables_equal(
        features_at_cutoff,
        build_unlabelled_features(bars).where(before_cutoff),
        rtol=0,
        atol=0,
    )


def test_input_columns_include_extra_features_and_exclude_labels(spark):
    extra = ExtraFeature(
        "close_lag_22", lambda window: previous("close", window, 22), look_back=22
    )
    features = build_features(
        table(spark, make_example_bars(), BARS_SCHEMA),
        FeatureSpec(extras=(extra,)),
        label_time=True,
    )
    assert input_columns(features) == [*INPUTS, "close_lag_22"]
    assert collect_in_time_order(features, "close_lag_22") == [100, 107, 103]


def test_extra_feature_can_lag_standard_feature_from_dropped_row(spark, small_blocks):
    extra = ExtraFeature(
        "old_mean",
        lambda window: previous("volume_sma_10", window, 10),
        10,
        on_features=True,
    )
    features = build_features(
        make_bars(spark, volumes=list(range(1, 201)), step=300),
        FeatureSpec(extras=(extra,)),
    )
    assert collect_in_time_order(features, "old_mean") == [
        volume - 14.5 for volume in range(20, 196)
    ]


def test_column_names_reflect_custom_window_sizes(spark):
    spec = FeatureSpec(mean_bars=2, ema_span=4, spike_bars=3, lags=(1, 2), horizon=1)
    row = build_features(
        make_bars(spark, volumes=[10, 10, 10, 20, 5], closes=[1, 2, 4, 7, 7]), spec
    ).first()
    assert (row.volume_sma_2, row.volume_ema_4, row.price_change_lag_2, row.target) == (
        15,
        pytest.approx(14),
        1,
        0,
    )


def test_constant_volume_is_not_flagged_as_spike(spark):
    bars = make_bars(spark, volumes=[0.3] * 25)
    for df in (
        build_features(bars),
        indicators.rolling_volume_stats(bars).dropna(subset=["volume_ma_spike"]),
    ):
        assert {(row.volume_std_spike, row.volume_spike) for row in df.collect()} == {
            (0.0, 0)
        }


@pytest.mark.parametrize("rows", [2, 7, 20])
def test_rolling_stddev_is_numerically_stable_for_large_low_variance_values(
    spark, rows
):
    volumes = (1e9 + np.random.default_rng(0).random(30)).tolist()
    expected = [statistics.stdev(volumes[end - rows : end]) for end in range(rows, 31)]
    stats = indicators.rolling_volume_stats(
        make_bars(spark, volumes), FeatureSpec(spike_bars=rows)
    )
    stddevs = collect_in_time_order(stats, "volume_std_spike")
    assert stddevs[: rows - 1] == [None] * (rows - 1)
    assert stddevs[rows - 1 :] == pytest.approx(expected, rel=1e-6)


def test_extreme_outlier_decays_correctly_across_blocks_in_ema_and_atr(
    spark, small_blocks
):
    values = [1e100] + [1.0] * 1300
    features = build_features(make_bars(spark, volumes=values, step=60))
    expected = 1 + (1e100 - 1) * (9 / 11) ** np.arange(19, 1296)
    np.testing.assert_allclose(
        collect_in_time_order(features, "volume_ema_10"), expected, rtol=1e-12
    )
    atr_values = collect_in_time_order(
        smoothing.average_true_range(make_bars(spark, closes=values, step=60)), "atr_14"
    )
    np.testing.assert_allclose(
        atr_values[13:], 1e100 / 14 * (13 / 14) ** np.arange(1288), rtol=1e-12
    )


def test_ema_weights_decay_across_missing_values(spark):
    ema_df = smoothing.ema(make_bars(spark, volumes=[NAN, 10, None, 21]), spans=[10])
    assert collect_in_time_order(ema_df, "volume_ema_10") == pytest.approx(
        [None, 10, 10, 12.349515]
    )


@pytest.mark.parametrize(
    "volumes, changes",
    [([10, 0, 0, 5], [None, -1, None, None]), ([10, None, 20], [None, 0, 1])],
)
def test_volume_change_handles_zero_and_missing_volumes(spark, volumes, changes):
    assert (
        collect_in_time_order(
            indicators.volume_rate_of_change(make_bars(spark, volumes)), "volume_change"
        )
        == changes
    )


def test_cleaning_treats_nan_and_infinities_as_missing(spark):
    bars = make_bars(spark, volumes=[1, NAN, INF, -INF, None])
    assert collect_in_time_order(nullify_non_finite(bars), "volume") == [
        1,
        None,
        None,
        None,
        None,
    ]
    assert collect_in_time_order(drop_incomplete(bars), "volume") == [1]


def test_refresh_features_is_idempotent(spark, odd_dir, folder):
    assert jobs.refresh_features(spark, odd_dir, folder.path).count() > 0
    assert jobs.refresh_features(spark, odd_dir, folder.path).count() == 0
