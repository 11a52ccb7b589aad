"""Tests for splits, scalers, feature selection and approximate statistics, using pandas as a reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from barflow.functions.times import time_literal
from barflow.operators import scaling, splits
from barflow.operators.comovement import symbol_correlations
from barflow.operators.selection import feature_correlations
from barflow.plans import datasets, exploration, quality, sql
from barflow.settings import BROADCAST_VALUES
from barflow.sources.tables import load
from tests.compare import assert_tables_equal, run_sql, tuned
from tests.market_data import INPUTS, make_bars, collect_in_time_order, minute, table

KEY_FIELDS = "symbol string, timestamp timestamp_ntz"


def assert_approx_quantile(
    estimate: float, values: pd.Series, probability: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).mean() <= probability + 0.005
    assert (values <= estimate).mean() >= probability - 0.005


def test_split_sizes_round_down_in_double_precision(spark):
    expected_sizes = {1: (0, 0, 1), 6: (4, 0, 2), 90: (62, 13, 15), 100: (70, 15, 15)}
    df = table(
        spark,
        [(str(n), minute(i * 333)) for n in expected_sizes for i in range(n)],
        KEY_FIELDS,
    )
    actual = (
        splits.chronological_split(df)
        .toPandas()
        .sort_values("timestamp")
        .groupby("symbol")["split"]
        .agg(list)
    )
    for n, (train, val, test) in expected_sizes.items():
        assert actual[str(n)] == ["train"] * train + ["val"] * val + ["test"] * test


@pytest.mark.parametrize("count", [3, 133])
def test_pooled_folds_break_ties_by_symbol(spark, small_blocks, count):
    df = table(
        spark, [(f"S{i % 50:02}", minute(i // 50)) for i in range(count)], KEY_FIELDS
    )
    actual = splits.assign_pooled_folds(df).orderBy("timestamp", "symbol")
    assert [row.fold for row in actual.collect()] == [
        5 * i // count for i in range(count)
    ]


def test_split_fractions_allow_train_only_and_reject_sum_above_one(spark):
    split_df = splits.pooled_split(
        make_bars(spark, volumes=[1, 2, 3]), splits.Shares(train=1, val=0)
    )
    assert collect_in_time_order(split_df, "split") == ["train"] * 3
    with pytest.raises(ValueError):
        splits.Shares(train=0.9, val=0.2)


def test_scaler_uses_population_stddev_of_training_rows_only(spark):
    bars = make_bars(spark, volumes=[1, 2, 3, 4], closes=[5, 5, 5, 7])
    feature_columns = ["volume", "close"]
    scaler = scaling.fit_scaler(
        bars.where(col("timestamp") < time_literal(minute(3))), feature_columns
    )
    held_out = (
        scaling.apply_scaler(bars, scaler, feature_columns)
        .orderBy(desc("timestamp"))
        .first()
    )
    assert (held_out.volume, held_out.close) == pytest.approx((2.44949, 2))


def test_scaling_matches_sql_with_broadcast_disabled(spark, odd_dir, small_blocks):
    with tuned(spark, {BROADCAST_VALUES: 0}):
        assert_tables_equal(
            datasets.apply_scaler(spark, odd_dir),
            run_sql(sql.render_definition("apply_scaler"), odd_dir),
        )


def test_correlation_is_numerically_stable_for_large_low_variance_values(spark):
    noise = np.random.default_rng(0).integers(0, 9, 50)
    bars = make_bars(
        spark, volumes=(5e8 + noise).tolist(), closes=(7e8 - noise).tolist()
    )
    assert feature_correlations(
        bars, ["volume", "close"]
    ).first().correlation == pytest.approx(-1, abs=1e-12)


def test_symbol_correlations_do_not_depend_on_tiling(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    tiled_df = symbol_correlations(load(spark, data_dir, "bars"), tile_symbols=12)
    assert_tables_equal(
        tiled_df, run_sql(sql.render_definition("symbol_correlations"), data_dir)
    )


def test_correlation_is_null_for_constant_returns(spark):
    doubling_bars = make_bars(spark, closes=[2.0**i for i in range(41)], symbol="A")
    oscillating_bars = make_bars(
        spark, closes=[1 + i % 3 for i in range(41)], symbol="B"
    )
    pairs = symbol_correlations(
        doubling_bars.union(oscillating_bars).union(
            make_bars(spark, closes=[5] * 41, symbol="C")
        )
    )
    assert sorted(pairs.collect()) == [
        ("A", "B", 40, None),
        ("A", "C", 40, None),
        ("B", "C", 40, None),
    ]


def prune_features_sequentially(data_dir: str) -> set[tuple]:
    features = run_sql(sql.render_definition("split_features"), data_dir).to_pandas()
    expected = set()
    for symbol, train in features[features.split == "train"].groupby("symbol"):
        selected = []
        for name in INPUTS:
            if train[name].std(ddof=0) <= 1e-9 * abs(train[name].mean()):
                expected.add((symbol, name, "constant", None))
            elif correlated := [
                other
                for other in selected
                if abs(train[name].corr(train[other])) > 0.95
            ]:
                expected.add((symbol, name, "redundant", correlated[0]))
            else:
                expected.add((symbol, name, "kept", None))
                selected.append(name)
    return expected


def test_pruning_keeps_first_of_highly_correlated_features(spark, odd_dir):
    expected = prune_features_sequentially(odd_dir)
    assert {status for _, _, status, _ in expected} == {"constant", "redundant", "kept"}
    assert set(datasets.prune_correlated_features(spark, odd_dir).collect()) == expected


def test_pruning_matches_reference_on_market_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert set(
        datasets.prune_correlated_features(spark, data_dir).collect()
    ) == prune_features_sequentially(data_dir)


def test_drift_approximates_exact_ks_statistic(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    features = (
        run_sql(sql.render_definition("split_features"), data_dir)
        .to_pandas()
        .groupby("symbol")
    )
    drift = datasets.feature_drift(spark, data_dir).collect()
    assert len(drift) == len(INPUTS) * (features.size() > 1).sum()
    for row in drift:
        group = features.get_group(row.symbol)
        # Treat values that differ only by rounding error as equal.
        values = group[row.feature].map(lambda value: float(f"{value:.9e}"))
        train = np.sort(values[group.split == "train"])
        held_out = np.sort(values[group.split != "train"])
        cdf_diffs = train.searchsorted(values, "right") / len(
            train
        ) - held_out.searchsorted(values, "right") / len(held_out)
        assert (row.train_rows, row.later_rows) == (len(train), len(held_out))
        assert row.drift == pytest.approx(abs(cdf_diffs).max(), abs=0.01), row


def test_volume_quantiles_are_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = "SELECT symbol, unnest([strftime(timestamp, '%Y'), 'all']) AS period, volume FROM bars"
    groups = (
        run_sql(f"{query} WHERE isfinite(volume)", data_dir)
        .to_pandas()
        .groupby(["symbol", "period"])
        .volume
    )
    quantiles = exploration.volume_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * groups.ngroups
    for row in quantiles:
        volumes = groups.get_group((row.symbol, row.period))
        assert row.bars == len(volumes)
        assert_approx_quantile(row.volume, volumes, row.percentile / 100)


def test_feed_health_approximates_exact_counts_and_delays(spark, odd_dir):
    query = f"""
        SELECT coalesce(exchange, 'unknown') AS exchange, CAST(received_at AS DATE) AS day, symbol, timestamp,
               (epoch_us(received_at) - epoch_us(timestamp) - 60000000) / 1e6 AS delay
        FROM ({sql.render_definition("timed_deliveries")}) LEFT JOIN markets USING (symbol)
    """
    groups = run_sql(query, odd_dir).to_pandas().groupby(["exchange", "day"])
    health = quality.feed_health(spark, odd_dir).collect()
    assert len(health) == groups.ngroups
    for row in health:
        group = groups.get_group((row.exchange, row.day))
        assert row.deliveries == len(group)
        assert row.distinct_candles == pytest.approx(
            len(group.drop_duplicates(["symbol", "timestamp"])), rel=0.02
        )
        assert_approx_quantile(row.delay_p50, group.delay, 0.5)
        assert_approx_quantile(row.delay_p99, group.delay, 0.99)
