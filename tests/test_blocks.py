"""Tests that partitioning series into blocks changes only where rows are computed, not the result."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    row_number,
)

from barflow.functions.windows import lead, previous
from barflow.operators.blocks import Blocks
from barflow.operators.lookups import join_summary
from barflow.operators.ranks import exact_quantiles
from barflow.series import BY_SYMBOL, Series
from barflow.settings import BLOCK_ROWS, BROADCAST_VALUES
from tests.compare import tuned
from tests.market_data import make_bars, minute, table


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    seed=st.integers(0, 1000),
    block_rows=st.integers(1, 25),
    back=st.integers(0, 40),
    ahead=st.integers(0, 40),
)
def test_block_results_match_unpartitioned_series(spark, seed, block_rows, back, ahead):
    rng = np.random.default_rng(seed)
    times = np.cumsum(rng.choice([1, 1, 1, 700, 90_000], 120))
    values = [None if rng.random() < 0.5 else int(rng.integers(-9, 9)) for _ in times]
    df = table(
        spark,
        [(minute(t), v) for t, v in zip(times, values)][::-1],
        "timestamp timestamp_ntz, v bigint",
    )
    with tuned(spark, {BLOCK_ROWS: block_rows}):
        blocks = Blocks.cut(df, Series(keys=()), back, ahead)
    offset_columns = {
        "lag": previous("v", blocks.window, back),
        "lead": lead("v", blocks.window, ahead),
    }
    blocks = blocks.with_columns(
        {**offset_columns, "pos": blocks.position, "known": coalesce("v", lit(0))}
    )
    actual = (
        blocks.running_sum({"total": "known"})
        .forward_fill({"filled": "v"})
        .merge()
        .toArrow()
        .sort_by("timestamp")
    )

    assert actual["pos"].to_pylist() == list(range(120))
    assert actual["lag"].to_pylist() == ([None] * back + values)[:120]
    assert actual["lead"].to_pylist() == values[ahead:] + [None] * ahead
    assert actual["total"].to_pylist() == list(accumulate(v or 0 for v in values))
    assert actual["filled"].to_pylist() == list(
        accumulate(values, lambda last, v: last if v is None else v)
    )


def test_window_partitions_stay_near_block_size_for_long_series(spark):
    with tuned(spark, {BLOCK_ROWS: 500}):
        blocks = Blocks.cut(
            make_bars(spark, volumes=[1.0] * 6000, step=60), BY_SYMBOL, back=20, ahead=5
        )
    numbered_df = blocks.rows.withColumn("place", row_number().over(blocks.window))
    max_partition_rows, total_rows = numbered_df.agg(F.max("place"), count("*")).first()
    assert max_partition_rows <= 500 + 3 * 24
    assert total_rows < 6000 * 1.1


@pytest.mark.parametrize("how, unmatched", [("inner", 0), ("left", 1000)])
def test_join_summary_matches_hot_and_rare_keys_above_broadcast_threshold(
    spark, how, unmatched
):
    df = spark.range(-6000, 12_000).select(greatest("id", lit(0)).alias("key"))
    summary = spark.range(11_000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    with tuned(spark, {BROADCAST_VALUES: 100}):
        joined_df = join_summary(df, summary, ["key"], how)
    counts = joined_df.agg(
        count_if(col("twice") == 2 * col("key")), count_if(col("twice").isNull())
    )
    assert tuple(counts.first()) == (17_000, unmatched)


def test_exact_quantiles_of_tied_close_and_signed_values(spark, small_blocks):
    rng = np.random.default_rng(3)
    groups = {
        "tied": np.append(np.zeros(300), rng.normal(size=201)),
        "close": 1 + rng.random(400) * 1e-7,
        "wide": rng.normal(size=100) * 10.0 ** rng.integers(-200, 200, 100),
        "single": np.array([-4.0]),
    }
    df = table(
        spark,
        [(name, v) for name, values in groups.items() for v in values],
        "name string, v double",
    )
    probabilities = {"least": 0.0, "low": 0.05, "median": 0.5, "greatest": 1.0}
    actual = {
        name: quantiles
        for name, *quantiles in exact_quantiles(
            df, ["name"], "v", probabilities
        ).collect()
    }
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, list(probabilities.values())), rtol=1e-13
        )
