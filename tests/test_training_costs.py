"""Test the aggregation, shuffle and storage costs that determine whether training scales to long histories."""

import gc

import numpy as np
import pytest
from pyspark.sql.functions import col, randn, when
from barflow.plans import chain
from tests.market_data import epoch_ms, page, make_predictable_bars, write_tables

INPUTS = ["x", "noise"]
FAST_TRAINING_PARAMS = {"rounds": 3, "max_depth": 2}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed dataset with one long series and five short ones."""
    row_id = col("id")
    return spark.range(0, 4000, 1, 2).select(
        when(row_id < 3000, "LONG")
        .otherwise((row_id % 5).cast("string"))
        .alias("symbol"),
        row_id.alias("timestamp"),
        *(randn(seed).alias(name) for seed, name in zip((10, 20), INPUTS)),
        (randn(10) > randn(30)).cast("bigint").alias("target"),
        when(row_id % 7 > 0, "train").otherwise("val").alias("split"),
    )


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory) -> str:
    bars = make_predictable_bars({"AAA/BBB": 224})
    pages = [page(1, [[epoch_ms(timestamp), *ohlcv] for _, timestamp, *ohlcv in bars])]
    return write_tables(
        tmp_path_factory.mktemp("market"), bars=bars, candle_pages=pages
    )


def test_pipeline_computes_pooled_split_once(spark, market_dir, monkeypatch):
    original_split = chain.pooled_split
    split_calls = []
    monkeypatch.setattr(
        chain,
        "pooled_split",
        lambda df, **kwargs: split_calls.append(1) or original_split(df, **kwargs),
    )
    (counts,) = chain.pages_to_model(spark, market_dir, rounds=1, max_depth=1).collect()
    assert len(split_calls) == 1 and (
        counts.train_rows,
        counts.val_rows,
        counts.test_rows,
    ) == (140, 30, 30)
