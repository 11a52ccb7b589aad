"""Tests for the physical plan properties that keep jobs fast on large, skewed tables."""

import re

import pytest

from barflow.cli import jobs
from barflow.operators.blocks import Blocks
from barflow.operators.splits import pooled_split
from barflow.series import BY_SYMBOL
from barflow.sources.bar_files import write_bars_by_year
from barflow.sources.tables import load


def get_final_plan(df, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def plan_of(spark, data_root, small_blocks, capsys):
    return lambda name: get_final_plan(
        jobs()[name](spark, str(data_root / "sf0.01")), capsys
    )


def test_features_repartition_bars_once_by_symbol_and_block(plan_of):
    """Bars are shuffled once; the other shuffles move only one summary row per block."""
    (shuffle,) = re.findall(
        r"- Exchange (.*REPARTITION.*)", plan_of("extended_features")
    )
    assert re.match(r"hashpartitioning\(symbol#\d+, _block#", shuffle)


@pytest.mark.parametrize(
    "name", ["extended_features", "volume_ema", "on_balance_volume", "resample_bars"]
)
def test_later_passes_reuse_the_first_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan


def test_indicator_scan_prunes_unused_columns(plan_of):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of("rolling_volume_stats")
    )
    assert re.findall(r"(\w+)#", columns) == ["symbol", "timestamp", "volume"]


@pytest.mark.parametrize(
    "name", ["bars_since", "feed_discrepancies", "forecast_metrics"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_pooled_split_does_not_shuffle(spark, odd_dir, capsys):
    plan = get_final_plan(pooled_split(load(spark, odd_dir, "bars")), capsys)
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["extended_features", "on_balance_volume"])
def test_single_block_series_are_shuffled_once(spark, data_root, capsys, name):
    assert (
        get_final_plan(jobs()[name](spark, str(data_root / "sf0.01")), capsys).count(
            "Exchange"
        )
        == 1
    )


def test_block_partitioning_scans_input_once(spark, odd_dir, small_blocks):
    bars = load(spark, odd_dir, "bars")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    assert not Blocks.cut(
        bars.mapInArrow(count_rows, bars.schema), BY_SYMBOL, back=20
    ).unsplit
    assert rows_scanned.value == bars.count()


def test_chronological_split_uses_row_positions_with_one_shuffle(plan_of):
    plan = plan_of("chronological_split")
    assert len(re.findall(r"- Exchange", plan)) == 1 and re.search(
        r"CASE WHEN \(pos#", plan
    )
