"""Test the bar store and feature table shared by all jobs."""

import shutil

import pytest
from pyspark.sql.functions import lit

from barflow.operators.features import build_features
from barflow.plans import datasets, features, ingest, sql
from barflow.schemas import BARS_SCHEMA
from barflow.sources.batches import TOMBSTONE, BatchTable
from barflow.sources.feature_store import FeatureStore, read_features
from tests.compare import assert_tables_equal
from tests.market_data import (
    make_bars,
    collect_in_time_order,
    minute,
    table,
    write_tables,
)

KEY_COLUMNS = ["symbol", "timestamp"]


def make_bar(hour, close=1.0, volume=1.0, symbol="A"):
    return symbol, minute(60 * hour), 1.0, 1.0, 1.0, close, volume


def count_scanned_rows(rows) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    rows.collect()
    return sum_scan_rows(rows._jdf.queryExecution().executedPlan())


def test_compaction_bounds_batch_count_and_preserves_updates_and_deletes(spark, folder):
    store = BatchTable(folder, BARS_SCHEMA, fan_in=2)
    store.append(table(spark, [make_bar(0), make_bar(1), make_bar(2)], BARS_SCHEMA))
    for version in range(1, 7):
        store.append(table(spark, [make_bar(0, close=version)], BARS_SCHEMA))
        if version == 3:
            store.append(
                table(spark, [make_bar(1)], BARS_SCHEMA).withColumn(
                    TOMBSTONE, lit(True)
                )
            )
    assert store.batches() == [3, 5, 6, 7]
    assert collect_in_time_order(store.current(), "close") == [6, 1]
    assert collect_in_time_order(store.changes(after=0), "close") == [6]
    store.replace(table(spark, [make_bar(5, close=9)], BARS_SCHEMA))
    assert collect_in_time_order(store.current(), "close") == [9]


def test_old_and_recent_changes_scan_only_affected_days(spark, folder):
    store = BatchTable(folder, BARS_SCHEMA)
    for day in range(6):
        store.append(
            table(
                spark, [make_bar(24 * day + hour) for hour in range(24)], BARS_SCHEMA
            ).coalesce(1)
        )
    assert (
        count_scanned_rows(
            store.on_days_of(table(spark, [make_bar(3), make_bar(24 * 5)], BARS_SCHEMA))
        )
        == 48
    )
    assert (
        count_scanned_rows(
            store.after(table(spark, [make_bar(24 * 5), ("new", None)], BARS_SCHEMA))
        )
        <= 48
    )


def test_incremental_refresh_with_upserts_and_deletes_matches_full_recompute(
    spark, folder
):
    bar_store = ingest.bar_store(folder)
    feature_store = FeatureStore(folder)
    history = [
        make_bar(i, close=1 + i % 7, volume=1 + i % 3 if i else 1e100)
        for i in range(1000)
    ]
    steps = [
        ([*history, *(make_bar(i, symbol="idle") for i in range(60))], 976 + 36),
        (
            [
                *(make_bar(i) for i in range(1001, 1010)),
                *(make_bar(i, symbol="new") for i in range(30)),
            ],
            9 + 6,
        ),
        ([make_bar(1000, close=5), make_bar(900, volume=None)], None),
        ([make_bar(1010)], 1),
    ]
    for rows, expected_count in steps:
        bar_store.append(table(spark, rows, BARS_SCHEMA))
        written_df = feature_store.refresh(bar_store)
        assert expected_count is None or written_df.count() == expected_count
        assert_tables_equal(
            read_features(folder), build_features(bar_store.current()), rtol=1e-12
        )


def test_feature_table_in_data_dir_is_used_only_when_features_dir_is_set(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", bars=make_bars(spark, volumes=[1.0] * 30).collect()
    )
    features.build_features(spark, data_dir, data_dir)
    extended_data_dir = write_tables(
        tmp_path / "longer", bars=make_bars(spark, volumes=[1.0] * 40).collect()
    )
    shutil.copy(f"{extended_data_dir}/bars.parquet", data_dir)
    assert datasets.chronological_split(spark, data_dir).count() == 16
    assert (
        datasets.chronological_split(spark, data_dir, features_dir=data_dir).count()
        == 6
    )
