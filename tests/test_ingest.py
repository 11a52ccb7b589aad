"""Tests for ingesting candle pages and archives, and for safely updating stored bars."""

from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from barflow.functions.times import from_epoch_ms, timeframe_length, to_epoch_ms
from barflow.operators.bars import resample_bars
from barflow.operators.cleaning import cast_to_bar_schema
from barflow.plans import ingest, quality
from barflow.schemas import BARS_SCHEMA, OHLCV, OHLCV_FIELDS
from barflow.sources.archive import (
    read_series_files,
    symbol_from_file_name,
    symbol_from_folder,
)
from barflow.sources.batches import BatchTable
from barflow.sources.tables import MissingInputError, SchemaMismatchError, load
from tests.compare import assert_tables_equal
from tests.market_data import (
    make_bars,
    make_candle,
    epoch_ms,
    collect_in_time_order,
    minute,
    page,
    table,
    write_tables,
)

# Synthetic payloads, most of them intentionally malformed.
PAYLOAD_STATUSES = {
    "[[60000,1,2,0.5,1.5,3]]": "ok",
    " [ [ 60000 , 1e0,\n2.0E+0, 5e-1, null, -3 ] ]\t": "ok",
    "[[]]": "ok",
    "[ ]": "empty",
    None: "failed",
    "": "unreadable",
    "null": "unreadable",
    "[1,2]": "unreadable",
    "[[60000,1,2,3,4,5],null]": "unreadable",
    '[[60000,"1",2,3,4,5]]': "unreadable",
    "[[60000,NaN,2,3,4,5]]": "unreadable",
    "[[60000,true,2,3,4,5]]": "unreadable",
    "[[60000,[1],2,3,4,5]]": "unreadable",
    "[[60000,1,2,3,4,5],[120000,01,2,3,4,5]]": "unreadable",
    "[[60000,1,2,3,4,5],[120000,1.,2,3,4,5]]": "unreadable",
    "[[60000,1,2,3,4,5],[120000,+1,2,3,4,5]]": "unreadable",
    "[[60000,1,2,3,4,5],[120000,nul,2,3,4,5]]": "unreadable",
    "[[60000,1,2,3,4,5],[120000,1 2,3,4,5]]": "unreadable",
    "[[60000,1,2,3,4,5],]": "unreadable",
    "[[60000,1,2,3,4,5][120000,1,2,3,4,5]]": "unreadable",
    "[[60000,1,2,3,4,5],[120000,1": "unreadable",
    "[[60000,1,2,3,4,5]] trailing": "unreadable",
    "[[60000,1,2,3,4,5]][]": "unreadable",
}


def test_partition_paths_are_ascii_and_symbol_filter_prunes_partitions(
    spark, tmp_path, folder
):
    pages = [page(1, [make_candle(0)], "霧/A+B"), page(2, [make_candle(0)], "AAA/BBB")]
    stored_df = ingest.ingest_bars(
        spark, write_tables(tmp_path / "in", candle_pages=pages), folder.path
    )
    assert all(path.name.isascii() for path in tmp_path.rglob("*"))
    for pruned_file in tmp_path.glob("feed_bars/*/symbol=AAA%2FBBB/*/*.parquet"):
        pruned_file.write_text("corrupted on purpose, so that reading it would fail")
    assert [
        row.series_name for row in stored_df.where(col("symbol") == "霧/A+B").collect()
    ] == ["霧_A+B_1m"]


def test_overwriting_year_partition_preserves_other_partitions(spark, tmp_path, folder):
    def write_and_list_partitions(dir_name, minutes):
        bars = [("AAA/BBB", minute(offset), 1, 1, 1, 1, 1) for offset in minutes]
        partitions = ingest.write_bars_by_year(
            spark, write_tables(tmp_path / dir_name, bars=bars, markets=[]), folder.path
        )
        return sorted(partitions.select("exchange", "year", "bars").collect())

    assert write_and_list_partitions("both", [-2, -1, 0]) == [
        ("unknown", 2021, 2),
        ("unknown", 2022, 1),
    ]
    assert write_and_list_partitions("one", [5, 6, 7]) == [
        ("unknown", 2021, 2),
        ("unknown", 2022, 3),
    ]


def test_csv_export_is_lossless_and_idempotent(spark, tmp_path, folder):
    extremes = (5e-324, 1.7976931348623157e308, 0.1 + 0.2, -1e-17, 2e23)
    bars = [("A/B:C", minute(0), *extremes), ("1", minute(1), *[None] * 5)]
    data_dir = write_tables(tmp_path / "in", bars=bars)
    ingest.export_bars_csv(spark, data_dir, folder.path)
    assert_tables_equal(
        ingest.export_bars_csv(spark, data_dir, folder.path),
        table(spark, bars, BARS_SCHEMA),
        rtol=0,
        atol=0,
    )


def test_incremental_load_is_idempotent(spark, odd_dir, folder):
    assert ingest.incremental_bars(spark, odd_dir, folder.path).count() > 0
    assert ingest.incremental_bars(spark, odd_dir, folder.path).count() == 0


@pytest.mark.parametrize("merge", [ingest.backfill_bars, ingest.upsert_bar_revisions])
def test_merge_is_idempotent(spark, odd_dir, folder, merge):
    first_result = merge(spark, odd_dir, folder.path).toArrow()
    assert_tables_equal(
        merge(spark, odd_dir, folder.path), first_result, rtol=0, atol=0
    )


def test_uncommitted_batch_is_ignored_and_overwritten(spark, folder):
    batch_table = BatchTable(folder, BARS_SCHEMA)
    batch_table.append(make_bars(spark, closes=[1, 1]))
    no_marker_writer = make_bars(spark, closes=[9, 9, 9]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet((folder / "batch=1").path)
    assert collect_in_time_order(batch_table.current(), "close") == [1, 1]
    batch_table.append(make_bars(spark, closes=[2]))
    assert batch_table.batches() == [0, 1]
    assert collect_in_time_order(batch_table.current(), "close") == [2, 1]


def test_every_bar_is_either_valid_or_quarantined(spark, odd_dir, folder):
    quarantined_df = quality.validate_bars(spark, odd_dir, folder.path).select(
        "symbol", "timestamp"
    )
    valid_df = spark.read.parquet((folder / "sound").path).select("symbol", "timestamp")
    assert_tables_equal(
        valid_df.union(quarantined_df),
        load(spark, odd_dir, "bars").select("symbol", "timestamp"),
    )


def test_validation_raises_on_schema_mismatch(spark, folder):
    bars = make_bars(spark, volumes=[1]).drop("low").withColumn("volume", lit("1"))
    bars.write.parquet((folder / "bars.parquet").path)
    with pytest.raises(
        SchemaMismatchError,
        match="low should be double but is absent; volume .* is string",
    ):
        quality.validate_bars(spark, folder.path)


def test_reads_pandas_archive_and_parses_symbols_from_paths(
    spark, tmp_path, folder, capsys
):
    index = pd.date_range("2022-03-13 01:58", periods=5, freq="min", name="timestamp")
    symbols = ["AAA/BBB", "A.A/B:C", ".IDX/A:B", ".X/copy-Y", "霧 %2F+/="]
    for symbol in symbols:
        partition_dir = tmp_path / f"symbol={quote(symbol, safe='')}"
        partition_dir.mkdir()
        pdf = pd.DataFrame({name: range(5) for name in OHLCV}, index, dtype=float)
        pdf.to_parquet(
            partition_dir / f"{symbol.replace('/', '_')}_1m.parquet", row_group_size=2
        )
    expected = [
        (symbol, time.to_pydatetime(), *[i] * 5)
        for symbol in symbols
        for i, time in enumerate(index)
    ]
    for symbol_parser in (symbol_from_folder, symbol_from_file_name):
        assert_tables_equal(
            read_series_files(folder, symbol_parser).drop("file_name"),
            table(spark, expected, BARS_SCHEMA),
        )
    read_series_files(folder).explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "Arrow" not in plan and "Python" not in plan
    with pytest.raises(MissingInputError, match="archive"):
        read_series_files(folder / "nowhere")


def test_timestamps_ignore_session_time_zone(spark):
    # This time falls in the daylight saving gap of the test session's time zone.
    dst_gap_time = datetime(2022, 3, 13, 2, 30)
    values_by_type = {
        "bigint": epoch_ms(dst_gap_time),
        "timestamp": dst_gap_time.replace(tzinfo=timezone.utc),
        "timestamp_ntz": dst_gap_time,
    }
    for data_type, time in values_by_type.items():
        candles = table(
            spark,
            [("A", time), ("A", None)],
            f"symbol string, timestamp {data_type}, {OHLCV_FIELDS}",
        )
        assert collect_in_time_order(cast_to_bar_schema(candles), "timestamp") == [
            dst_gap_time
        ]
    assert (
        spark.range(1).select(to_epoch_ms(from_epoch_ms(lit(4102444799999)))).first()[0]
        == 4102444799999
    )


def test_resamples_non_divisible_timeframes_and_rejects_unknown_timeframe(spark):
    resampled_df = resample_bars(
        make_bars(spark, closes=list(range(6))), ["6m", "2m", "3m"]
    ).orderBy("timeframe", "timestamp")
    assert resampled_df.select("open", "close").collect() == [
        (0, 1),
        (2, 3),
        (4, 5),
        (0, 2),
        (3, 5),
        (0, 5),
    ]
    with pytest.raises(ValueError, match="Unknown timeframe"):
        timeframe_length("1 month")
