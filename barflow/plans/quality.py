"""Data quality jobs that validate and repair stored bars and monitor the live feed."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import quality
from barflow.operators.cleaning import drop_incomplete
from barflow.operators.indicators import minute_returns
from barflow.operators.markets import with_exchange
from barflow.operators.slices import head
from barflow.parallel import run_concurrently
from barflow.plans.ingest import load_deliveries
from barflow.schemas import BARS_SCHEMA
from barflow.sources.tables import (
    check_schema,
    input_location,
    load,
    read_table,
    write_table,
)
from barflow.sources.workspace import materialize, output_folder

__all__ = [
    "bar_gaps",
    "complete_bars",
    "feed_discrepancies",
    "feed_health",
    "fill_short_gaps",
    "preview_bars",
    "price_outliers",
    "profile_bars",
    "validate_bars",
]


def profile_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series: row count, time range and column completeness."""
    return quality.profile_table(load(spark, data_dir, "bars"))


def preview_bars(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the five earliest bars across all series."""
    return head(load(spark, data_dir, "bars"), **options)


def complete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bars whose OHLCV values are all finite, for tools that cannot handle missing values."""
    return drop_incomplete(load(spark, data_dir, "bars"))


def validate_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid bars, quarantine invalid ones, and return the quarantined rows with their rejection reasons."""
    check_schema(read_table(input_location(spark, data_dir, "bars")), BARS_SCHEMA)
    out = output_folder(spark, out_dir, "validate_bars")
    valid, rejected = quality.validate_bars(load(spark, data_dir, "bars"))
    writes = [
        lambda: write_table(valid, out / "sound"),
        lambda: write_table(rejected, out / "quarantine"),
    ]
    _, quarantine = run_concurrently(spark, writes)
    return quarantine


def bar_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the gaps in each series and the requests needed to backfill them."""
    return quality.bar_gaps(load(spark, data_dir, "bars"), **options)


def fill_short_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fill gaps of up to five minutes with flat bars, so that row offsets match elapsed time."""
    return quality.fill_short_gaps(load(spark, data_dir, "bars"), **options)


def price_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect suspect prices: one-minute returns that are extreme outliers for their market."""
    return quality.price_outliers(
        materialize(minute_returns(load(spark, data_dir, "bars"))), **options
    )


def feed_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that differ between the live feed and the stored bars."""
    return quality.feed_discrepancies(
        load(spark, data_dir, "bars"), load_deliveries(spark, data_dir)
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live feed's candle count and delivery latency per exchange and day."""
    return quality.feed_health(
        with_exchange(
            load_deliveries(spark, data_dir), load(spark, data_dir, "markets")
        )
    )
