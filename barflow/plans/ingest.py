"""Jobs that ingest pages, candles and trades into bar tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from barflow.operators import bars, deliveries, pages, slices
from barflow.operators.cleaning import cast_to_bar_schema
from barflow.operators.markets import with_exchange
from barflow.operators.quality import profile_table
from barflow.parallel import run_concurrently, spread
from barflow.schemas import BARS_SCHEMA, OHLCV
from barflow.series import BY_FEED, BY_SYMBOL
from barflow.sources import bar_files
from barflow.sources.batches import BatchTable
from barflow.sources.files import Location
from barflow.sources.reports import publish
from barflow.sources.tables import input_location, load
from barflow.sources.workspace import materialize, output_folder

__all__ = [
    "audit_pages",
    "backfill_bars",
    "bars_since",
    "build_bars",
    "consolidate_bars",
    "decode_pages",
    "dedup_candles",
    "export_bars_csv",
    "incremental_bars",
    "ingest_bars",
    "resample_bars",
    "upsert_bar_revisions",
    "write_bars_by_year",
]

FEED_FOLDER = "feed_bars"


def parsed_pages(raw_pages: DataFrame) -> DataFrame:
    return materialize(pages.parse_pages(spread(raw_pages)))


def store_pages(raw_pages: DataFrame, out: Location) -> DataFrame:
    """Write bars from raw pages to ``<out>/feed_bars``, publish page and bar reports, and return the stored table."""
    parsed = parsed_pages(raw_pages)
    actions = [
        lambda: bar_files.write_bars(pages.ingest_bars(parsed), out / FEED_FOLDER),
        lambda: publish(out, page_problems=pages.page_problems(parsed)),
    ]
    stored_bars, _ = run_concurrently(out.spark, actions)
    publish(out, stored_bars=profile_table(stored_bars.drop("series_name"), BY_FEED))
    return stored_bars


def bar_store(out: Location) -> BatchTable:
    """Return the store in ``<out>/bars``, keyed by symbol and minute and shared by all jobs that modify bars."""
    return BatchTable(out / "bars", BARS_SCHEMA)


def get_or_create_bar_store(out: Location, data_dir: str) -> BatchTable:
    """Return the ``bar_store``, seeding it from the ``bars`` input table if it does not exist yet."""
    store = bar_store(out)
    if not store.batches():
        store.append(load_bars(out.spark, data_dir))
    return store


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``bars`` input table, falling back to the current snapshot of the bar store in ``data_dir``."""
    store = bar_store(Location(spark, str(data_dir)))
    use_store = not input_location(spark, data_dir, "bars").exists() and store.batches()
    return store.current() if use_store else load(spark, data_dir, "bars")


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw candles that have a timestamp, cast to the bar schema."""
    return cast_to_bar_schema(load(spark, data_dir, "raw_candles"))


def ingest_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw candle pages as bars, partitioned by exchange, symbol and timeframe.

    Candles are deduplicated, keeping the first occurrence. Stored series absent from the pages are left unchanged.
    """
    return store_pages(
        load(spark, data_dir, "candle_pages"),
        output_folder(spark, out_dir, "ingest_bars"),
    )


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid candle from the pages, including duplicates."""
    return pages.decode_pages(spread(load(spark, data_dir, "candle_pages")))


def audit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's parse status, coverage and number of new bars."""
    return pages.audit_pages(
        materialize(pages.inspect_pages(spread(load(spark, data_dir, "candle_pages"))))
    )


def dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candles, keeping the first delivery and flagging those that were later revised."""
    return deliveries.summarise_deliveries(load_deliveries(spark, data_dir))


def incremental_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append candles newer than their symbol's latest stored bar and return the appended rows."""
    store = get_or_create_bar_store(
        output_folder(spark, out_dir, "incremental_bars"), data_dir
    )
    return store.append(
        deliveries.incremental_bars(store.current(), load_deliveries(spark, data_dir))
    )


def backfill_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing candles regardless of age and return all stored bars with an ``origin`` column."""
    store = get_or_create_bar_store(
        output_folder(spark, out_dir, "backfill_bars"), data_dir
    )
    store.append(
        deliveries.find_new_bars(store.current(), load_deliveries(spark, data_dir))
    )
    changes = deliveries.with_origin(store.initial(), store.changes(after=0))
    return deliveries.upsert_rows(
        store.initial().withColumn("origin", lit("stored")), materialize(changes)
    )


def upsert_bar_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest complete delivery of each candle and return all stored bars with an ``action`` column."""
    store = get_or_create_bar_store(
        output_folder(spark, out_dir, "upsert_bar_revisions"), data_dir
    )
    store.append(
        deliveries.find_changed_bars(store.current(), load_deliveries(spark, data_dir))
    )
    changes = deliveries.with_upsert_action(store.initial(), store.changes(after=0))
    return deliveries.upsert_rows(
        store.initial().withColumn("action", lit("unchanged")), materialize(changes)
    )


def consolidate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sources in priority order: stored bars, latest feed deliveries, then bars built from trades."""
    sources = {
        "stored": load(spark, data_dir, "bars"),
        "feed": deliveries.dedup_bars(load_deliveries(spark, data_dir), keep="last"),
        "trades": bars.build_bars(load(spark, data_dir, "trades")),
    }
    batches = (
        df.select(*BY_SYMBOL.row_key, *OHLCV, lit(name).alias("source"))
        for name, df in sources.items()
    )
    return deliveries.dedup_bars(
        deliveries.union_batches(*batches), arrival=("batch_seq",)
    ).drop("batch_seq")


def bars_since(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one page of bars per symbol from a start time, with the cursor for the next page."""
    return slices.bars_since(load(spark, data_dir, "bars"), **options)


def build_bars(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate trades into one-minute bars."""
    return bars.build_bars(load(spark, data_dir, "trades"), **options)


def resample_bars(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Resample one-minute bars to five-minute, hourly and daily bars."""
    return bars.resample_bars(load(spark, data_dir, "bars"), **options)


def export_bars_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the bars as CSV partitioned by symbol, then read them back and return the result."""
    csv_dir = output_folder(spark, out_dir, "export_bars_csv") / "csv"
    bar_files.write_bars_csv(load(spark, data_dir, "bars"), csv_dir)
    return bar_files.read_bars_csv(csv_dir)


def write_bars_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the bars partitioned by exchange, symbol, timeframe and year, and summarise each partition."""
    history = with_exchange(
        load(spark, data_dir, "bars"), load(spark, data_dir, "markets")
    )
    table_dir = output_folder(spark, out_dir, "write_bars_by_year") / "bars_by_year"
    return (
        bar_files.write_bars_by_year(
            history.withColumn("timeframe", lit("1m")), table_dir
        )
        .groupBy(*bar_files.YEAR_PARTITION_COLUMNS)
        .agg(
            count("*").alias("bars"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
