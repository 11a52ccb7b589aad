"""Streaming jobs that maintain bar tables from pages, trades and revised candles."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, max_by

from barflow.functions.times import interval
from barflow.operators.bars import (
    BOUNDARY_TRADE_TYPE,
    BOUNDARY_TRADES,
    combine_bars,
    partial_bars,
    filter_valid_trades,
)
from barflow.operators.cleaning import cast_to_bar_schema
from barflow.operators.deliveries import (
    ARRIVAL,
    drop_out_of_order_bars,
    filter_after_cursor,
    cursors,
)
from barflow.operators.pages import first_candles, page_problems, parse_pages
from barflow.parallel import run_concurrently, spread
from barflow.schemas import (
    BARS_SCHEMA,
    FEED_BARS_SCHEMA,
    OHLCV,
    OHLCV_FIELDS,
    TRADES_SCHEMA,
)
from barflow.series import BY_FEED, BY_SYMBOL
from barflow.sources.batches import BatchTable
from barflow.sources.files import Location
from barflow.sources.tables import write_table
from barflow.streaming.runner import State, StreamJob

_FEED_FIELDS = "exchange string, symbol string, timeframe string"
_PAGE_ERRORS_SCHEMA = f"page_seq bigint, {_FEED_FIELDS}, status string, fetch_error string, usable_candles bigint, dropped_candles bigint"
_END_TRADE_FIELDS = ", ".join(
    f"{name} {BOUNDARY_TRADE_TYPE}" for name in BOUNDARY_TRADES
)


class CatchUpIngest(StreamJob):
    """Appends candles that are newer than their series' cursor. Pages must arrive in ``page_seq`` order."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.bars = BatchTable(folder / "streamed_bars", FEED_BARS_SCHEMA, BY_FEED)
        self.problems = BatchTable(folder / "page_problems", _PAGE_ERRORS_SCHEMA)
        self.cursors = State(
            folder / "cursors", f"{_FEED_FIELDS}, timestamp timestamp_ntz"
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        pages = write_table(parse_pages(spread(rows)), self.folder / "parsed_pages")

        def append_new_bars() -> None:
            previous_cursors = self.cursors.before(batch_id)
            new_bars = drop_out_of_order_bars(
                filter_after_cursor(first_candles(pages), previous_cursors, BY_FEED),
                BY_FEED,
                "page_seq",
            )
            written_bars = self.bars.write(new_bars.drop("page_seq"), batch_id)
            self.cursors.save(
                cursors(
                    previous_cursors.union(written_bars.select(*BY_FEED.row_key)),
                    BY_FEED,
                ),
                batch_id,
            )

        run_concurrently(
            rows.sparkSession,
            [
                append_new_bars,
                lambda: self.problems.write(page_problems(pages), batch_id),
            ],
        )

    def result(self) -> DataFrame:
        return self.bars.read()


class TradeBars(StreamJob):
    """Aggregates trades, which must arrive in ``received_at`` order, into bars.

    A bar is written on its first trade and upserted as more arrive. Trades later than ``lateness`` go to ``late_trades``.
    """

    def __init__(
        self,
        folder: Location,
        timeframe: str = "1m",
        lateness: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(folder)
        self.timeframe = timeframe
        self.lateness = lateness
        self.bars = BatchTable(
            folder / "trade_bars",
            f"{BARS_SCHEMA}, trade_count bigint, {_END_TRADE_FIELDS}",
        )
        self.late_trades = BatchTable(folder / "late_trades", TRADES_SCHEMA)
        self.recent = State(folder / "recent", f"{TRADES_SCHEMA}, is_new boolean")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        trades = self._unseen(filter_valid_trades(rows), batch_id)
        is_late = col("received_at") > col("timestamp") + interval(self.lateness)
        bar_updates = partial_bars(trades.where(~is_late), self.timeframe)
        writes = [
            lambda: self.bars.upsert(bar_updates, batch_id, combine_bars),
            lambda: self.late_trades.write(trades.where(is_late), batch_id),
        ]
        run_concurrently(rows.sparkSession, writes)

    def result(self) -> DataFrame:
        return self.bars.current().drop(*BOUNDARY_TRADES)

    def _unseen(self, trades: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate trades within this batch and against earlier batches.

        Duplicates share the original's ``received_at``, so only trades with the latest value need to be kept in state.
        """
        previous_trades = self.recent.before(batch_id)
        latest_trades = previous_trades.where(
            col("received_at") == previous_trades.agg(F.max("received_at")).scalar()
        )
        combined = latest_trades.withColumn("is_new", lit(False)).unionByName(
            trades.withColumn("is_new", lit(True))
        )
        deduplicated = combined.groupBy(*trades.columns).agg(
            bool_and("is_new").alias("is_new")
        )
        return self.recent.save(deduplicated, batch_id).where("is_new").drop("is_new")


class LatestCandles(StreamJob):
    """Maintains each candle's latest version and delivery count. Deliveries may be out of order or arbitrarily late."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        schema = f"symbol string, timestamp timestamp_ntz, {ARRIVAL} bigint, {OHLCV_FIELDS}, deliveries bigint"
        self.candles = BatchTable(folder / "candles", schema)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        candle_updates = _aggregate_latest_deliveries(
            cast_to_bar_schema(rows).withColumn("deliveries", lit(1))
        )
        self.candles.upsert(candle_updates, batch_id, _aggregate_latest_deliveries)

    def result(self) -> DataFrame:
        return self.candles.current()


def _aggregate_latest_deliveries(versions: DataFrame) -> DataFrame:
    latest_values = (max_by(name, ARRIVAL).alias(name) for name in (ARRIVAL, *OHLCV))
    return versions.groupBy(*BY_SYMBOL.row_key).agg(
        *latest_values, F.sum("deliveries").alias("deliveries")
    )
