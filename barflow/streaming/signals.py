"""Streaming time series jobs: features, model scores, paper trades and spike alerts.

Each job keeps a tail of the last two dozen bars per symbol with their EMA state, prepends it to the next micro-batch,
and runs the batch operator on the combined rows. Symbols without new bars are skipped.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barflow.models.scoring import predict, predict_proba
from barflow.operators.backtest import with_cost
from barflow.operators.cleaning import cast_to_bar_schema
from barflow.operators.deliveries import (
    ARRIVAL,
    CURSOR,
    filter_after_cursor,
    joining_candles,
    with_cursor,
)
from barflow.operators.features import (
    EMA_STATE,
    LABEL_TIME,
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
    build_features,
    build_unlabelled_features,
    feature_schema,
    get_tails_with_state,
)
from barflow.operators.indicators import volume_spikes
from barflow.operators.kill_switch import DAILY_LOSS_LIMIT, apply_daily_loss_limit
from barflow.operators.slices import latest_rows
from barflow.parallel import run_concurrently
from barflow.schemas import BARS_SCHEMA, OHLCV
from barflow.series import BY_STRATEGY, BY_SYMBOL
from barflow.sources.batches import BatchTable
from barflow.sources.files import Location
from barflow.sources.tables import write_table
from barflow.streaming.runner import State, StreamJob

_VOLUMES_SCHEMA = "symbol string, timestamp timestamp_ntz, volume double"
_TAILS_SCHEMA = ", ".join([BARS_SCHEMA, *(f"{name} double" for name in EMA_STATE)])
_PAPER_TRADES_SCHEMA = (
    "model string, symbol string, timestamp timestamp_ntz, probability double, halted boolean, position int, held int, "
    "market_return double, net_return double, log_equity double"
)
_TRADE_STATE_COLUMNS = ("close", "cost", "day_return")


class _BarStream(StreamJob):
    """Appends rows derived from bars. Each symbol's bars must be in time order across batches, but not within one."""

    def __init__(
        self, folder: Location, output: BatchTable, spec: FeatureSpec, tail_rows: int
    ) -> None:
        super().__init__(folder)
        self.output = output
        self.spec = spec
        self.tail_rows = tail_rows
        self.tails = State(folder / "tails", _TAILS_SCHEMA)

    @abstractmethod
    def derive(self, combined_bars: DataFrame, tails: DataFrame) -> DataFrame:
        """Compute output rows for ``combined_bars``, excluding those already emitted for the prepended ``tails``."""

    def process(self, rows: DataFrame, batch_id: int) -> None:
        tails = self.tails.before(batch_id)
        combined_bars, inactive_tails = _prepend_tails(tails, rows)
        writes = [
            lambda: self.output.write(self.derive(combined_bars, tails), batch_id),
            lambda: self.tails.save(
                get_tails_with_state(
                    combined_bars, self.tail_rows, self.spec
                ).unionByName(inactive_tails),
                batch_id,
            ),
        ]
        run_concurrently(rows.sparkSession, writes)

    def result(self) -> DataFrame:
        return self.output.read()


class LiveFeatures(_BarStream):
    """Appends each labelled feature row as soon as the bar that determines its label arrives."""

    def __init__(
        self, folder: Location, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
    ) -> None:
        output = BatchTable(folder / "features", feature_schema(spec))
        super().__init__(folder, output, spec, spec.look_back + spec.horizon)

    def derive(self, combined_bars: DataFrame, tails: DataFrame) -> DataFrame:
        features = with_cursor(
            build_features(combined_bars, self.spec, label_time=True), tails
        )
        return features.where(
            col(CURSOR).isNull() | (col(LABEL_TIME) > col(CURSOR))
        ).drop(CURSOR, LABEL_TIME)


class LiveScores(_BarStream):
    """Scores each bar with every model in the batch in which the bar arrives."""

    def __init__(
        self,
        folder: Location,
        models: DataFrame,
        spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    ) -> None:
        schema = "model string, symbol string, timestamp timestamp_ntz, probability double, prediction bigint"
        super().__init__(
            folder, BatchTable(folder / "signals", schema), spec, spec.look_back
        )
        self.models = models

    def derive(self, combined_bars: DataFrame, tails: DataFrame) -> DataFrame:
        return predict(
            filter_after_cursor(
                build_unlabelled_features(combined_bars, self.spec), tails
            ),
            self.models,
            ["symbol", "timestamp"],
        )


class PaperTrading(StreamJob):
    """Appends each model's position and net return per candle, halting it when it hits the daily loss limit.

    As with ``SpikeAlerts``, candles must arrive in ``arrival_seq`` order and extend each symbol's ``history``.
    """

    def __init__(
        self,
        folder: Location,
        history: DataFrame,
        models: DataFrame,
        markets: DataFrame,
        loss_limit: float = DAILY_LOSS_LIMIT,
        spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    ) -> None:
        super().__init__(folder)
        self.history = history
        self.models = models
        self.markets = markets
        self.loss_limit, self.spec = loss_limit, spec
        self.tails = State(folder / "tails", _TAILS_SCHEMA)
        self.books = State(
            folder / "books",
            ", ".join(
                [
                    _PAPER_TRADES_SCHEMA,
                    *(f"{name} double" for name in _TRADE_STATE_COLUMNS),
                ]
            ),
        )
        self.trades = BatchTable(
            folder / "paper_trades", _PAPER_TRADES_SCHEMA, BY_STRATEGY
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        def get_tails(bars: DataFrame) -> DataFrame:
            return get_tails_with_state(bars, self.spec.look_back, self.spec)

        tails = (
            self.tails.before(batch_id)
            if batch_id
            else self.tails.save(get_tails(self.history), batch_id - 1)
        )
        new_candles = joining_candles(tails, cast_to_bar_schema(rows)).select(
            *BY_SYMBOL.row_key, *OHLCV
        )
        combined_bars, inactive_tails = _prepend_tails(
            tails, write_table(new_candles, self.folder / "joining")
        )
        steps = [
            lambda: self._trade(
                filter_after_cursor(
                    build_unlabelled_features(combined_bars, self.spec), tails
                ),
                batch_id,
            ),
            lambda: self.tails.save(
                get_tails(combined_bars).unionByName(inactive_tails), batch_id
            ),
        ]
        run_concurrently(rows.sparkSession, steps)

    def result(self) -> DataFrame:
        return self.trades.read()

    def _trade(self, features: DataFrame, batch_id: int) -> None:
        scored = predict_proba(
            features.where(col("close") > 0), self.models, [*BY_SYMBOL.row_key, "close"]
        )
        signals = write_table(with_cost(scored, self.markets), self.folder / "scored")
        previous_state = self.books.before(batch_id)
        new_trades = self.trades.write(
            apply_daily_loss_limit(signals, previous_state, self.loss_limit), batch_id
        )
        self.books.save(
            latest_rows(previous_state.unionByName(new_trades), 1, BY_STRATEGY),
            batch_id,
        )


class SpikeAlerts(StreamJob):
    """Emits an alert for each volume spike. Candles must arrive in ``arrival_seq`` order.

    Each symbol's series is seeded from ``history``, and a candle is appended only if it is newer than every row in it.
    """

    def __init__(
        self,
        folder: Location,
        history: DataFrame,
        spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    ) -> None:
        super().__init__(folder)
        self.history = history.select("symbol", "timestamp", "volume")
        self.spec = spec
        self.recent = State(folder / "recent", f"{_VOLUMES_SCHEMA}, is_new boolean")
        self.alerts = BatchTable(
            folder / "alerts",
            f"{_VOLUMES_SCHEMA}, volume_ma_spike double, volume_std_spike double",
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        previous_bars = self.recent.before(batch_id) if batch_id else self.history
        candles = cast_to_bar_schema(rows).select(ARRIVAL, *self.history.columns)
        new_candles = (
            joining_candles(previous_bars, candles)
            .drop(ARRIVAL)
            .withColumn("is_new", lit(True))
        )
        tails = latest_rows(previous_bars, self.spec.spike_bars).withColumn(
            "is_new", lit(False)
        )
        combined_bars = self.recent.save(tails.unionByName(new_candles), batch_id)
        self.alerts.write(
            volume_spikes(combined_bars, self.spec).where("is_new").drop("is_new"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _prepend_tails(tails: DataFrame, bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the new bars with their symbols' tails prepended, and the tails of symbols without new bars."""
    active_tails, inactive_tails = (
        tails.join(bars.select("symbol").distinct(), "symbol", how)
        for how in ("left_semi", "left_anti")
    )
    return active_tails.unionByName(bars, allowMissingColumns=True), inactive_tails
