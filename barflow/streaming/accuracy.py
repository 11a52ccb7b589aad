"""Monitor forecast accuracy by joining forecasts to the bars that later settle them.

A stream-stream join needs a time bound, but the bar that determines an outcome may arrive months after the forecast.
Instead, the job stores each forecast and each resolved outcome once, and a micro-batch reads the other side of the
join only for the days it touches. State is limited to the last few bars per symbol, however far either stream leads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from barflow.functions.metrics import predicted_class
from barflow.functions.times import day_of
from barflow.operators.deliveries import get_matching_stored_rows
from barflow.operators.evaluation import latest_forecasts
from barflow.operators.features import LABEL, DEFAULT_FEATURE_SPEC
from barflow.operators.labels import outcomes
from barflow.parallel import run_concurrently
from barflow.schemas import FORECASTS_SCHEMA
from barflow.series import BY_STRATEGY, BY_SYMBOL, Series
from barflow.sources.batches import BatchTable
from barflow.sources.files import Location
from barflow.streaming.runner import State, StreamJob

_BAR_COLUMNS = ("symbol", "timestamp", "close")
_FORECAST_COLUMNS = ("forecast_id", "model", "symbol", "timestamp", "probability")
_OUTCOMES_SCHEMA = f"symbol string, timestamp timestamp_ntz, {LABEL} bigint"
_DAILY_ACCURACY_SCHEMA = (
    "model string, day date, settled bigint, hits bigint, accuracy double"
)


def union_forecasts_and_bars(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Union both streams as input for ``ForecastAccuracy``. Bars must be in time order; either stream may lead."""
    return forecasts.select(*_FORECAST_COLUMNS).unionByName(
        bars.select(*_BAR_COLUMNS), allowMissingColumns=True
    )


class ForecastAccuracy(StreamJob):
    """Maintains counts of settled and correct forecasts per model and day."""

    def __init__(
        self, folder: Location, horizon: int = DEFAULT_FEATURE_SPEC.horizon
    ) -> None:
        super().__init__(folder)
        self.horizon = horizon
        self.recent = State(
            folder / "recent", f"{_OUTCOMES_SCHEMA}, close double, decided boolean"
        )
        self.outcomes = BatchTable(folder / "outcomes", _OUTCOMES_SCHEMA)
        self.forecasts = BatchTable(folder / "forecasts", FORECASTS_SCHEMA, BY_STRATEGY)
        self.daily = BatchTable(
            folder / "daily", _DAILY_ACCURACY_SCHEMA, Series(("model",), "day")
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        is_forecast = col("model").isNotNull()
        incoming_forecasts = latest_forecasts(
            rows.where(is_forecast).select(*_FORECAST_COLUMNS)
        )
        steps = [
            lambda: self.forecasts.upsert(
                incoming_forecasts, batch_id, latest_forecasts
            ),
            lambda: self._decide(
                rows.where(~is_forecast).select(*_BAR_COLUMNS), batch_id
            ),
        ]
        upserted, new_outcomes = run_concurrently(rows.sparkSession, steps)

        # When a settled forecast is replaced, retract its contribution to the counts.
        replaced = get_matching_stored_rows(
            self.forecasts.on_days_of(upserted, before=batch_id), upserted, BY_STRATEGY
        )
        revisions = _with_settled_weight(upserted, 1).unionByName(
            _with_settled_weight(replaced, -1)
        )
        forecast_deltas = _compute_forecast_hits(
            revisions, self.outcomes.on_days_of(upserted, before=batch_id)
        )
        outcome_deltas = _compute_forecast_hits(
            _with_settled_weight(self.forecasts.on_days_of(new_outcomes), 1),
            new_outcomes,
        )
        self.daily.upsert(
            _aggregate_daily_totals(forecast_deltas.union(outcome_deltas)),
            batch_id,
            _aggregate_daily_totals,
        )

    def result(self) -> DataFrame:
        return self.daily.current()

    def _decide(self, bars: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the outcomes resolved by ``bars``."""
        pending_bars = (
            self.recent.before(batch_id).where(~col("decided")).select(*_BAR_COLUMNS)
        )
        recent_outcomes = self.recent.save(
            outcomes(pending_bars.union(bars), self.horizon), batch_id
        )
        self.outcomes.compact(before=batch_id)
        return self.outcomes.write(
            recent_outcomes.where(col(LABEL).isNotNull()).select(
                *BY_SYMBOL.row_key, LABEL
            ),
            batch_id,
        )


def _with_settled_weight(forecasts: DataFrame, weight: int) -> DataFrame:
    return forecasts.withColumn("settled", lit(weight))


def _compute_forecast_hits(
    forecasts: DataFrame, resolved_outcomes: DataFrame
) -> DataFrame:
    hits = col("settled") * (predicted_class() == col(LABEL)).cast("int")
    joined = forecasts.join(resolved_outcomes, BY_SYMBOL.time_order)
    return joined.select(
        "model", day_of("timestamp").alias("day"), "settled", hits.alias("hits")
    )


def _aggregate_daily_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("model", "day").agg(
        F.sum("settled").alias("settled"), F.sum("hits").alias("hits")
    )
    return totals.withColumn("accuracy", try_divide("hits", "settled"))
