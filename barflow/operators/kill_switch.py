"""Trading on signals with a daily loss limit."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from barflow.operators.backtest import compute_market_returns
from barflow.operators.blocks import Arrays
from barflow.series import BY_STRATEGY, Series

DAILY_LOSS_LIMIT = 0.02

_STATE_COLUMNS = ("halted", "day_return", "log_equity")


def apply_daily_loss_limit(
    signals: DataFrame,
    state_df: DataFrame,
    loss_limit: float = DAILY_LOSS_LIMIT,
    threshold: float = 0.5,
    series: Series = BY_STRATEGY,
) -> DataFrame:
    """Like ``signal_returns``, but go flat for the rest of a UTC day once its loss exceeds ``loss_limit``.

    Adds the ``halted`` flag, plus ``day_return`` and ``log_equity``, the daily and all-time cumulative returns.
    ``state_df`` holds each strategy's last output row from a previous call, from which trading resumes.
    """
    state_cols = {f"_{name}": col(name).cast("double") for name in _STATE_COLUMNS}
    seed_df = state_df.withColumns(state_cols).select(*signals.columns, *state_cols)
    input_cols = {
        "_day": unix_date(col(series.time).cast("date")),
        "_wanted": (col("probability") > threshold).cast("double"),
    }
    return (
        compute_market_returns(
            signals.unionByName(seed_df, allowMissingColumns=True), series
        )
        .without_reach()
        .with_columns(input_cols)
        .with_recurrence(
            _TradingRecurrence(loss_limit),
            *input_cols,
            "market_return",
            "cost",
            *state_cols,
        )
        .merge()
        .where(col("_halted").isNull())
        .select(
            *signals.columns,
            col("halted").cast("boolean"),
            *(col(name).cast("int") for name in ("position", "held")),
            "market_return",
            "net_return",
            "day_return",
            "log_equity",
        )
    )


@dataclass(frozen=True)
class _TradingRecurrence:
    """A ``Recurrence`` whose state is the position and log equity.

    Blocks contain whole days, so a block's returns depend only on whether it starts flat or long. Its summary stores
    the result for both cases.
    """

    loss_limit: float

    def start(self) -> np.ndarray:
        return np.zeros(2)

    def summarise(self, *columns: np.ndarray) -> np.ndarray:
        results = (
            self.resume(np.array([position, 0.0]), *columns) for position in (0.0, 1.0)
        )
        return np.array(
            [
                result[name][-1]
                for result in results
                for name in ("position", "log_equity")
            ]
        )

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        return summary.reshape(2, 2)[int(state[0])] + [0, state[1]]

    def resume(
        self, state: np.ndarray, day: np.ndarray, *columns: np.ndarray
    ) -> Arrays:
        daily_results, (position, equity) = [], state
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(day)) + 1), len(day)]):
            daily_results.append(
                self._trade_day(
                    position, equity, *(column[start:end] for column in columns)
                )
            )
            position = daily_results[-1]["position"][-1]
            equity = daily_results[-1]["log_equity"][-1]
        return {
            name: np.concatenate([result[name] for result in daily_results])
            for name in daily_results[0]
        }

    def _trade_day(
        self, opening_position: float, equity: float, *columns: np.ndarray
    ) -> Arrays:
        """Simulate one trading day. A leading seed row from a previous call summarises the day up to that row."""
        (
            target_position,
            market_return,
            cost,
            seed_halted,
            seed_day_return,
            seed_equity,
        ) = columns
        is_seed = ~np.isnan(seed_halted)

        def compute_returns(position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            held = np.append(opening_position, position[:-1])
            return held, np.where(
                is_seed,
                seed_day_return,
                held * market_return + abs(position - held) * np.log(1 - cost),
            )

        held, net_return = compute_returns(target_position)
        limit_breached = (
            held * market_return + np.append(0, net_return.cumsum()[:-1])
            < -self.loss_limit
        )
        halted = np.maximum.accumulate(np.where(is_seed, seed_halted, limit_breached))
        held, net_return = compute_returns(position := target_position * (1 - halted))
        opening_equity = seed_equity[0] - seed_day_return[0] if is_seed[0] else equity
        totals = {
            "day_return": net_return.cumsum(),
            "log_equity": opening_equity + net_return.cumsum(),
        }
        return {
            "halted": halted,
            "position": position,
            "held": held,
            "net_return": net_return,
            **totals,
        }
