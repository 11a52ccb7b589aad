"""Ordered computation over series of any length.

A window partitioned by symbol processes a whole series in one task. ``Blocks`` avoids this skew by splitting long
series into blocks of whole days, each with its own window partition, so they are distributed across the cluster.

* Bounded operations (lags, leads, rolling frames) read overlap rows: days replicated from neighbouring blocks.
* Cumulative operations (running sums, forward fills, recurrences) run within each block. One summary row per
  block is then accumulated along the series and joined back, reusing the blocks' existing partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from barflow.functions.scalar import column, is_not_null, quote_identifier
from barflow.functions.times import day_of
from barflow.functions.windows import so_far
from barflow.operators.lookups import broadcast_or_materialize
from barflow.parallel import task_count
from barflow.schemas import extend_schema
from barflow.series import Series
from barflow.settings import BLOCK_ROWS

_BLOCK = "_block"
_OWNED = "_owned"
# True if the row is not replicated to any later block.
_LAST_COPY = "_last_copy"
_DAY_START = "_day_start"
_MINUTES_PER_DAY = 1440

Columns = Mapping[str, Column | str]
Arrays = dict[str, np.ndarray]


class Recurrence(Protocol):
    """A computation over a series whose state can be advanced across a whole block from a compact block summary."""

    def start(self) -> np.ndarray:
        """Return the initial state, before the first row."""

    def summarise(self, *columns: np.ndarray) -> np.ndarray:
        """Summarise a block's state transition, independent of the incoming state."""

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        """Return the state after applying a block's summary."""

    def resume(self, state: np.ndarray, *columns: np.ndarray) -> Arrays:
        """Compute the results for a block's rows from its incoming state."""


@dataclass(frozen=True)
class Blocks:
    """The rows of a table, partitioned into blocks of bounded size.

    ``unshuffled`` holds the columns that are available without a shuffle, and ``unsplit`` is true if no series
    needed splitting.
    """

    rows: DataFrame
    unshuffled: DataFrame
    series: Series
    unsplit: bool = False

    @classmethod
    def cut(
        cls, df: DataFrame, series: Series, back: int = 0, ahead: int = 0
    ) -> "Blocks":
        """Split series into overlapping blocks so each row can read ``back`` preceding and ``ahead`` following rows.

        Overlap is measured in rows, so it spans time gaps of any length. The input is scanned once up front to count
        rows; if it is expensive to compute, materialize it first.
        """
        spark = df.sparkSession
        block_rows = BLOCK_ROWS.of(spark)
        daily_counts = broadcast_or_materialize(
            df.groupBy(*series.keys, day_of(series.time).alias("_day")).count()
        )
        lengths = daily_counts.groupBy(*series.keys).agg(F.sum("count").alias("count"))
        max_length, total_rows = lengths.agg(F.max("count"), F.sum("count")).first()
        num_tasks = task_count(spark, total_rows or 0)
        if (max_length or 0) <= block_rows:
            unsplit_flags = dict.fromkeys((_OWNED, _LAST_COPY), lit(True))
            rows = df.withColumns(
                {_BLOCK: lit(0), **unsplit_flags, _DAY_START: lit(0).cast("bigint")}
            )
            return cls(
                rows.repartition(num_tasks, *series.keys) if series.keys else rows,
                rows,
                series,
                unsplit=True,
            )

        assignments = broadcast_or_materialize(
            _assign_days_to_blocks(daily_counts, series, block_rows, back, ahead)
        )
        flags = {
            _OWNED: F.col(_BLOCK) == F.col("_home"),
            _LAST_COPY: F.col(_BLOCK) == F.col("_last"),
        }
        # Filter nulls here: the prefix aggregate join would infer the filter on one side only, preventing shuffle reuse.
        rows = (
            df.where(is_not_null(*series.row_key))
            .withColumn("_day", day_of(series.time))
            .join(assignments, [*series.keys, "_day"], "left")
            .fillna(0, ["_home", "_first", "_last", _DAY_START])
            .withColumn(_BLOCK, explode(sequence("_first", "_last")))
            .withColumns(flags)
            .select(*df.columns, _BLOCK, *flags, _DAY_START)
        )
        return cls(rows.repartition(num_tasks, *series.keys, _BLOCK), rows, series)

    @classmethod
    def by_calendar(cls, df: DataFrame, series: Series) -> "Blocks":
        """Split series into fixed date ranges without counting rows. Only cumulative operations are supported."""
        block_days = max(1, BLOCK_ROWS.of(df.sparkSession) // _MINUTES_PER_DAY)
        rows = df.withColumns(
            {
                _BLOCK: floor(unix_date(day_of(series.time)) / block_days),
                _OWNED: lit(True),
            }
        )
        return cls(rows, rows, series)

    @property
    def window(self) -> WindowSpec:
        """A time-ordered window over each block, for expressions that stay within the overlap given to ``cut``."""
        return Window.partitionBy(*self._partition).orderBy(self.series.time)

    @property
    def position(self) -> Column:
        """The zero-based index of a row within its whole series."""
        return (
            F.min(_DAY_START).over(so_far(self.window))
            + row_number().over(self.window)
            - 1
        )

    def with_columns(self, columns: Mapping[str, Column]) -> "Blocks":
        return replace(
            self,
            rows=self.rows.withColumns(dict(columns)),
            unshuffled=self.unshuffled.drop(*columns),
        )

    def drop(self, *names: str) -> "Blocks":
        return replace(self, rows=self.rows.drop(*names))

    def where(self, condition: Column) -> "Blocks":
        """Filter rows. Overlap rows are filtered too, so only cumulative operations are valid afterwards."""
        return replace(
            self, rows=self.rows.where(condition), unshuffled=self.unshuffled.select()
        )

    def without_reach(self) -> "Blocks":
        """Drop the overlap rows. Call this after the operations that read them."""
        return self.where(F.col(_OWNED)).with_columns({_LAST_COPY: lit(True)})

    def running_sum(self, columns: Columns, backward: bool = False) -> "Blocks":
        """Add cumulative sums from the start of the series, or from its end if ``backward``. Nulls are skipped."""
        return self._accumulate(
            columns,
            lambda value, _: F.sum(value),
            lambda a, b: coalesce(a + b, a, b),
            backward,
        )

    def running_min(self, columns: Columns, backward: bool = False) -> "Blocks":
        return self._accumulate(columns, lambda value, _: F.min(value), least, backward)

    def running_max(self, columns: Columns, backward: bool = False) -> "Blocks":
        return self._accumulate(
            columns, lambda value, _: F.max(value), greatest, backward
        )

    def forward_fill(self, columns: Columns) -> "Blocks":
        """Forward-fill with the last non-null value, with no lookback limit."""

        def last_non_null(value: Column, order: Column) -> Column:
            return max_by(value, when(value.isNotNull(), order))

        return self._accumulate(
            columns, last_non_null, lambda earlier, later: coalesce(later, earlier)
        )

    def with_arrays(self, compute: Callable[..., Arrays], *inputs: str) -> "Blocks":
        """Add the double columns that ``compute`` returns for each block.

        It receives ``inputs`` as time-ordered arrays and returns arrays of the same length. Nulls map to NaN and back.
        Spark does not preserve partitioning here, so a window after this step triggers another shuffle.
        """
        time_col = self.series.time

        def transform_block(block: pa.Table) -> pa.Table:
            block = block.sort_by(time_col)
            return _append_columns(block, compute(*_to_numpy_arrays(block, inputs)))

        schema = self._schema_with(compute(*(np.zeros(1) for _ in inputs)))
        return replace(self, rows=self._grouped.applyInArrow(transform_block, schema))

    def with_recurrence(
        self, recurrence: Recurrence, *inputs: str, seed: Sequence[str] = ()
    ) -> "Blocks":
        """Like ``with_arrays``, but apply a recurrence over each whole series, propagating state between blocks.

        The ``seed`` columns provide the initial state if they are not null on the first row of a series.
        """
        time_col = self.series.time
        partition_cols = self._partition

        def get_initial_state(seeds: Sequence[np.ndarray]) -> np.ndarray:
            return (
                np.array([col[0] for col in seeds])
                if seeds and not np.isnan(seeds[0][0])
                else recurrence.start()
            )

        def compute_series(*columns: np.ndarray) -> Arrays:
            return recurrence.resume(
                get_initial_state(columns[len(inputs) :]), *columns[: len(inputs)]
            )

        if self.unsplit:
            return self.with_arrays(compute_series, *inputs, *seed)

        def summarise_block(block: pa.Table) -> pa.Table:
            block = block.sort_by(time_col)
            # The next block starts with copies of this block's last days, so exclude those from the summary.
            summary = recurrence.summarise(
                *_to_numpy_arrays(block.filter(block[_LAST_COPY]), inputs)
            )
            arrays = [
                pa.array([summary]),
                pa.array([get_initial_state(_to_numpy_arrays(block, seed))]),
            ]
            return pa.table(
                [*block.select(partition_cols)[:1].columns, *arrays],
                [*partition_cols, "summary", "state"],
            )

        def propagate_state(blocks: pa.Table) -> pa.Table:
            blocks = blocks.sort_by(_BLOCK)
            summaries, seeds = _to_numpy_arrays(blocks, ["summary", "state"])
            states = accumulate(summaries[:-1], recurrence.advance, initial=seeds[0])
            return blocks.drop_columns("state").append_column(
                "state", pa.array(list(states))
            )

        def resume_block(block: pa.Table, incoming: pa.Table) -> pa.Table:
            block = block.sort_by(time_col)
            return _append_columns(
                block,
                recurrence.resume(
                    incoming["state"].to_numpy()[0], *_to_numpy_arrays(block, inputs)
                ),
            )

        summary_schema = extend_schema(
            self.rows.schema,
            partition_cols,
            "summary array<double>, state array<double>",
        )
        summaries = self._grouped.applyInArrow(summarise_block, summary_schema)
        states = summaries.groupBy(*self.series.keys).applyInArrow(
            propagate_state, summary_schema
        )
        schema = self._schema_with(
            recurrence.resume(recurrence.start(), *(np.zeros(1) for _ in inputs))
        )
        return replace(
            self,
            rows=self._grouped.cogroup(states.groupBy(*partition_cols)).applyInArrow(
                resume_block, schema
            ),
        )

    def merge(self) -> DataFrame:
        """Return a plain DataFrame without overlap rows or block metadata columns."""
        return self.rows.where(_OWNED).drop(_BLOCK, _OWNED, _LAST_COPY, _DAY_START)

    @property
    def _partition(self) -> list[str]:
        return [*self.series.keys, _BLOCK]

    @property
    def _grouped(self) -> GroupedData:
        return self.rows.drop(_DAY_START).groupBy(*self._partition)

    def _schema_with(self, new_columns: Arrays) -> StructType:
        fields = ", ".join(f"{quote_identifier(name)} double" for name in new_columns)
        return extend_schema(
            self.rows.schema, self.rows.drop(_DAY_START).columns, fields
        )

    def _accumulate(
        self,
        columns: Columns,
        aggregate: Callable[[Column, Column], Column],
        combine: Callable[[Column, Column], Column],
        backward: bool = False,
    ) -> "Blocks":
        direction = desc if backward else asc
        time_col = F.col(self.series.time)
        agg_exprs = {
            name: aggregate(column(value), time_col) for name, value in columns.items()
        }
        block_window = so_far(
            Window.partitionBy(*self._partition).orderBy(direction(time_col))
        )
        owned = replace(self, rows=self.rows.where(_OWNED))
        local = owned.with_columns(
            {name: expr.over(block_window) for name, expr in agg_exprs.items()}
        )
        if self.unsplit:
            return local

        use_unshuffled = all(
            isinstance(value, str) and value in self.unshuffled.columns
            for value in columns.values()
        )
        prior_blocks = so_far(
            Window.partitionBy(*self.series.keys).orderBy(direction(_BLOCK)),
            inclusive=False,
        )
        prefix = struct(
            *(
                aggregate(F.col(name), F.col(_BLOCK)).over(prior_blocks).alias(name)
                for name in columns
            )
        )
        prefix_aggregates = (
            (self.unshuffled.where(_OWNED) if use_unshuffled else owned.rows)
            .groupBy(*self._partition)
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .select(*self._partition, prefix.alias("_carried"))
        )
        combined = {
            name: combine(F.col("_carried")[name], F.col(name)) for name in columns
        }
        joined = local.rows.join(
            prefix_aggregates, self._partition, "left"
        ).withColumns(combined)
        return replace(local, rows=joined.select(*local.rows.columns))


def _to_numpy_arrays(block: pa.Table, names: Sequence[str]) -> list[np.ndarray]:
    return [block[name].to_numpy() for name in names]


def _append_columns(block: pa.Table, new_columns: Arrays) -> pa.Table:
    for name, values in new_columns.items():
        block = block.append_column(name, pa.array(values, from_pandas=True))
    return block


def _assign_days_to_blocks(
    daily_counts: DataFrame, series: Series, block_rows: int, back: int, ahead: int
) -> DataFrame:
    """Map each day of a long series to its owning block and the first and last blocks that need its rows."""
    by_series = Window.partitionBy(*series.keys)
    lookahead_window = by_series.orderBy(_DAY_START).rangeBetween(
        Window.unboundedPreceding, -ahead
    )
    lookback_window = by_series.orderBy(desc("_day_end")).rangeBetween(
        Window.unboundedPreceding, -back
    )
    return (
        daily_counts.withColumn(
            "_day_end", F.sum("count").over(so_far(by_series.orderBy("_day")))
        )
        .withColumns(
            {
                _DAY_START: F.col("_day_end") - F.col("count"),
                "_length": F.sum("count").over(by_series),
            }
        )
        .where(F.col("_length") > block_rows)
        .withColumn(
            "_home",
            dense_rank().over(by_series.orderBy(floor(F.col(_DAY_START) / block_rows))),
        )
        .select(
            *series.keys,
            "_day",
            _DAY_START,
            "_home",
            coalesce(F.max("_home").over(lookahead_window), lit(1)).alias("_first"),
            coalesce(
                F.min("_home").over(lookback_window), F.max("_home").over(by_series)
            ).alias("_last"),
        )
    )
