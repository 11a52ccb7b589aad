"""Crash-safe tables that are updated in atomic batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, attrgetter, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from barflow.functions.times import day_of
from barflow.operators.deliveries import dedup_bars, get_matching_stored_rows
from barflow.operators.lookups import join_summary
from barflow.schemas import extend_schema
from barflow.series import BY_SYMBOL, Series
from barflow.sources.files import Location
from barflow.sources.tables import empty_table, is_complete, read_table, write_table

# Delete marker: writing a row with this column set to true deletes its key.
TOMBSTONE = "_removed"

_BATCH = "batch"
_DAY = "_day"
# Subfolder per level: uncompacted batches (the table root), three compaction levels, and full-table overwrites.
_COMPACTION_LEVELS = (None, "merged_1", "merged_2", "merged_3", "whole")
# Number of earliest-starting series that get their own predicate, so one old start does not widen the scan for all.
_EARLY_SERIES = 32


class _Part(NamedTuple):
    level: int
    batch: int


@dataclass(frozen=True)
class BatchTable:
    """A single-writer Parquet table with one numbered folder per batch.

    Appending files to a plain Parquet folder is not atomic, and overwriting it risks data loss. Here a batch is
    committed only once Spark has marked its folder complete, a retried batch overwrites its own folder, and earlier
    batches are immutable. A row is updated by writing its key again in a later batch.

    Every ``fan_in`` batches are compacted into one folder, which readers use instead; the originals are retained as
    a change log. Spark pushes down Parquet filters on dates but not on ``timestamp_ntz``, so rows also store a date.
    """

    location: Location
    schema: str | StructType
    series: Series = BY_SYMBOL
    fan_in: int = 16

    @classmethod
    def open(
        cls, location: Location, series: Series = BY_SYMBOL, error_hint: str = ""
    ) -> "BatchTable":
        """Open an existing table, inferring its schema from the stored files."""
        table = cls(location, "", series)
        first_part_df = read_table(
            table._folder(next(iter(table._parts()), _Part(0, -1))), advice=error_hint
        )
        return cls(location, first_part_df.drop(_DAY, TOMBSTONE).schema, series)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the batch IDs of the table's active parts. A compacted part has the ID of its last batch."""
        return [part.batch for part in self._parts(before)]

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write rows as the given batch and return them read back from storage."""
        return self._write(rows, _Part(0, batch_id))

    def append(self, rows: DataFrame) -> DataFrame:
        """Write rows as the next batch. Keys must be unique within the batch."""
        self.compact()
        return self.write(rows, max(self.batches(), default=-1) + 1)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``rows``."""
        snapshot_level = len(_COMPACTION_LEVELS) - 1
        last_part = [_Part(0, -1), *self._parts()][-1]
        return self._write(
            rows,
            _Part(
                snapshot_level, last_part.batch + (last_part.level != snapshot_level)
            ),
        )

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge the changes with existing rows of the same keys using ``merge_fn``, and write the given batch."""
        self.compact(before=batch_id)
        if self.batches(before=batch_id):
            existing_df = get_matching_stored_rows(
                self._on_days_of(changes, batch_id), changes, self.series
            )
            changes = merge_fn(
                changes.unionByName(self._visible(self._newest(existing_df)))
            )
        return self.write(changes, batch_id)

    def compact(self, before: int | None = None) -> None:
        """Merge each level with at least ``fan_in`` parts into one part at the next level. Requires unique keys."""
        for level in range(len(_COMPACTION_LEVELS) - 2):
            parts = [part for part in self._parts(before) if part.level == level]
            if len(parts) < self.fan_in:
                return
            self._write(
                self._newest(self._read(parts)).drop(_BATCH),
                _Part(level + 1, parts[-1].batch),
            )

    def read(self) -> DataFrame:
        """Read the table without deduplicating. Only valid if no key has been written twice."""
        return self._visible(self._read(self._parts()))

    def current(self) -> DataFrame:
        """Return the latest version of every row."""
        return self._current(lit(True))

    def initial(self) -> DataFrame:
        """Return the rows of the first batch."""
        return self._visible(self._read([_Part(0, 0)]))

    def changes(self, after: int) -> DataFrame:
        """Return the latest version of each row written after the given batch."""
        new_parts = [
            _Part(0, batch_id) for batch_id in self._complete(0) if batch_id > after
        ]
        return self._visible(self._newest(self._read(new_parts)))

    def on_days_of(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return the table's rows for the dates in ``rows``. Predicate pushdown skips the other dates."""
        return self._visible(self._newest(self._on_days_of(rows, before)))

    def after(self, cursors: DataFrame) -> DataFrame:
        """For each series in ``cursors``, return the rows after its timestamp, or all rows if that is null."""
        keys = self.series.keys
        time_col = self.series.time
        earliest_cursors = (
            cursors.select(*keys, day_of(time_col).alias(_DAY))
            .orderBy(_DAY)
            .take(_EARLY_SERIES + 1)
        )
        date_filters = [
            lit(True) if row[_DAY] is None else col(_DAY) >= row[_DAY]
            for row in earliest_cursors
        ]
        series_filters = [
            reduce(and_, (col(key) == row[key] for key in keys), date_filter)
            for row, date_filter in zip(earliest_cursors, date_filters)
        ]
        rows = self._current(
            reduce(
                or_,
                series_filters[:_EARLY_SERIES] + date_filters[_EARLY_SERIES:],
                lit(False),
            )
        )
        joined_df = join_summary(
            rows, cursors.select(*keys, col(time_col).alias("_start")), keys
        )
        return joined_df.where(
            col("_start").isNull() | (col(time_col) > col("_start"))
        ).select(*rows.columns)

    def _current(self, predicate: Column) -> DataFrame:
        """Return the latest matching rows. The oldest part is usually the largest, so it skips the aggregation."""
        parts = self._parts()
        base_df, delta_df = (
            self._read(subset).where(predicate) for subset in (parts[:1], parts[1:])
        )
        if len(parts) <= 1:
            return self._visible(base_df)
        return self._visible(
            self._newest(delta_df).unionByName(
                base_df.join(delta_df, self.series.time_order, "left_anti")
            )
        )

    def _on_days_of(self, rows: DataFrame, before: int | None) -> DataFrame:
        parts = self._parts(before)
        days = (
            rows.select(day_of(self.series.time)).distinct().collect() if parts else []
        )
        return self._read(parts).where(col(_DAY).isin([day for (day,) in days]))

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the active parts (those not superseded by a compaction or overwrite), oldest first."""
        parts, names = [], self.location.names()
        for level in (
            level
            for level in reversed(range(len(_COMPACTION_LEVELS)))
            if not level or _COMPACTION_LEVELS[level] in names
        ):
            last_covered_id = parts[-1].batch if parts else -1
            batch_ids = (
                batch_id
                for batch_id in self._complete(level)
                if before is None or batch_id < before
            )
            parts += [
                _Part(level, batch_id)
                for batch_id in batch_ids
                if batch_id > last_covered_id
            ]
        return parts

    def _complete(self, level: int) -> list[int]:
        """Return a level's committed batch IDs. Only its last folder can be partially written."""
        prefix = f"{_BATCH}="
        names = self._level(level).names()
        batch_ids = sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        return (
            batch_ids
            if not batch_ids or is_complete(self._folder(_Part(level, batch_ids[-1])))
            else batch_ids[:-1]
        )

    def _level(self, level: int) -> Location:
        return self.location / _COMPACTION_LEVELS[level] if level else self.location

    def _folder(self, part: _Part) -> Location:
        return self._level(part.level) / f"{_BATCH}={part.batch}"

    def _write(self, rows: DataFrame, part: _Part) -> DataFrame:
        output_df = (
            rows.withColumn(_DAY, day_of(self.series.time))
            if self.series.time in rows.columns
            else rows
        )
        return write_table(output_df, self._folder(part)).drop(_DAY)

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        data_schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        schema = extend_schema(
            data_schema,
            data_schema.names,
            f"{_DAY} date, {TOMBSTONE} boolean, {_BATCH} int",
        )

        def read_level(level: int, level_parts: Sequence[_Part]) -> DataFrame:
            reader = self.location.spark.read.schema(schema).option(
                "basePath", self._level(level).path
            )
            return reader.parquet(*(self._folder(part).path for part in level_parts))

        level_dfs = [
            read_level(level, list(level_parts))
            for level, level_parts in groupby(parts, attrgetter("level"))
        ]
        return (
            reduce(DataFrame.union, level_dfs)
            if level_dfs
            else empty_table(self.location.spark, schema)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return dedup_bars(versions, self.series, arrival=(_BATCH,), keep="last")

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.where(~col(TOMBSTONE).eqNullSafe(True)).drop(
            _DAY, TOMBSTONE, _BATCH
        )
