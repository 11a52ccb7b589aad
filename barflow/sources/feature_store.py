"""The persisted feature table, refreshed incrementally to stay in sync with a bar store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, size, sort_array, struct

from barflow.operators.deliveries import (
    filter_after_cursor,
    is_after_cursor,
    with_cursor,
)
from barflow.operators.features import (
    EMA_STATE,
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
    build_features,
    feature_schema,
)
from barflow.operators.lookups import join_summary, broadcast_or_materialize
from barflow.operators.slices import latest_rows
from barflow.series import BY_SYMBOL, Series
from barflow.sources.batches import TOMBSTONE, BatchTable
from barflow.sources.files import Location
from barflow.sources.tables import (
    SchemaMismatchError,
    is_complete,
    read_table,
    write_table,
)
from barflow.sources.workspace import materialize

_FOLDER = "features"
_KEYS = list(BY_SYMBOL.keys)


def read_features(folder: Location, series: Series = BY_SYMBOL) -> DataFrame:
    """Read the feature table from a job's output folder."""
    error_hint = "Build the feature table first, with the job build_features or refresh_features."
    return BatchTable.open(folder / _FOLDER, series, error_hint).current()


def replace_features(
    features: DataFrame, folder: Location, series: Series = BY_SYMBOL
) -> DataFrame:
    """Overwrite the feature table in ``folder`` and return the rows read back from storage."""
    return BatchTable(folder / _FOLDER, features.schema, series).replace(features)


@dataclass(frozen=True)
class FeatureStore:
    """Incrementally refreshes a feature table, recomputing each symbol from just before its earliest changed bar.

    Every feature row stores the EMA, so the computation can resume exactly from any row. Each refresh writes a
    bookmark: the last processed bar batch ID and each symbol's trailing feature rows. Without a bookmark, such as
    after a crash, all rows are recomputed and diffed against the table.
    """

    folder: Location
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC

    @property
    def table(self) -> BatchTable:
        return BatchTable(self.folder / _FOLDER, feature_schema(self.spec))

    def refresh(self, bars: BatchTable) -> DataFrame:
        """Insert, update and delete feature rows to match the current bars. Return the inserted and updated rows."""
        table = self.table
        latest_batch_id = bars.batches()[-1]
        if (
            table.batches()
            and read_features(self.folder).columns != table.read().columns
        ):
            raise SchemaMismatchError(
                f"The feature table in {self.folder} was built with other features."
            )
        if bookmark := self._bookmark():
            written_df, tails = self._catch_up(bars, *bookmark)
        else:
            computed_df = build_features(bars.current(), self.spec)
            written_df = table.append(
                _compute_changes(computed_df, table.current())
                if table.batches()
                else computed_df
            )
            tails = self._tails(table.current())
        write_table(tails, self._bookmarks / f"{table.batches()[-1]}-{latest_batch_id}")
        return (
            written_df.where(~col(TOMBSTONE)).drop(TOMBSTONE)
            if TOMBSTONE in written_df.columns
            else written_df
        )

    @property
    def _bookmarks(self) -> Location:
        return self.table.location / "bookmarks"

    @property
    def _tail_rows(self) -> int:
        """Number of rows to retain per symbol: an EMA seed row, the lookback rows, and rows whose label may change."""
        return 1 + self.spec.look_back + self.spec.horizon

    def _bookmark(self) -> tuple[int, DataFrame] | None:
        prefix = f"{max(self.table.batches(), default=-1)}-"
        for name in self._bookmarks.names():
            if name.startswith(prefix) and is_complete(self._bookmarks / name):
                return int(name.removeprefix(prefix)), read_table(
                    self._bookmarks / name
                )
        return None

    def _tails(self, features: DataFrame) -> DataFrame:
        return latest_rows(
            features.select(*BY_SYMBOL.row_key, self.spec.ema_name), self._tail_rows
        )

    def _catch_up(
        self, bars: BatchTable, last_processed_id: int, tails: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        table, time_col = self.table, col("timestamp")
        first_changes = materialize(
            bars.changes(after=last_processed_id)
            .groupBy(*_KEYS)
            .agg(F.min(time_col).alias("timestamp"))
        )
        prior_rows = materialize(self._rows_before(first_changes, tails))
        ema_history = sort_array(
            collect_list(struct(time_col, col(self.spec.ema_name).alias("ema")))
        )
        complete_tails = (
            prior_rows.groupBy(*_KEYS)
            .agg(ema_history.alias("rows"))
            .where(size("rows") == self._tail_rows)
        )
        finalized_time = col("rows")[self.spec.look_back]["timestamp"].alias("settled")
        resume_points = complete_tails.select(
            *_KEYS, col("rows")[0].alias("start"), finalized_time
        ).select(*_KEYS, "start.*", "settled")
        resume_points = broadcast_or_materialize(
            first_changes.select(*_KEYS).join(resume_points, _KEYS, "left")
        )

        ema_state = dict(zip(EMA_STATE, (lit(0.0), col("ema"))))
        seeded_bars = join_summary(
            bars.after(resume_points),
            resume_points.withColumns(ema_state).select(*_KEYS, *ema_state),
            _KEYS,
        )
        cursors = resume_points.select(*_KEYS, col("settled").alias("timestamp"))
        computed_df = materialize(
            filter_after_cursor(
                build_features(materialize(seeded_bars), self.spec), cursors
            )
        )
        written_df = table.append(_compute_changes(computed_df, table.after(cursors)))

        finalized_rows = (
            with_cursor(prior_rows, cursors)
            .where(~is_after_cursor())
            .select(*tails.columns)
        )
        unchanged_tails = tails.join(first_changes, _KEYS, "left_anti")
        return written_df, self._tails(
            unchanged_tails.union(finalized_rows).union(
                computed_df.select(*tails.columns)
            )
        )

    def _rows_before(self, first_changes: DataFrame, tails: DataFrame) -> DataFrame:
        """Return each symbol's last feature rows before its first change. Only historical changes scan the table."""
        change_cols = col("timestamp").alias("since"), is_after_cursor().alias("new")
        first_changes = with_cursor(first_changes, tails).select(*_KEYS, *change_cols)
        corrected_symbols = first_changes.where(~col("new")).withColumn(
            "timestamp", lit(None).cast("timestamp_ntz")
        )
        history_df = join_summary(
            self.table.after(corrected_symbols), first_changes, _KEYS
        )
        append_only_tails = tails.join(first_changes.where("new"), _KEYS, "left_semi")
        return append_only_tails.union(
            self._tails(history_df.where(col("timestamp") < col("since")))
        )


def _compute_changes(computed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the new or changed rows of ``computed_df``, plus tombstones for keys found only in ``stored_df``."""
    join_keys = BY_SYMBOL.row_key
    values = struct(*(name for name in computed_df.columns if name not in join_keys))
    joined_df = computed_df.select(*join_keys, values.alias("built")).join(
        stored_df.select(*join_keys, values.alias("stored")), join_keys, "full"
    )
    diff_df = joined_df.where(~col("built").eqNullSafe(col("stored")))
    return diff_df.select(*join_keys, "built.*", col("built").isNull().alias(TOMBSTONE))
