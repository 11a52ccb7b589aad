"""Per-group matrix sums, used as sufficient statistics for correlations and linear models."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from barflow.functions.scalar import CONSTANT_TOLERANCE, quote_identifier
from barflow.operators.lookups import join_summary, broadcast_or_materialize
from barflow.schemas import extend_schema

# A task flushes its partial sums once it has buffered this many groups.
_GROUPS_PER_FLUSH = 10_000


def sum_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregate_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply ``aggregate_fn`` to each batch of a group's rows as a matrix, and sum the results into the array ``sums``.

    Each task pre-aggregates its own partition. Only the partial sums are shuffled, then added element-wise.
    """
    keys, columns = list(keys), list(columns)

    def to_frame(sums: dict[tuple, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, total) for key, total in sums.items()], columns=[*keys, "sums"]
        )

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            matrix = batch[columns].to_numpy(dtype=float)
            groups = (
                batch.groupby(keys, sort=False).indices if keys else {(): slice(None)}
            )
            for key, row_indices in groups.items():
                key = key if isinstance(key, tuple) else (key,)
                sums[key] = (
                    sums.get(key, 0.0) + aggregate_fn(matrix[row_indices]).ravel()
                )
            if len(sums) >= _GROUPS_PER_FLUSH:
                yield to_frame(sums)
                sums = {}
        if sums:
            yield to_frame(sums)

    return (
        rows.select(*keys, *columns)
        .mapInPandas(
            compute_partial_sums, extend_schema(rows.schema, keys, "sums array<double>")
        )
        .select(*keys, posexplode("sums"))
        .groupBy(*keys, "pos")
        .agg(F.sum("col").alias("col"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("pos", "col")))["col"].alias("sums"))
        .where(array_size("sums") > 0)
    )


def comoments(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute per-group approximate means (``centre``) and the Gram matrix of 1 and the centred columns (``sums``).

    Centring before multiplying preserves precision for large prices with low variance. Use ``Moments`` to derive
    statistics from a result row.
    """
    means = expr(
        f"array({', '.join(f'avg({quote_identifier(name)})' for name in columns)})"
    )
    centres = broadcast_or_materialize(rows.groupBy(*keys).agg(means.alias("centre")))
    centred_cols = {
        name: expr(f"{quote_identifier(name)} - centre[{index}]")
        for index, name in enumerate(columns)
    }
    centred_df = join_summary(rows, centres, keys).withColumns(
        {"_one": lit(1.0), **centred_cols}
    )
    return join_summary(
        sum_by_group(centred_df, keys, ["_one", *columns], lambda m: m.T @ m),
        centres,
        keys,
    )


class Moments:
    """Means, population covariances and correlations of one group, computed from its ``comoments`` row."""

    def __init__(self, centre: np.ndarray, sums: np.ndarray) -> None:
        sums = np.reshape(sums, (len(centre) + 1, -1))
        self.rows = int(sums[0, 0])
        mean_offset = sums[0, 1:] / self.rows
        self.mean = centre + mean_offset
        self.covariance = sums[1:, 1:] / self.rows - np.outer(mean_offset, mean_offset)
        stddev = np.sqrt(np.maximum(np.diag(self.covariance), 0))
        self.constant = stddev <= CONSTANT_TOLERANCE * abs(self.mean)
        self.scale = np.where(self.constant, 1.0, stddev)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, with NaN in the rows and columns of constant inputs."""
        stddev = np.where(self.constant, np.nan, self.scale)
        return np.clip(self.covariance / np.outer(stddev, stddev), -1, 1)


def derive_from_moments(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    derive_fn: Callable[[Moments], dict[str, object]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``derive_fn`` to each group's ``Moments`` on the executors, producing the columns in ``output_ddl``."""
    keys = list(keys)

    def derive_per_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch.to_dict("records"):
                derived = derive_fn(Moments(group["centre"], group["sums"]))
                yield pd.DataFrame({key: group[key] for key in keys} | derived)

    return comoments(rows, keys, columns).mapInPandas(
        derive_per_group, extend_schema(rows.schema, keys, output_ddl)
    )
