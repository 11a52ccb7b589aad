"""Per-series feature selection: correlation analysis, redundancy pruning and drift detection."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    first,
    get,
    lit,
    pandas_udf,
    percentile_approx,
    posexplode,
    when,
)

from barflow.functions.scalar import quote_identifier
from barflow.operators.distributions import SKETCH_ACCURACY
from barflow.operators.moments import Moments, derive_from_moments
from barflow.operators.splits import TRAIN
from barflow.series import BY_SYMBOL, Series

# Number of quantiles per distribution. Keeps the error in the drift estimate below 0.01, including sketch error.
_DRIFT_QUANTILES = 200


def feature_correlations(
    features: DataFrame, columns: Sequence[str], series: Series = BY_SYMBOL
) -> DataFrame:
    """Compute pairwise Pearson correlations of ``columns`` per series; null if either column is constant."""
    names = np.array(sorted(columns), dtype=object)
    i, j = np.triu_indices(len(names), k=1)

    def extract_pairs(moments: Moments) -> dict[str, object]:
        correlations = moments.correlation[i, j]
        return {
            "feature_a": names[i],
            "feature_b": names[j],
            "row_count": moments.rows,
            "correlation": correlations,
        }

    output_ddl = (
        "feature_a string, feature_b string, row_count bigint, correlation double"
    )
    return derive_from_moments(
        features, series.keys, list(names), extract_pairs, output_ddl
    )


def prune_correlated_features(
    train: DataFrame,
    inputs: Sequence[str],
    threshold: float = 0.95,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Greedily mark each input, in order, as ``constant``, ``redundant`` or ``kept``.

    An input is redundant if its absolute correlation with an earlier kept input exceeds ``threshold``.
    """
    inputs = list(inputs)

    def prune(moments: Moments) -> dict[str, object]:
        is_correlated = abs(moments.correlation) > threshold
        keep_mask = ~moments.constant
        duplicate_of = [None] * len(inputs)
        for index in range(len(inputs)):
            correlated_indices = np.flatnonzero(
                keep_mask[:index] & is_correlated[index, :index]
            )
            if len(correlated_indices):
                keep_mask[index], duplicate_of[index] = (
                    False,
                    inputs[correlated_indices[0]],
                )
        status = np.select(
            [moments.constant, keep_mask], ["constant", "kept"], "redundant"
        )
        return {"feature": inputs, "status": status, "duplicate_of": duplicate_of}

    return derive_from_moments(
        train,
        series.keys,
        inputs,
        prune,
        "feature string, status string, duplicate_of string",
    )


def feature_drift(
    split_df: DataFrame, inputs: Sequence[str], series: Series = BY_SYMBOL
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic between each input's training and holdout distributions.

    Both distributions are reduced to mergeable quantile sketches in one pass, so no raw values are sorted or shuffled.
    """
    probabilities = lit((np.arange(_DRIFT_QUANTILES) + 0.5) / _DRIFT_QUANTILES)
    sketches = [
        percentile_approx(_round_significant_bits(name), probabilities, SKETCH_ACCURACY)
        for name in inputs
    ]
    is_train = col("is_train")

    def first_where(condition: Column, name: str) -> Column:
        return first(when(condition, col(name)), ignorenulls=True)

    ks_udf = pandas_udf(_ks_statistic, "double")
    return (
        split_df.groupBy(*series.keys, (col("split") == TRAIN).alias("is_train"))
        .agg(count("*").alias("rows"), array(*sketches).alias("inputs"))
        .select(
            *series.keys,
            "is_train",
            "rows",
            posexplode("inputs").alias("pos", "quantiles"),
        )
        .groupBy(*series.keys, get(lit(list(inputs)), "pos").alias("feature"))
        .agg(
            first_where(is_train, "rows").alias("train_rows"),
            first_where(~is_train, "rows").alias("later_rows"),
            first_where(is_train, "quantiles").alias("before"),
            first_where(~is_train, "quantiles").alias("after"),
        )
        .dropna(subset=["train_rows", "later_rows"])
        .select(
            *series.keys,
            "feature",
            "train_rows",
            "later_rows",
            ks_udf("before", "after").alias("drift"),
        )
    )


def _round_significant_bits(name: str) -> Column:
    """Round a column to 31 significant bits (Veltkamp splitting) so floating-point error is not reported as drift."""
    value_sql = f"double({quote_identifier(name)})"
    scaled_sql = f"{value_sql} * {2**22 + 1}"
    return expr(f"nanvl({scaled_sql} - ({scaled_sql} - {value_sql}), {value_sql})")


def _ks_statistic(before: pd.Series, after: pd.Series) -> pd.Series:
    def max_cdf_distance(x: np.ndarray, y: np.ndarray) -> float:
        points = np.concatenate([x, y])
        return abs(
            x.searchsorted(points, "right") - y.searchsorted(points, "right")
        ).max() / len(x)

    return pd.Series(map(max_cdf_distance, before, after), dtype=float)
