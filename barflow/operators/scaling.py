"""Feature scalers, represented as tables with one row per group and model input. Fit them on training rows only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    when,
)

from barflow.functions.scalar import CONSTANT_TOLERANCE, quote_identifier
from barflow.operators.lookups import join_summary


def fit_scaler(
    train: DataFrame, inputs: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each input's ``mean`` and population standard deviation (``scale``). Constant inputs get scale 1."""
    stats = summarise_inputs(
        train, inputs, keys, {"mean": "avg", "deviation": "stddev_pop"}
    )
    is_constant = col("deviation") <= CONSTANT_TOLERANCE * F.abs("mean")
    scale = when(is_constant, 1.0).otherwise(col("deviation"))
    return stats.withColumns({"scale": scale, "constant": is_constant}).drop(
        "deviation"
    )


def fit_minmax(
    train: DataFrame, inputs: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each input's ``minimum`` and range (``scale``). Constant inputs get scale 1."""
    stats = summarise_inputs(train, inputs, keys, {"minimum": "min", "maximum": "max"})
    data_range = col("maximum") - col("minimum")
    is_constant = data_range <= CONSTANT_TOLERANCE * F.abs("maximum")
    return stats.withColumns(
        {"scale": when(is_constant, 1.0).otherwise(data_range), "constant": is_constant}
    ).drop("maximum")


def apply_scaler(
    rows: DataFrame,
    scaler: DataFrame,
    inputs: Sequence[str],
    keys: Sequence[str] = (),
    centre: str = "mean",
) -> DataFrame:
    """Replace each input with ``(value - centre) / scale``. Groups missing from the scaler are dropped."""
    scaled_cols = {
        name: expr(f"({quote_identifier(name)} - _centre[{index}]) / _scale[{index}]")
        for index, name in enumerate(inputs)
    }
    scaler_params = collect_feature_arrays(
        scaler, inputs, keys, {"_centre": centre, "_scale": "scale"}
    )
    return (
        join_summary(rows, scaler_params, keys)
        .withColumns(scaled_cols)
        .select(*rows.columns)
    )


def collect_feature_arrays(
    df: DataFrame,
    inputs: Sequence[str],
    keys: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Aggregate one row per group and ``feature`` into one row per group, with arrays in ``inputs`` order."""
    feature_map = map_from_entries(
        collect_list(struct("feature", struct(*columns.values())))
    )
    ordered_structs = transform(
        lit(list(inputs)), lambda name: col("_by_feature")[name]
    )
    return (
        df.groupBy(*keys)
        .agg(feature_map.alias("_by_feature"))
        .select(
            *keys,
            *(ordered_structs[source].alias(name) for name, source in columns.items()),
        )
    )


def summarise_inputs(
    train: DataFrame,
    inputs: Sequence[str],
    keys: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Apply SQL aggregates to all inputs in one pass, returning one row per group and ``feature``."""

    def build_sql(name: str) -> str:
        fields = (
            f"'{alias}', {aggregate}(double({quote_identifier(name)}))"
            for alias, aggregate in aggregates.items()
        )
        return f"named_struct({', '.join(fields)})"

    return (
        train.groupBy(*keys)
        .agg(
            count("*").alias("train_rows"),
            expr(f"array({', '.join(map(build_sql, inputs))})").alias("_inputs"),
        )
        .select(*keys, "train_rows", posexplode("_inputs"))
        .select(
            *keys, get(lit(list(inputs)), "pos").alias("feature"), "train_rows", "col.*"
        )
    )
