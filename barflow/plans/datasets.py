"""Jobs that split, scale and analyse the feature table before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.operators import scaling, selection, splits
from barflow.operators.features import LABEL, LABEL_TIME, input_columns
from barflow.operators.splits import TRAIN, Shares, only
from barflow.plans.features import feature_rows, load_or_materialize_features
from barflow.series import BY_SYMBOL
from barflow.sources.tables import write_table
from barflow.sources.workspace import materialize, output_folder

__all__ = [
    "apply_scaler",
    "chronological_split",
    "feature_correlations",
    "feature_drift",
    "fit_scaler",
    "minmax_scale",
    "prune_correlated_features",
    "purged_split",
]


def chronological_split(
    spark: SparkSession, data_dir: str, features_dir: str | None = None, **ratios
) -> DataFrame:
    """Split each symbol's feature rows chronologically into training, validation and test, 70/15/15 by default."""
    keys = materialize(
        feature_rows(spark, data_dir, features_dir).select(*BY_SYMBOL.row_key)
    )
    return splits.split_with_position(keys, Shares(**ratios))


def purged_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    **ratios
) -> DataFrame:
    """Write splits with shared time cutoffs, purging rows whose labels leak into a later split; return row counts."""
    features = load_or_materialize_features(
        spark, data_dir, features_dir, label_time=True
    )
    flagged = splits.mark_purged(splits.pooled_split(features, Shares(**ratios)))
    unpurged = flagged.where(~col("purged")).drop("purged", LABEL_TIME)
    write_table(
        unpurged,
        output_folder(spark, out_dir, "purged_split") / "splits",
        folders=["split"],
    )
    return splits.purge_summary(flagged)


def fit_scaler(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit and save a standard scaler per symbol, using only its training rows."""
    rows = _load_split_features(spark, data_dir, features_dir)
    scaler = scaling.fit_scaler(
        only(rows, TRAIN), input_columns(rows), BY_SYMBOL.keys
    ).drop("constant")
    return write_table(scaler, output_folder(spark, out_dir, "fit_scaler") / "scaler")


def apply_scaler(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Standardise each symbol's features in all three splits using its training statistics."""
    rows = _load_split_features(spark, data_dir, features_dir)
    return _apply_scaler(
        rows,
        scaling.fit_scaler(only(rows, TRAIN), input_columns(rows), BY_SYMBOL.keys),
        "mean",
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Min-max scale each symbol's features using its training range. Later values may fall outside that range."""
    rows = _load_split_features(spark, data_dir, features_dir)
    return _apply_scaler(
        rows,
        scaling.fit_minmax(only(rows, TRAIN), input_columns(rows), BY_SYMBOL.keys),
        "minimum",
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations of the features and the label, per market."""
    features = load_or_materialize_features(spark, data_dir, features_dir)
    return selection.feature_correlations(features, [*input_columns(features), LABEL])


def prune_correlated_features(
    spark: SparkSession, data_dir: str, features_dir: str | None = None, **options
) -> DataFrame:
    """Select features per market, excluding those that are constant or highly correlated in its training rows."""
    rows = _load_split_features(spark, data_dir, features_dir)
    return selection.prune_correlated_features(
        only(rows, TRAIN), input_columns(rows), **options
    )


def feature_drift(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Measure each feature's distribution drift since the training period, to help decide when to retrain."""
    rows = _load_split_features(spark, data_dir, features_dir)
    return selection.feature_drift(rows, input_columns(rows))


def _load_split_features(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    return splits.chronological_split(
        load_or_materialize_features(spark, data_dir, features_dir)
    )


def _apply_scaler(rows: DataFrame, scaler: DataFrame, centre_column: str) -> DataFrame:
    feature_columns = input_columns(rows)
    scaled = scaling.apply_scaler(
        rows, scaler, feature_columns, BY_SYMBOL.keys, centre_column
    )
    return scaled.select(*BY_SYMBOL.row_key, "split", *feature_columns, LABEL)
