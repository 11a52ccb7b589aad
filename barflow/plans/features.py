"""Jobs that build and maintain the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from barflow.functions.windows import rolling_mean
from barflow.operators import features
from barflow.operators.deliveries import incremental_bars
from barflow.operators.features import (
    LABEL_TIME,
    DEFAULT_FEATURE_SPEC,
    ExtraFeature,
    FeatureSpec,
)
from barflow.operators.quality import profile_table
from barflow.operators.slices import head
from barflow.parallel import run_concurrently
from barflow.plans.ingest import load_bars, load_deliveries, get_or_create_bar_store
from barflow.series import BY_SYMBOL, Series
from barflow.sources.feature_store import FeatureStore, read_features, replace_features
from barflow.sources.files import Location
from barflow.sources.reports import publish
from barflow.sources.tables import SchemaMismatchError
from barflow.sources.workspace import materialize, output_folder

__all__ = ["build_features", "extended_features", "model_inputs", "refresh_features"]

LIQUIDITY_FEATURES = (
    ExtraFeature(
        "range_per_volume",
        lambda _: try_divide(F.abs(col("high") - col("low")), "volume"),
    ),
    ExtraFeature(
        "volume_sma_60", lambda window: rolling_mean("volume", window, 60), look_back=59
    ),
)


def write_features(
    bars: DataFrame,
    out: Location,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    series: Series = BY_SYMBOL,
    label_time: bool = False,
) -> DataFrame:
    """Overwrite and return the feature table in ``out``, publishing profiles and previews of the input and output."""

    def publish_reports(name: str, df: DataFrame) -> None:
        profile = profile_table(df, Series((), series.time))
        publish(
            out, **{f"{name}_profile": profile, f"{name}_head": head(df, series=series)}
        )

    actions = [
        lambda: replace_features(
            features.build_features(bars, spec, series, label_time), out, series
        ),
        lambda: publish_reports("bars", bars),
    ]
    stored_features, _ = run_concurrently(out.spark, actions)
    publish_reports("features", stored_features)
    return stored_features


def feature_rows(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    label_time: bool = False,
) -> DataFrame:
    """Read the feature table from ``features_dir`` if given, otherwise build the default features from the bars."""
    if features_dir is None:
        return features.build_features(
            load_bars(spark, data_dir), label_time=label_time
        )
    df = read_features(Location(spark, str(features_dir)))
    if label_time and LABEL_TIME not in df.columns:
        raise SchemaMismatchError(
            f"This job needs the features in {features_dir} to be built with label_time=True."
        )
    return df


def load_or_materialize_features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    label_time: bool = False,
) -> DataFrame:
    """Return ``feature_rows``, materializing newly built features so that multi-pass jobs compute them only once."""
    df = feature_rows(spark, data_dir, features_dir, label_time)
    return materialize(df) if features_dir is None else df


def build_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label_time: bool = False,
    **spec,
) -> DataFrame:
    """Build and write the feature table: 14 volume and price features, the future close and the direction label."""
    out = output_folder(spark, out_dir, "build_features")
    return write_features(
        load_bars(spark, data_dir), out, FeatureSpec(**spec), label_time=label_time
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input table: the key, the 19 default features and the label, excluding the future close."""
    return features.select_features(features.build_features(load_bars(spark, data_dir)))


def extended_features(
    spark: SparkSession,
    data_dir: str,
    extras: Sequence[ExtraFeature] = LIQUIDITY_FEATURES,
) -> DataFrame:
    """Build model inputs with additional custom features, excluding the future close."""
    spec = FeatureSpec(extras=tuple(extras))
    return features.select_features(
        features.build_features(load_bars(spark, data_dir), spec)
    )


def refresh_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new candles to the bar store, incrementally refresh the feature table, and return the added rows.

    These include older bars whose labels have just become available, and rows recomputed from revised bars.
    """
    out = output_folder(spark, out_dir, "refresh_features")
    bar_store = get_or_create_bar_store(out, data_dir)
    feature_store = FeatureStore(out)
    if not feature_store.table.batches():
        feature_store.refresh(bar_store)
    bar_store.append(
        incremental_bars(bar_store.current(), load_deliveries(spark, data_dir))
    )
    return feature_store.refresh(bar_store)
