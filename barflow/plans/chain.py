"""End-to-end pipeline from raw pages to an evaluated model. Stages share data only through persisted tables."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from barflow.functions.metrics import accuracy
from barflow.models.boosting import Boosting
from barflow.operators.splits import TEST, TRAIN, VAL, pooled_split
from barflow.plans.features import write_features
from barflow.plans.ingest import FEED_FOLDER, store_pages
from barflow.plans.training import train_model
from barflow.schemas import FEED_BARS_SCHEMA, OHLCV
from barflow.series import BY_FEED, Series
from barflow.sources.feature_store import read_features
from barflow.sources.files import Location
from barflow.sources.tables import MissingInputError, load, read_partitioned, read_table
from barflow.sources.workspace import output_folder

__all__ = ["pages_to_model"]

STAGES = ("ingest", "features", "train")

_BY_LISTING = Series(("symbol", "exchange"))


def pages_to_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: str | None = None,
    **settings,
) -> DataFrame:
    """Run the ingest, features and train stages, and summarise their output per one-minute series.

    A rerun in the same ``out_dir`` resumes after the last completed stage. If ``stage`` is given, only that stage
    runs, even if it has already completed, and its output table is returned.
    """
    out = output_folder(spark, out_dir, "pages_to_model")
    if stage is not None:
        return run_stage(stage, data_dir, out, Boosting(**settings))
    # Computing the split scans the feature table several times, so memoize it for training and the summary.
    load_split_features = cache(partial(_read_split_features, out))
    for pending_stage in STAGES[len(finished_stages(out)) :]:
        run_stage(
            pending_stage, data_dir, out, Boosting(**settings), load_split_features
        )
    return _build_summary(out, load_split_features())


def finished_stages(out: Location) -> list[str]:
    progress = _progress_file(out)
    return progress.read_text().split() if progress.exists() else []


def run_stage(
    stage: str,
    data_dir: str,
    out: Location,
    settings: Boosting = Boosting(),
    load_split_features: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Run one stage and return its output table. Downstream stages are marked as not yet run.

    ``load_split_features`` reads the stored feature table with its split assigned, so a caller can reuse the result.
    """
    if stage not in STAGES:
        raise ValueError(
            f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}."
        )
    upstream = STAGES[: STAGES.index(stage)]
    finished = finished_stages(out)
    if len(finished) < len(upstream):
        next_stage = STAGES[len(finished)]
        raise MissingInputError(
            f"The stage '{stage}' has no input in {out}. Run the stage '{next_stage}' first."
        )

    load_split_features = load_split_features or partial(_read_split_features, out)
    actions = {
        "ingest": lambda: store_pages(load(out.spark, data_dir, "candle_pages"), out),
        "features": lambda: write_features(
            _read_minute_bars(out), out, series=_BY_LISTING
        ),
        "train": lambda: train_model(load_split_features(), out, settings, _BY_LISTING),
    }
    _progress_file(out).write_text("\n".join(upstream))
    stage_output = actions[stage]()
    _progress_file(out).write_text("\n".join([*upstream, stage]))
    return stage_output


def _progress_file(out: Location) -> Location:
    return out / "finished_stages.txt"


def _read_minute_bars(out: Location) -> DataFrame:
    bars = read_partitioned(
        out / FEED_FOLDER,
        FEED_BARS_SCHEMA,
        BY_FEED.keys,
        "Run the stage 'ingest' first.",
    )
    return bars.where(col("timeframe") == "1m").select(*_BY_LISTING.row_key, *OHLCV)


def _read_split_features(out: Location) -> DataFrame:
    return pooled_split(read_features(out, _BY_LISTING), series=_BY_LISTING)


def _build_summary(out: Location, split_features: DataFrame) -> DataFrame:
    keys = ["exchange", "symbol"]
    split_counts = [
        count_if(col("split") == split).alias(f"{split}_rows")
        for split in (TRAIN, VAL, TEST)
    ]
    bar_counts = _read_minute_bars(out).groupBy(*keys).agg(count("*").alias("bars"))
    feature_counts = split_features.groupBy(*keys).agg(
        count("*").alias("feature_rows"), *split_counts
    )
    scores = (
        read_table(out / "predictions")
        .groupBy(*keys)
        .agg(accuracy().alias("val_accuracy"))
    )
    return (
        bar_counts.join(feature_counts, keys, "left")
        .fillna(0)
        .join(scores, keys, "left")
    )
