"""Scoring, validation and feature importance for tables of boosted-tree models."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    inline,
    row_number,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from barflow.functions import metrics
from barflow.functions.windows import so_far
from barflow.models.ensemble import Ensemble, summed_log_loss
from barflow.operators.features import LABEL
from barflow.schemas import extend_schema
from barflow.settings import BROADCAST_VALUES
from barflow.sources.tables import SchemaMismatchError, empty_table
from barflow.sources.workspace import materialize

_VALUES_PER_NODE = 6
_CHUNK_ROWS = 50_000
_LOSS_FIELDS = "model string, round bigint, val_rows bigint, loss double"

ModelBatch = dict[str, Ensemble]


def predict_proba(rows: DataFrame, models: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score each row with each model. Return ``model``, the ``keep`` columns and the ``probability`` of a rise."""
    schema = extend_schema(rows.schema, keep, "model string, probability double")
    scored = _map_with_models(
        rows, models, keep, partial(_score_batches, keep=list(keep)), schema
    )
    return scored.select("model", *keep, "probability")


def predict(rows: DataFrame, models: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``predict_proba`` with a ``prediction`` column: 1 if a rise is more likely than not."""
    return predict_proba(rows, models, keep).withColumn(
        "prediction", metrics.predicted_class()
    )


def validation_curve(validation_rows: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's validation log loss after every boosting round. All rounds share one pass."""
    return (
        _map_with_models(
            validation_rows, models, [LABEL], _compute_losses, _LOSS_FIELDS
        )
        .groupBy("model", col("round").cast("int").alias("round"))
        .agg(
            F.sum("val_rows").alias("val_rows"),
            try_divide(F.sum("loss"), F.sum("val_rows")).alias("log_loss"),
        )
        .where(col("val_rows") > 0)
    )


def early_stop(curve: DataFrame, patience: int = 10) -> DataFrame:
    """Find where each model stops after ``patience`` rounds without improvement, and its best round up to then."""
    best = F.min(struct("log_loss", "round")).over(
        so_far(Window.partitionBy("model").orderBy("round"))
    )
    stalled = col("round") - col("best.round") >= patience
    state = struct("round", "best", stalled.alias("stalled"))
    return (
        curve.withColumn("best", best)
        .groupBy("model")
        .agg(coalesce(F.min(when(stalled, state)), F.max(state)).alias("stop"))
        .select(
            "model",
            col("stop.best.round").alias("best_round"),
            col("stop.best.log_loss").alias("best_loss"),
            col("stop.round").alias("stop_round"),
            col("stop.stalled").alias("stopped_early"),
        )
    )


def feature_importances(models: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Return each feature's number of ``splits`` and ``importance``: average gain, normalised to sum to 1 per model."""
    splits = (
        models.select(*by, inline("nodes"))
        .where(col("feature").isNotNull())
        .select(*by, "feature", "gain")
    )
    inputs = models.select(*by, explode("inputs.feature").alias("feature"))
    importance = metrics.ratio(col("gain"), F.sum("gain").over(Window.partitionBy(*by)))
    return (
        splits.unionByName(inputs, allowMissingColumns=True)
        .groupBy(*by, "feature")
        .agg(F.count("gain").alias("splits"), avg("gain").alias("gain"))
        .select(*by, "feature", "splits", importance.alias("importance"))
    )


def rank_importances(
    importances: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Add ``rank``, starting at 1 for each model's most important feature. Ties are broken by feature name."""
    window = Window.partitionBy(*by).orderBy(desc("importance"), "feature")
    return importances.withColumn("rank", row_number().over(window))


def top_features(
    importances: DataFrame, count: int = 20, by: Sequence[str] = ("model",)
) -> DataFrame:
    return rank_importances(importances, by).where(col("rank") <= count)


def _map_with_models(
    rows: DataFrame,
    models: DataFrame,
    keep: Sequence[str],
    map_func: Callable,
    schema: str | StructType,
) -> DataFrame:
    results = []
    for model_batch in _batch_models(models):
        required = {
            input_spec.feature
            for ensemble in model_batch.values()
            for input_spec in ensemble.inputs
        }
        if missing := required.difference(rows.columns):
            raise SchemaMismatchError(
                f"The models need inputs that the feature table lacks: {sorted(missing)}"
            )
        if results:
            # Materializing a result releases its models, so at most two model batches are in memory at once.
            results[-1] = materialize(results[-1])
        projected = rows.select(*keep, *sorted(required.difference(keep)))
        results.append(
            projected.mapInArrow(partial(map_func, parcel=model_batch), schema)
        )
    return (
        reduce(DataFrame.union, results)
        if results
        else empty_table(rows.sparkSession, schema)
    )


def _batch_models(models: DataFrame) -> Iterator[ModelBatch]:
    """Yield models in batches small enough to send to every task. Each batch requires one pass over the rows."""
    max_nodes = BROADCAST_VALUES.of(models.sparkSession) // _VALUES_PER_NODE
    model_batch, node_count = {}, 0
    for row in models.toLocalIterator():
        if model_batch and node_count + len(row.nodes) > max_nodes:
            yield model_batch
            model_batch, node_count = {}, 0
        model_batch[row.model] = Ensemble.from_record(row.asDict(recursive=True))
        node_count += len(row.nodes)
    if model_batch:
        yield model_batch


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into larger chunks, since every tree node costs a few NumPy calls per chunk."""
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _CHUNK_ROWS:
            yield pa.Table.from_batches(chunk)
            chunk = []
    if chunk:
        yield pa.Table.from_batches(chunk)


def _score_batches(
    batches: Iterator[pa.RecordBatch], parcel: ModelBatch, keep: list[str]
) -> Iterator[pa.RecordBatch]:
    for rows in _coalesce_batches(batches):
        for name, ensemble in parcel.items():
            output = rows.select(keep).append_column(
                "model", pa.repeat(name, len(rows))
            )
            yield from output.append_column(
                "probability", pa.array(ensemble.probability(rows))
            ).to_batches()


def _compute_losses(
    batches: Iterator[pa.RecordBatch], parcel: ModelBatch
) -> Iterator[pa.RecordBatch]:
    for rows in _coalesce_batches(batches):
        label = np.asarray(rows[LABEL])
        for name, ensemble in parcel.items():
            losses = np.array(
                [
                    summed_log_loss(margin, label)
                    for margin in islice(ensemble.margins(rows), 1, None)
                ]
            )
            rounds = len(losses)
            columns = [
                pa.repeat(name, rounds),
                np.arange(1, rounds + 1),
                np.full(rounds, len(rows)),
                losses,
            ]
            yield pa.record_batch(columns, names=["model", "round", "val_rows", "loss"])
