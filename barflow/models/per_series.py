"""Train and apply one boosted-tree classifier per series."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from barflow.functions.metrics import predicted_class
from barflow.models.boosting import Boosting, Fit, train_classifiers
from barflow.models.ensemble import Ensemble
from barflow.operators.lookups import join_summary, broadcast_or_materialize
from barflow.operators.shards import SHARD, SHARD_COUNT, shard_counts, with_shard
from barflow.schemas import ENSEMBLE_FIELDS, extend_schema
from barflow.series import BY_SYMBOL, Series
from barflow.sources.tables import empty_table
from barflow.sources.workspace import materialize


def train_per_series(
    split_rows: DataFrame,
    inputs: Sequence[str],
    settings: Boosting = Boosting(),
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Return one model row per series, equivalent to running ``train_classifier`` on each series separately.

    Series are trained in batches that share Spark passes. Each batch is materialized before the next is fitted.
    """
    spark = split_rows.sparkSession
    schema = extend_schema(split_rows.schema, series.keys, ENSEMBLE_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def materialize_models(fits: list[Fit]) -> DataFrame:
        models = (
            pa.Table.from_pylist([fit.key | fit.ensemble.to_record()], arrow_schema)
            for fit in fits
        )
        return materialize(spark.createDataFrame(pa.concat_tables(models), schema))

    fit_batches = train_classifiers(split_rows, inputs, series.keys, settings, series)
    return reduce(
        DataFrame.union,
        map(materialize_models, fit_batches),
        empty_table(spark, schema),
    )


def predict_per_series(
    rows: DataFrame, models: DataFrame, keep: Sequence[str], series: Series = BY_SYMBOL
) -> DataFrame:
    """Score each row with the model for its series; ``best_round`` is that model's number of trees.

    Models are replicated per shard and cogrouped with their rows, so this scales to many models and to long series.
    """
    keep = list(keep)
    schema = extend_schema(rows.schema, keep, "probability double, best_round int")
    arrow_schema = to_arrow_schema(schema)

    def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        if not len(shard) or not len(model):
            return arrow_schema.empty_table()
        ensemble = Ensemble.from_record(model.to_pylist()[0])
        new_columns = [
            ensemble.probability(shard),
            np.full(len(shard), ensemble.rounds),
        ]
        return pa.table(
            [*shard.select(keep).columns, *new_columns], schema=arrow_schema
        )

    counts = broadcast_or_materialize(shard_counts(rows, series))
    replicas = join_summary(models, counts, series.keys).withColumn(
        SHARD, explode(sequence(lit(0), col(SHARD_COUNT) - 1))
    )
    shards = with_shard(rows, counts, series).groupBy(*series.keys, SHARD)
    scored = shards.cogroup(replicas.groupBy(*series.keys, SHARD)).applyInArrow(
        score_shard, schema
    )
    return scored.select(
        *keep, "probability", predicted_class().alias("prediction"), "best_round"
    )
