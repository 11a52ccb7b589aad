"""Alternative tree models trained on all series pooled, built as MLlib pipelines and persisted in MLlib's format."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from barflow.functions.metrics import predicted_class
from barflow.functions.scalar import clamp
from barflow.models.boosting import Boosting
from barflow.models.ensemble import record_table
from barflow.operators.features import LABEL
from barflow.operators.labels import RETURN_LABEL
from barflow.operators.ranks import exact_quantiles
from barflow.operators.splits import TRAIN, VAL, only
from barflow.series import BY_SYMBOL, Series

PREDICTED_RETURN = "predicted_pct"

# Winsorize this fraction of each tail for training, since one bad tick can produce a return of thousands of percent.
_TAIL_FRACTION = 0.01

# The return regressor stops early at the first round whose relative improvement in validation error is below this.
_MIN_IMPROVEMENT = 1e-4

# Smaller leaves overfit to noise.
MIN_LEAF_ROWS = 20

# Initial target rows per partition, and the partition count at which partitions grow in size rather than in number.
# Each partition adds task overhead to every one of the hundreds of passes in a fit.
_PARTITION_ROWS, _SMALL_PARTITIONS = 15_000, 72
# Once partitions reach this row count, the number of partitions increases again, up to this maximum.
_FULL_PARTITION_ROWS = 400_000
_MOST_PARTITIONS = 20_000


def fit_forest(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    trees: int = 20,
    max_depth: int = 6,
    seed: int = 42,
    min_leaf_rows: int = MIN_LEAF_ROWS,
    series: Series = BY_SYMBOL,
) -> PipelineModel | None:
    """Fit a random forest classifier for price direction. Return None if there are no training rows."""
    rows = train_df.count()
    if rows == 0:
        return None
    forest = RandomForestClassifier(
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=max_depth,
        seed=seed,
        minInstancesPerNode=min_leaf_rows,
    )
    return Pipeline(stages=[_assembler(feature_cols), forest]).fit(
        _repartition_deterministically(train_df, rows, series)
    )


def forest_predictions(
    model: PipelineModel, rows: DataFrame, keep: Sequence[str]
) -> DataFrame:
    # The probability vector has no positive-class entry if the training data contained no price increases.
    prob_up = coalesce(get(vector_to_array(col("probability")), 1), lit(0.0))
    return (
        model.transform(rows)
        .select(*keep, prob_up.alias("probability"))
        .withColumn("prediction", predicted_class())
    )


def forest_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    assembler, forest = model.stages
    importances = zip(assembler.getInputCols(), forest.featureImportances.toArray())
    records = [
        {"model": "forest", "feature": feature, "importance": importance}
        for feature, importance in importances
    ]
    return record_table(
        spark, records, "model string, feature string, importance double"
    )


def fit_return_regression(
    split_df: DataFrame,
    feature_cols: Sequence[str],
    params: Boosting = Boosting(),
    min_leaf_rows: int = MIN_LEAF_ROWS,
    series: Series = BY_SYMBOL,
) -> PipelineModel | None:
    """Fit gradient-boosted trees to percentage returns, with early stopping on the validation set.

    Return None if there are no training rows.
    """
    train_df = only(split_df, TRAIN)
    rows = train_df.count()
    if rows == 0:
        return None
    low, high = exact_quantiles(
        train_df, [], RETURN_LABEL, {"low": _TAIL_FRACTION, "high": 1 - _TAIL_FRACTION}
    ).first()
    prepared_df = only(split_df, TRAIN, VAL).withColumns(
        {"label": clamp(col(RETURN_LABEL), low, high), "validates": col("split") == VAL}
    )
    gbt = GBTRegressor(
        predictionCol=PREDICTED_RETURN,
        validationIndicatorCol="validates",
        validationTol=_MIN_IMPROVEMENT,
        maxIter=params.rounds,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        maxBins=params.bins,
        seed=params.seed,
        minInstancesPerNode=min_leaf_rows,
    )
    return Pipeline(stages=[_assembler(feature_cols), gbt]).fit(
        _repartition_deterministically(prepared_df, rows, series)
    )


def _assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def _repartition_deterministically(
    train_df: DataFrame, rows: int, series: Series
) -> DataFrame:
    """Repartition and sort rows so that their placement depends only on the data.

    MLlib samples by partition and row position, so this makes training reproducible for a given seed.
    """
    num_partitions = max(
        min(rows // _PARTITION_ROWS + 1, _SMALL_PARTITIONS),
        rows // _FULL_PARTITION_ROWS + 1,
    )
    partitioned_df = train_df.repartition(
        min(num_partitions, _MOST_PARTITIONS), *series.time_order
    )
    return partitioned_df.sortWithinPartitions(*series.time_order)
