"""Evaluation of predictions and logged forecasts against actual price outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    trunc,
    try_divide,
    when,
)

from barflow.functions import metrics
from barflow.functions.times import day_of
from barflow.functions.windows import so_far
from barflow.operators.deliveries import dedup_bars
from barflow.operators.features import LABEL, DEFAULT_FEATURE_SPEC
from barflow.operators.labels import outcomes
from barflow.operators.lookups import join_summary
from barflow.series import BY_STRATEGY, BY_SYMBOL
from barflow.sources.workspace import materialize


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast for each model and bar."""
    valid_df = forecasts.where(col("probability").between(0, 1))
    return dedup_bars(valid_df, BY_STRATEGY, arrival=("forecast_id",), keep="last")


def settle_forecasts(
    forecasts: DataFrame, bars: DataFrame, horizon: int = DEFAULT_FEATURE_SPEC.horizon
) -> DataFrame:
    """Return the latest forecasts whose outcome is known, adding ``target`` and ``prediction``."""
    matched_bars = join_summary(bars, forecasts.select("symbol").distinct(), ["symbol"])
    labels_df = (
        outcomes(matched_bars, horizon)
        .where(col(LABEL).isNotNull())
        .select(*BY_SYMBOL.row_key, LABEL)
    )
    settled_forecasts = latest_forecasts(forecasts).join(
        labels_df, BY_SYMBOL.time_order
    )
    return settled_forecasts.withColumn("prediction", metrics.predicted_class())


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and log loss per group in one pass."""
    metric_cols = [
        *metrics.confusion_counts(),
        *metrics.class_scores(),
        metrics.log_loss().alias("log_loss"),
    ]
    return predictions.groupBy(*by).agg(*metric_cols)


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting as half.

    Distinct probabilities are range-partitioned. Pairs are counted within and then across partitions, so no single
    task has to sort a whole group. ``auc`` is null unless both classes are present.
    """
    positives = col("positives")
    negatives = col("negatives")

    def aggregate_pair_counts(
        df: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        negatives_below = (
            F.sum(negatives).over(so_far(Window.partitionBy(*keys).orderBy(order_col)))
            - negatives
        )
        pair_counts_df = df.withColumn(
            "won", col("won") + positives.cast("double") * negatives_below
        )
        return pair_counts_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "won"))
        )

    class_counts = count_if(col(LABEL) == 1).alias("positives"), count_if(
        col(LABEL) == 0
    ).alias("negatives")
    counts_df = (
        predictions.groupBy(*by, "probability")
        .agg(*class_counts)
        .repartitionByRange(*by, "probability")
    )
    counts_df = materialize(
        counts_df.withColumns(
            {"won": positives / 2 * negatives, "range": spark_partition_id()}
        )
    )
    totals_df = aggregate_pair_counts(
        aggregate_pair_counts(counts_df, [*by, "range"], "probability"),
        list(by),
        "range",
    )
    auc = try_divide("won", positives.cast("double") * negatives)
    return totals_df.select(*by, positives, negatives, auc.alias("auc"))


def regression_metrics(
    predictions: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    return predictions.groupBy(*by).agg(
        count("*").alias("row_count"),
        metrics.mean_squared_error(label_col, prediction_col).alias("mse"),
        metrics.mean_absolute_error(label_col, prediction_col).alias("mae"),
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and support per observed class, then accuracy and macro and weighted averages."""
    metric_names = ("precision", "recall", "f1")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def build_row(name: Column, values: Sequence[Column], support: Column) -> Column:
        fields = (
            value.cast("double").alias(metric)
            for value, metric in zip(values, metric_names)
        )
        return struct(
            name.cast("string").alias("class"), *fields, support.alias("support")
        )

    is_actual = col(LABEL) == col("class")
    is_predicted = col("prediction") == col("class")
    true_positives = count_where(is_actual & is_predicted)
    support = count_where(is_actual)
    predicted_count = count_where(is_predicted)
    per_class_df = (
        predictions.groupBy(*by, LABEL, "prediction")
        .count()
        .withColumn("class", explode(array_distinct(array(LABEL, "prediction"))))
        .groupBy(*by, "class")
        .agg(
            metrics.ratio(true_positives, predicted_count).alias("precision"),
            metrics.ratio(true_positives, support).alias("recall"),
            metrics.ratio(2 * true_positives, support + predicted_count).alias("f1"),
            support.alias("support"),
            true_positives.alias("hits"),
        )
    )
    total = F.sum("support")
    class_rows = collect_list(
        build_row(
            col("class"), [col(metric) for metric in metric_names], col("support")
        )
    )
    summary_rows = array(
        build_row(
            lit("accuracy"), [lit(None), lit(None), F.sum("hits") / total], total
        ),
        build_row(lit("macro avg"), [avg(metric) for metric in metric_names], total),
        build_row(
            lit("weighted avg"),
            [F.sum(col(metric) * col("support")) / total for metric in metric_names],
            total,
        ),
    )
    report_rows = concat(sort_array(class_rows), summary_rows)
    return (
        per_class_df.groupBy(*by)
        .agg(report_rows.alias("lines"))
        .select(*by, inline("lines"))
        .dropna(subset=["support"])
    )


def monthly_accuracy(settled_forecasts: DataFrame) -> DataFrame:
    """Compute accuracy per model, symbol and month, and its ``edge`` over the majority-class baseline."""
    total = col("forecasts")
    correct = col("hits")
    positives = col("rises")
    return (
        settled_forecasts.groupBy(
            "model", "symbol", trunc(day_of("timestamp"), "month").alias("month")
        )
        .agg(
            count("*").alias("forecasts"),
            count_if(col("prediction") == col(LABEL)).alias("hits"),
            F.sum(LABEL).alias("rises"),
        )
        .withColumns(
            {
                "accuracy": correct / total,
                "edge": (correct - greatest(positives, total - positives)) / total,
            }
        )
    )


def calibration(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability, observed positive rate and Brier score per probability bin."""
    bin_idx = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    return predictions.groupBy(*by, bin_idx.alias("bin")).agg(
        count("*").alias("forecasts"),
        avg("probability").alias("mean_probability"),
        avg(LABEL).alias("up_share"),
        metrics.mean_squared_error(LABEL, "probability").alias("brier_score"),
    )
