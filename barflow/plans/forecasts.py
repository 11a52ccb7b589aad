"""Jobs that evaluate logged forecasts against realised outcomes."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import evaluation
from barflow.sources.tables import load

__all__ = [
    "classification_report",
    "forecast_auc",
    "forecast_calibration",
    "forecast_metrics",
    "monthly_forecast_accuracy",
]


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall, F1 and log loss for each model."""
    return evaluation.classification_metrics(
        _load_settled_forecasts(spark, data_dir), ["model"]
    )


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model, with a price rise as the positive class."""
    return evaluation.roc_auc(_load_settled_forecasts(spark, data_dir), ["model"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for each model, with accuracy and averages."""
    return evaluation.classification_report(
        _load_settled_forecasts(spark, data_dir), ["model"]
    )


def monthly_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy with the majority-class baseline, per market and month."""
    return evaluation.monthly_accuracy(_load_settled_forecasts(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare each model's predicted probabilities with observed rise rates, to assess threshold reliability."""
    return evaluation.calibration(
        _load_settled_forecasts(spark, data_dir), ["model"], **options
    )


def _load_settled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.settle_forecasts(
        load(spark, data_dir, "forecasts"), load(spark, data_dir, "bars")
    )
