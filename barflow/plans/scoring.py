"""Jobs for batch scoring, evaluation and selection of saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from barflow.functions import metrics
from barflow.models import scoring
from barflow.operators.features import LABEL
from barflow.operators.splits import TEST, VAL, only, pooled_split
from barflow.plans.features import feature_rows, load_or_materialize_features
from barflow.series import BY_SYMBOL
from barflow.sources.model_files import save_models, write_importances
from barflow.sources.tables import load, write_table
from barflow.sources.workspace import output_folder

__all__ = [
    "early_stop",
    "export_importances",
    "score_saved_models",
    "select_best_model",
    "validation_curve",
]


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Score the whole feature table with every saved model and store the predictions."""
    features = feature_rows(spark, data_dir, features_dir)
    predictions = scoring.predict(
        features, load(spark, data_dir, "saved_models"), [*BY_SYMBOL.row_key, LABEL]
    )
    return write_table(
        predictions, output_folder(spark, out_dir, "score_saved_models") / "predictions"
    )


def validation_curve(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Compute each saved model's validation log loss after every boosting round."""
    val_df = only(
        pooled_split(load_or_materialize_features(spark, data_dir, features_dir)), VAL
    )
    return scoring.validation_curve(val_df, load(spark, data_dir, "saved_models"))


def early_stop(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the number of trees that early stopping selects for each saved model."""
    return scoring.early_stop(validation_curve(spark, data_dir), **options)


def export_importances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Rank each saved model's features by average split gain and write the top 20 as one CSV per model."""
    top_importances = scoring.top_features(
        scoring.feature_importances(load(spark, data_dir, "saved_models")), **options
    )
    write_importances(
        top_importances,
        output_folder(spark, out_dir, "export_importances") / "importances",
        by=["model"],
    )
    return top_importances


def select_best_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Save the model with the lowest validation loss as the current model, and evaluate only it on the test split."""
    split_df = pooled_split(load_or_materialize_features(spark, data_dir, features_dir))
    models = load(spark, data_dir, "saved_models")
    best_score = (
        scoring.predict_proba(only(split_df, VAL), models, [LABEL])
        .groupBy("model")
        .agg(metrics.log_loss().alias("val_log_loss"))
        .orderBy("val_log_loss", "model")
        .limit(1)
    )
    best_model = save_models(
        models.join(best_score, "model"),
        output_folder(spark, out_dir, "select_best_model") / "model",
    )
    test_metrics = (
        scoring.predict(only(split_df, TEST), best_model, [LABEL])
        .groupBy("model")
        .agg(
            count("*").alias("test_rows"),
            metrics.log_loss().alias("test_log_loss"),
            *metrics.class_scores()
        )
    )
    return best_model.select("model", "val_log_loss").join(test_metrics, "model")
