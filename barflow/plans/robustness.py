"""Robustness checks for the direction classifier: hyperparameter tuning, walk-forward and cross-asset validation."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from barflow.functions import metrics
from barflow.functions.times import time_literal
from barflow.models.boosting import Boosting, Fit, train_candidates, train_classifier
from barflow.models.ensemble import model_table
from barflow.models.scoring import predict
from barflow.operators.evaluation import classification_metrics
from barflow.operators.features import LABEL, LABEL_TIME, input_columns
from barflow.operators.lookups import join_summary, broadcast_or_materialize
from barflow.operators.markets import with_market
from barflow.operators.splits import TRAIN, VAL, only, assign_pooled_folds, pooled_split
from barflow.parallel import run_concurrently
from barflow.plans.features import load_or_materialize_features
from barflow.schemas import SAVED_MODELS_SCHEMA
from barflow.series import BY_SYMBOL
from barflow.sources.model_files import save_models
from barflow.sources.reports import publish
from barflow.sources.tables import empty_table, load, write_table
from barflow.sources.workspace import output_folder

__all__ = ["cross_asset_holdout", "tune_classifier", "walk_forward_retraining"]

# These checks have no validation set for early stopping, so they use a model too small to overfit.
SMALL_MODEL = Boosting(rounds=10, max_depth=3)


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.05, 0.1),
    features_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Grid search depth and learning rate, save the model with the lowest validation loss, and return all results."""
    split_df = pooled_split(load_or_materialize_features(spark, data_dir, features_dir))
    val_df = only(split_df, VAL)

    def build_candidate_row(params: Boosting, fit: Fit) -> DataFrame:
        metadata = {
            **asdict(params),
            "best_round": fit.best_round,
            "train_rows": fit.train_rows,
        }
        model = model_table(
            spark,
            {f"depth_{params.max_depth}_rate_{params.learning_rate}": fit.ensemble},
        )
        return model.withColumns({name: lit(value) for name, value in metadata.items()})

    combinations = product(max_depths, learning_rates)
    grid = [
        Boosting(max_depth=depth, learning_rate=rate, **settings)
        for depth, rate in combinations
    ]
    models = reduce(
        DataFrame.union,
        map(
            build_candidate_row,
            grid,
            train_candidates(split_df, input_columns(split_df), grid),
        ),
    )
    metric_exprs = [
        metrics.log_loss().alias("val_log_loss"),
        metrics.accuracy().alias("val_accuracy"),
    ]
    scores = broadcast_or_materialize(
        predict(val_df, models, [LABEL])
        .groupBy("model")
        .agg(count("*").alias("val_rows"), *metric_exprs)
    )
    results = models.join(scores, "model", "left").fillna(0, ["val_rows"])
    best_df = results.orderBy("val_log_loss", "max_depth", "learning_rate").limit(1)
    best_row = (
        save_models(best_df, output_folder(spark, out_dir, "tune_classifier") / "model")
        .select("model")
        .first()
    )
    return results.select(
        "max_depth",
        "learning_rate",
        col("train_rows").cast("bigint"),
        "val_rows",
        "best_round",
        "val_log_loss",
        "val_accuracy",
        (col("model") == best_row.model).alias("chosen"),
    )


def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folds: int = 5,
    features_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Split history into time-based folds and score each with a model trained on the labels known at its start."""
    out = output_folder(spark, out_dir, "walk_forward_retraining")
    features = load_or_materialize_features(
        spark, data_dir, features_dir, label_time=True
    )
    folds_df = assign_pooled_folds(features, folds)
    fold_starts = dict(folds_df.groupBy("fold").agg(F.min("timestamp")).collect())
    train_sets = {
        f"fold_{k}": features.where(col(LABEL_TIME) < time_literal(fold_starts.get(k)))
        for k in range(1, folds)
    }
    models = save_models(
        _fit_models(spark, train_sets, input_columns(features), settings),
        out / "models",
    )

    def predict_fold(fold: int) -> DataFrame:
        model = models.where(col("model") == f"fold_{fold}")
        return predict(
            folds_df.where(col("fold") == fold),
            model,
            [*BY_SYMBOL.row_key, "fold", LABEL],
        )

    forecasts = join_summary(
        reduce(DataFrame.union, map(predict_fold, range(1, folds))),
        _select_train_sizes(models),
        ["model"],
    )
    columns = [
        *BY_SYMBOL.row_key,
        "fold",
        "train_rows",
        LABEL,
        "probability",
        "prediction",
    ]
    predictions = write_table(forecasts.select(*columns), out / "predictions")
    publish(out, fold_metrics=classification_metrics(predictions, ["fold"]))
    return predictions


def cross_asset_holdout(
    spark: SparkSession, data_dir: str, features_dir: str | None = None, **settings
) -> DataFrame:
    """Train one model per asset class and evaluate it on the validation split of every class."""
    features = load_or_materialize_features(spark, data_dir, features_dir)
    asset_class = col("asset_class")
    split_df = with_market(
        pooled_split(features), load(spark, data_dir, "markets"), "asset_class"
    )
    split_df = split_df.where(asset_class.isNotNull())
    train_df = only(split_df, TRAIN)
    trainable_classes = (
        train_df.groupBy(asset_class)
        .agg((F.min(LABEL) < F.max(LABEL)).alias("has_both"))
        .where("has_both")
    )
    train_sets = {
        name: train_df.where(asset_class == name)
        for name, _ in trainable_classes.collect()
    }
    models = _fit_models(spark, train_sets, input_columns(features), settings)
    metric_exprs = {
        "eval_rows": count("*"),
        "up_share": avg(LABEL),
        "accuracy": metrics.accuracy(),
        "log_loss": metrics.log_loss(),
    }
    return (
        predict(only(split_df, VAL), models, ["asset_class", LABEL])
        .groupBy("model", "asset_class")
        .agg(*(expr.alias(name) for name, expr in metric_exprs.items()))
        .join(_select_train_sizes(models), "model")
        .select(
            col("model").alias("train_class"),
            asset_class.alias("eval_class"),
            "train_rows",
            *metric_exprs,
        )
    )


def _fit_models(
    spark: SparkSession,
    train_sets: dict[str, DataFrame],
    input_cols: list[str],
    settings: dict,
) -> DataFrame:
    """Train a small model on each named training set concurrently and return the models with their ``train_rows``."""

    def fit_model(name: str) -> DataFrame:
        train_df = train_sets[name].withColumn("split", lit(TRAIN))
        fit = train_classifier(train_df, input_cols, replace(SMALL_MODEL, **settings))
        return model_table(spark, {name: fit.ensemble}).withColumn(
            "train_rows", lit(fit.train_rows)
        )

    empty_df = empty_table(spark, f"{SAVED_MODELS_SCHEMA}, train_rows bigint")
    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(fit_model, name) for name in train_sets]),
        empty_df,
    )


def _select_train_sizes(models: DataFrame) -> DataFrame:
    return models.select("model", "train_rows")
