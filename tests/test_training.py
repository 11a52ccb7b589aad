"""Test model training on a synthetic signal, evaluation on held-out rows, and model persistence."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.models import alternatives
from barflow.models.alternatives import fit_forest, forest_predictions
from barflow.models.scoring import predict
from barflow.operators.splits import pooled_split
from barflow.plans import chain, features, robustness, sql
from barflow.series import BY_SYMBOL
from barflow.sources.tables import MissingInputError
from tests.compare import run_sql
from tests.market_data import (
    NAN,
    epoch_ms,
    minute,
    page,
    make_predictable_bars,
    table,
    write_tables,
)

FAST_TRAINING_PARAMS = {"rounds": 3, "max_depth": 2}
KEY_COLUMNS = ["symbol", "timestamp"]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    bars = make_predictable_bars(
        {"AAA/BBB": 700, "CCC/DDD": 690, "EEE/FFF": 300, "TINY/BBB": 40}
    )
    bars[100] = (*bars[100][:6], NAN)
    bars[650] = (*bars[650][:5], 0.0, 1.0)
    markets = [
        ("AAA/BBB", "north", "AAA", "BBB", "crypto", 0.0),
        ("CCC/DDD", "north", "CCC", "DDD", "forex", 0.0),
    ]
    return write_tables(tmp_path_factory.mktemp("planted"), bars=bars, markets=markets)


@pytest.fixture(scope="module")
def pooled(planted_dir) -> pd.DataFrame:
    return run_sql(sql.render_definition("pooled_features"), planted_dir).to_pandas()


@pytest.fixture(scope="module")
def noisy(spark):
    """Return training and validation sets whose label is weakly correlated with ``x``."""
    rng = np.random.default_rng(5)
    x, noise = rng.normal(size=(2, 900))
    rows = zip(
        ["A"] * 900,
        map(minute, range(900)),
        x,
        noise,
        (x + 2 * rng.normal(size=900) > 0).astype(int),
    )
    df = table(
        spark,
        rows,
        "symbol string, timestamp timestamp_ntz, x double, noise double, target bigint",
    )
    return df.where(F.minute("timestamp") < 40), df.where(F.minute("timestamp") >= 40)


def assert_accuracy_above(
    predictions_pdf: pd.DataFrame, rows: pd.DataFrame, threshold: float = 0.95
) -> None:
    key_and_label_columns = [*KEY_COLUMNS, "target"]
    assert sorted(
        predictions_pdf[key_and_label_columns].itertuples(index=False)
    ) == sorted(rows[key_and_label_columns].itertuples(index=False))
    assert predictions_pdf.probability.between(0, 1).all()
    assert (
        (predictions_pdf.probability > 0.5) == predictions_pdf.target
    ).mean() > threshold


def test_forest_trained_on_only_negative_labels_predicts_zero(noisy):
    negatives_df = noisy[0].where("target = 0")
    predictions_df = forest_predictions(
        fit_forest(negatives_df, ["x", "noise"], trees=2), negatives_df, []
    )
    assert set(predictions_df.collect()) == {(0.0, 0)}


def test_tuning_saves_candidate_with_lowest_validation_loss(
    spark, planted_dir, folder, pooled
):
    results_pdf = robustness.tune_classifier(
        spark, planted_dir, folder.path, max_depths=(1, 2), rounds=3
    ).toPandas()
    ranked_pdf = results_pdf.sort_values(["val_log_loss", "max_depth", "learning_rate"])
    assert list(ranked_pdf.chosen) == [True, False, False, False]
    split_counts = pooled.split.value_counts()
    assert set(zip(results_pdf.train_rows, results_pdf.val_rows)) == {
        (split_counts["train"], split_counts["val"])
    }
    (saved_model,) = spark.read.parquet((folder / "model").path).collect()
    assert (saved_model.max_depth, saved_model.learning_rate) == (
        ranked_pdf.max_depth.iloc[0],
        0.1,
    )


def test_walk_forward_retraining_has_no_label_leakage(spark, planted_dir, pooled):
    predictions_pdf = robustness.walk_forward_retraining(
        spark, planted_dir, **FAST_TRAINING_PARAMS
    ).toPandas()
    labelled_pdf = pooled.merge(
        run_sql(sql.render_definition("label_times"), planted_dir).to_pandas(),
        on=KEY_COLUMNS,
    )
    assert set(predictions_pdf.fold) == {1, 2, 3, 4}
    for fold, fold_predictions_pdf in predictions_pdf.groupby("fold"):
        fold_pdf = labelled_pdf[5 * labelled_pdf.pos // len(labelled_pdf) == fold]
        assert_accuracy_above(fold_predictions_pdf, fold_pdf)
        assert set(fold_predictions_pdf.train_rows) == {
            (labelled_pdf.label_time < fold_pdf.timestamp.min()).sum()
        }


def test_shared_signal_generalizes_across_asset_classes(spark, planted_dir, pooled):
    results = robustness.cross_asset_holdout(
        spark, planted_dir, **FAST_TRAINING_PARAMS
    ).collect()
    grouped_labels = pooled.groupby(
        [pooled.symbol.map({"AAA/BBB": "crypto", "CCC/DDD": "forex"}), "split"]
    ).target
    assert len(results) == 4
    for row in results:
        train_labels = grouped_labels.get_group((row.train_class, "train"))
        val_labels = grouped_labels.get_group((row.eval_class, "val"))
        assert (row.train_rows, row.eval_rows, row.up_share) == (
            len(train_labels),
            len(val_labels),
            pytest.approx(val_labels.mean()),
        )
        assert row.accuracy > 0.95


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, folder):
    candles = [
        [epoch_ms(timestamp), *ohlcv]
        for _, timestamp, *ohlcv in make_predictable_bars({"AAA/BBB": 224})
    ]
    pages = [
        page(1, candles),
        page(2, candles[:124], exchange="south"),
        page(3, candles[:9], "TINY/BBB"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        candle_pages=[*pages, page(4, candles, timeframe="5m"), page(5, None)],
    )

    with pytest.raises(MissingInputError, match="Run the stage 'ingest' first"):
        chain.pages_to_model(spark, data_dir, folder.path, stage="features")
    chain.pages_to_model(spark, data_dir, folder.path, stage="ingest")
    with pytest.raises(MissingInputError, match="Run the stage 'features' first"):
        chain.pages_to_model(spark, data_dir, folder.path, stage="train")

    summary_df = chain.pages_to_model(
        spark, str(tmp_path / "pages_are_gone"), folder.path, **FAST_TRAINING_PARAMS
    )
    assert chain.finished_stages(folder) == list(chain.STAGES)
    assert sorted(summary_df.collect()) == [
        ("north", "AAA/BBB", 224, 200, 110, 45, 45, pytest.approx(1, abs=0.1)),
        ("north", "TINY/BBB", 9, 0, 0, 0, 0, None),
        ("south", "AAA/BBB", 124, 100, 100, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("rows", "tasks"), [(100_000, 7), (10_000_000, 72), (60_000_000, 151)]
)
def test_forest_and_regression_partition_size_grows_before_partition_count(
    noisy, rows, tasks
):
    assert (
        alternatives._repartition_deterministically(
            noisy[0], rows, BY_SYMBOL
        ).rdd.getNumPartitions()
        == tasks
    )
