"""Test saved-model scoring against a reference implementation that traverses each tree row by row."""

import csv
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.models.ensemble import Ensemble, InputFeature, Node, model_table
from barflow.models.scoring import early_stop, predict
from barflow.operators.features import build_unlabelled_features
from barflow.plans import scoring, sql, streams
from barflow.settings import BROADCAST_VALUES
from barflow.sources.tables import SchemaMismatchError, load
from tests.compare import assert_tables_equal, run_sql, tuned
from tests.market_data import make_bars, collect_in_time_order, table

SINGLE_SPLIT_MODEL = Ensemble(
    0.0,
    [InputFeature("volume", 1, 2)],
    [Node(1, 0, "volume", 1, 1), Node(1, 1, leaf=0), Node(1, 2, leaf=1)],
)


def compute_staged_probabilities(model: dict, rows: pd.DataFrame) -> np.ndarray:
    """Return each row's predicted probability after each boosting round."""
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}

    def get_leaf_value(tree_id: int, scaled_features: dict) -> float:
        node = nodes[tree_id, 0]
        while node["feature"]:
            node = nodes[
                tree_id,
                2 * node["node"]
                + (1 if scaled_features[node["feature"]] < node["threshold"] else 2),
            ]
        return node["leaf"]

    leaf_values = []
    for row in rows.to_dict("records"):
        scaled_features = {
            spec["feature"]: (row[spec["feature"]] - spec["mean"]) / spec["scale"]
            for spec in model["inputs"]
        }
        leaf_values.append(
            [
                get_leaf_value(tree_id, scaled_features)
                for tree_id in range(1, max(nodes)[0] + 1)
            ]
        )
    return 1 / (1 + np.exp(-model["base_margin"] - np.cumsum(leaf_values, axis=1)))


def compute_staged_log_losses(model: dict, rows: pd.DataFrame) -> np.ndarray:
    probabilities = compute_staged_probabilities(model, rows)
    return -np.log(
        np.where(rows[["target"]] == 1, probabilities, 1 - probabilities)
    ).mean(axis=0)


def scored(models: dict, rows: pd.DataFrame, keep: list[str]) -> pa.Table:
    per_model_scores = [
        rows[keep].assign(
            model=name, probability=compute_staged_probabilities(model, rows)[:, -1]
        )
        for name, model in models.items()
    ]
    scores_pdf = pd.concat(per_model_scores)[["model", *keep, "probability"]]
    return pa.Table.from_pandas(
        scores_pdf.assign(prediction=(scores_pdf.probability > 0.5).astype(int)),
        preserve_index=False,
    )


@pytest.fixture(scope="module")
def models(odd_dir) -> dict[str, dict]:
    return {
        model["model"]: model
        for model in pq.read_table(f"{odd_dir}/saved_models.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def features(odd_dir) -> pd.DataFrame:
    return run_sql(sql.render_definition("pooled_features"), odd_dir).to_pandas()


@pytest.mark.parametrize("broadcast_values", [BROADCAST_VALUES.default, 10])
def test_single_and_multi_pass_scores_match_reference(
    spark, odd_dir, models, features, broadcast_values
):
    with tuned(spark, {BROADCAST_VALUES: broadcast_values}):
        actual_df = scoring.score_saved_models(spark, odd_dir)
    assert_tables_equal(
        actual_df, scored(models, features, ["symbol", "timestamp", "target"])
    )


def test_live_scores_include_unlabelled_bars(spark, odd_dir, models, features):
    inputs_pdf = (
        build_unlabelled_features(load(spark, odd_dir, "bars")).toArrow().to_pandas()
    )
    assert set(zip(inputs_pdf.symbol, inputs_pdf.timestamp)) > set(
        zip(features.symbol, features.timestamp)
    )
    assert_tables_equal(
        streams.stream_scores(spark, odd_dir),
        scored(models, inputs_pdf, ["symbol", "timestamp"]),
    )


def test_validation_curve_and_early_stopping_match_reference(
    spark, odd_dir, models, features
):
    val_pdf = features[features.split == "val"]
    curve_pdf = scoring.validation_curve(spark, odd_dir).toPandas().sort_values("round")
    early_stops = {
        row.model: row for row in scoring.early_stop(spark, odd_dir).collect()
    }
    assert set(curve_pdf.val_rows) == {len(val_pdf)}
    for name, model in models.items():
        expected_losses = compute_staged_log_losses(model, val_pdf)
        np.testing.assert_allclose(
            curve_pdf[curve_pdf.model == name].log_loss, expected_losses, rtol=1e-10
        )
        plateau_rounds = [
            k
            for k in range(1, len(expected_losses) + 1)
            if k - 1 - expected_losses[:k].argmin() == 10
        ]
        stop_round = plateau_rounds[0] if plateau_rounds else len(expected_losses)
        losses_until_stop = expected_losses[:stop_round]
        assert early_stops[name][1:] == (
            losses_until_stop.argmin() + 1,
            pytest.approx(losses_until_stop.min()),
            stop_round,
            bool(plateau_rounds),
        )


def test_early_stop_does_not_count_equal_loss_as_improvement(spark):
    losses_by_round = enumerate([0.70, 0.65, 0.66, 0.65, 0.60], start=1)
    curve_df = table(
        spark,
        [("m", *round_loss) for round_loss in losses_by_round],
        "model string, round int, log_loss double",
    )
    assert early_stop(curve_df, patience=2).collect() == [("m", 2, 0.65, 4, True)]
    assert early_stop(curve_df, patience=3).collect() == [("m", 5, 0.60, 5, False)]


def test_importances_are_written_in_rank_order(spark, odd_dir, folder):
    ranked_rows = (
        scoring.export_importances(spark, odd_dir, folder.path)
        .where("model = 'deep'")
        .orderBy("rank")
        .collect()
    )
    (csv_path,) = Path(folder.path).glob("importances/model=deep/*.csv")
    header, *csv_rows = csv.reader(csv_path.read_text().splitlines())
    assert header == ["feature", "importance"]
    assert [(feature, float(importance)) for feature, importance in csv_rows] == [
        (row.feature, row.importance) for row in ranked_rows
    ]


def test_value_at_threshold_takes_right_branch_and_half_probability_predicts_zero(
    spark,
):
    predictions_df = predict(
        make_bars(spark, volumes=[2.9, 3]),
        model_table(spark, {"m": SINGLE_SPLIT_MODEL}),
        ["timestamp"],
    )
    assert collect_in_time_order(predictions_df, "prediction") == [0, 1]


def test_predict_raises_on_missing_feature_column(spark):
    with pytest.raises(SchemaMismatchError, match="volume"):
        predict(
            make_bars(spark, volumes=[1]).drop("volume"),
            model_table(spark, {"m": SINGLE_SPLIT_MODEL}),
            [],
        )
