"""Per-series linear baselines: logistic regression for direction and ridge regression for returns.

Both apply an L2 penalty to the weights of the standardised inputs, but not the intercept. A fitted model is a table
with one row per series and ``term``, holding its ``weight`` and the ``mean`` and ``scale`` used to standardise it.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays, when

from barflow.functions.scalar import quote_identifier
from barflow.models.ensemble import sigmoid
from barflow.operators.features import LABEL
from barflow.operators.lookups import join_summary, broadcast_or_materialize
from barflow.operators.moments import Moments, derive_from_moments, sum_by_group
from barflow.operators.scaling import apply_scaler, collect_feature_arrays, fit_scaler
from barflow.operators.shards import SHARD, SHARD_COUNT, shard_counts, with_shard
from barflow.schemas import extend_schema
from barflow.series import BY_SYMBOL, Series

INTERCEPT = "intercept"

_MAX_NEWTON_STEPS = 100
# A fit has converged when the next step's predicted loss reduction per row is below this value.
_TOLERANCE = 1e-8


class _NewtonState(NamedTuple):
    """Newton solver state for one series: the ``trial`` weights to evaluate next and the best weights so far."""

    trial: np.ndarray
    best: np.ndarray
    objective: float = math.inf
    done: bool = False


_NEWTON_STATE_FIELDS = (
    "trial array<double>, best array<double>, objective double, done boolean"
)


def fit_ridge(
    train: DataFrame,
    inputs: Sequence[str],
    target: str,
    penalty: float = 1.0,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Minimise the squared errors plus ``penalty`` times the squared weights, using each series' covariance matrix."""
    terms = [INTERCEPT, *inputs]

    def solve(moments: Moments) -> dict[str, object]:
        scale = moments.scale[:-1]
        non_constant = ~moments.constant[:-1]
        gram = (
            np.nan_to_num(moments.correlation[:-1, :-1])
            + np.eye(len(scale)) * penalty / moments.rows
        )
        weights = np.linalg.solve(
            gram, non_constant * moments.covariance[:-1, -1] / scale
        )
        return {
            "term": terms,
            "train_rows": moments.rows,
            "weight": [moments.mean[-1], *weights],
            "mean": [0.0, *moments.mean[:-1]],
            "scale": [1.0, *scale],
        }

    fields = "term string, train_rows bigint, weight double, mean double, scale double"
    return derive_from_moments(train, series.keys, [*inputs, target], solve, fields)


def fit_logistic(
    train: DataFrame,
    inputs: Sequence[str],
    penalty: float = 1.0,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Minimise the total log loss plus half of ``penalty`` times the squared weights, using Newton's method.

    Each series is warm-started from the fit on its first shard, which is final for single-shard series. Multi-shard
    series then iterate together: each step aggregates all their gradients and Hessians in one pass over the rows.
    """
    keys, inputs = list(series.keys), list(inputs)
    scaler = broadcast_or_materialize(fit_scaler(train, inputs, keys))
    # An infinite scale turns a constant input into zeros, so its weight stays 0.
    masked_scaler = scaler.withColumn(
        "scale", when(col("constant"), math.inf).otherwise(col("scale"))
    )
    design = apply_scaler(train, masked_scaler, inputs, keys).withColumn(
        INTERCEPT, lit(1.0)
    )
    terms = [INTERCEPT, *inputs]
    schema = extend_schema(train.schema, keys, _NEWTON_STATE_FIELDS)

    def fit_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        matrix = shard[[LABEL, *terms]].to_numpy(dtype=float)
        state = _NewtonState(np.zeros(len(terms)), np.zeros(len(terms)))
        for _ in range(_MAX_NEWTON_STEPS):
            state = _newton_step(
                state,
                _newton_sums(np.column_stack([matrix[:, 1:] @ state.trial, matrix])),
                penalty,
            )
            if state.done:
                break
        is_single_shard = shard[SHARD_COUNT].iat[0] == 1
        return pd.DataFrame(
            [
                (
                    *key,
                    *(
                        state
                        if is_single_shard
                        else _NewtonState(state.best, state.best)
                    ),
                )
            ]
        )

    def update_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.to_dict("records")):
            state = _newton_step(
                _NewtonState(*(row[field] for field in _NewtonState._fields)),
                row["sums"],
                penalty,
            )
            yield pd.DataFrame([{key: row[key] for key in keys} | state._asdict()])

    first_shards = with_shard(design, shard_counts(train, series), series).where(
        col(SHARD) == 0
    )
    states = broadcast_or_materialize(
        first_shards.select(*keys, SHARD_COUNT, LABEL, *terms)
        .groupBy(*keys)
        .applyInPandas(fit_shard, schema)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        unconverged = states.where(~col("done"))
        if unconverged.isEmpty():
            return _model_rows(states, scaler, terms, keys)
        rows = join_summary(
            design, unconverged.select(*keys, "trial"), keys
        ).withColumn("_margin", _dot(terms, "trial"))
        sums = sum_by_group(rows, keys, ["_margin", LABEL, *terms], _newton_sums)
        states = broadcast_or_materialize(
            states.where("done").union(
                join_summary(sums, unconverged, keys).mapInPandas(update_states, schema)
            )
        )
    raise ArithmeticError(
        f"Logistic regression did not converge in {_MAX_NEWTON_STEPS} steps."
    )


def with_linear_score(
    rows: DataFrame,
    model: DataFrame,
    inputs: Sequence[str],
    name: str,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Add column ``name``: the intercept plus the weighted, standardised inputs. Series without a model are dropped."""
    slopes = model.withColumns(
        {"feature": col("term"), "slope": col("weight") / col("scale")}
    )
    vectors = collect_feature_arrays(
        slopes, [*inputs, INTERCEPT], series.keys, {"_slope": "slope", "_mean": "mean"}
    )
    products = (
        f"({quote_identifier(feature)} - _mean[{index}]) * _slope[{index}]"
        for index, feature in enumerate(inputs)
    )
    score = expr(" + ".join([*products, f"_slope[{len(inputs)}]"]))
    return join_summary(rows, vectors, series.keys).select(
        *rows.columns, score.alias(name)
    )


def _dot(columns: Sequence[str], weights_col: str) -> Column:
    return expr(
        " + ".join(
            f"{quote_identifier(name)} * {weights_col}[{index}]"
            for index, name in enumerate(columns)
        )
    )


def _model_rows(
    states: DataFrame, scaler: DataFrame, terms: list[str], keys: list[str]
) -> DataFrame:
    weights = states.select(
        *keys, explode(map_from_arrays(lit(terms), "best")).alias("term", "weight")
    )
    intercept = {"feature": lit(INTERCEPT), "mean": lit(0.0), "scale": lit(1.0)}
    scaling = scaler.unionByName(
        scaler.where(col("feature") == terms[-1]).withColumns(intercept)
    )
    joined = weights.join(scaling.withColumnRenamed("feature", "term"), [*keys, "term"])
    return joined.select(*keys, "term", "train_rows", "weight", "mean", "scale")


def _newton_sums(rows: np.ndarray) -> np.ndarray:
    """Return the row count, loss, gradient and Hessian as one flat array. Each row holds margin, label and terms."""
    margin = rows[:, 0]
    label = rows[:, 1]
    terms = rows[:, 2:]
    probability = sigmoid(margin)
    loss = np.sum(np.logaddexp(0, margin) - label * margin)
    hessian = (terms.T * (probability * (1 - probability))) @ terms
    return np.concatenate(
        [[len(rows), loss], terms.T @ (probability - label), hessian.ravel()]
    )


def _newton_step(state: _NewtonState, sums: np.ndarray, penalty: float) -> _NewtonState:
    """Take a Newton step from the trial weights, or backtrack halfway to the best ones if the objective increased."""
    num_terms = len(state.trial)
    (row_count, loss), gradient, hessian = np.split(sums, [2, 2 + num_terms])
    penalties = np.append(0.0, np.full(num_terms - 1, penalty))
    objective = loss + penalties @ state.trial**2 / 2
    if objective > state.objective:
        return state._replace(trial=(state.trial + state.best) / 2)
    gradient = gradient + penalties * state.trial
    step = np.linalg.solve(
        hessian.reshape(num_terms, num_terms) + np.diag(penalties), gradient
    )
    return _NewtonState(
        state.trial - step,
        state.trial,
        objective,
        bool(gradient @ step / 2 < _TOLERANCE * row_count),
    )
