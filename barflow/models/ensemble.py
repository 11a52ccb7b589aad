"""A boosted-tree model and its scaler, stored as one row of a model table (see ``schemas.SAVED_MODELS_SCHEMA``)."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.functions.metrics import PROBABILITY_FLOOR
from barflow.schemas import SAVED_MODELS_SCHEMA


class InputFeature(NamedTuple):
    feature: str
    mean: float
    scale: float


class Node(NamedTuple):
    """A decision tree node.

    A split routes scaled values below its threshold to node 2n+1 and all others to 2n+2. A leaf has no feature.
    """

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None
    leaf: float | None = None


@dataclass(frozen=True)
class Ensemble:
    base_margin: float
    inputs: list[InputFeature]
    nodes: list[Node]

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Ensemble":
        inputs = [InputFeature(**feat) for feat in record["inputs"]]
        nodes = [Node(**node) for node in record["nodes"]]
        return cls(record["base_margin"], inputs, nodes)

    def to_record(self) -> dict[str, Any]:
        return {
            "base_margin": self.base_margin,
            "inputs": [feat._asdict() for feat in self.inputs],
            "nodes": [node._asdict() for node in self.nodes],
        }

    @property
    def rounds(self) -> int:
        return max((node.tree for node in self.nodes), default=0)

    def first_trees(self, num_trees: int) -> "Ensemble":
        return replace(
            self, nodes=[node for node in self.nodes if node.tree <= num_trees]
        )

    def margins(self, rows: pa.Table) -> Iterator[np.ndarray]:
        """Yield the per-row log-odds of class 1: the base margin first, then the cumulative margin after each tree."""
        scaled = {
            name: (np.asarray(rows[name], dtype=float) - mean) / scale
            for name, mean, scale in self.inputs
        }
        margin = np.full(len(rows), self.base_margin)
        yield margin
        for _, nodes in groupby(sorted(self.nodes), key=lambda node: node.tree):
            margin = margin + tree_output({node.node: node for node in nodes}, scaled)
            yield margin

    def probability(self, rows: pa.Table) -> np.ndarray:
        return sigmoid(deque(self.margins(rows), maxlen=1).pop())


def model_table(spark: SparkSession, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    return record_table(
        spark,
        [{"model": name, **model.to_record()} for name, model in ensembles.items()],
        SAVED_MODELS_SCHEMA,
    )


def record_table(
    spark: SparkSession, records: list[dict[str, Any]], schema: str | StructType
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def tree_output(
    tree: Mapping[int, Node], scaled_features: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return the tree's leaf value for each row.

    Each split is evaluated on all rows and selects between two compact arrays of leaf indices. These operations use
    contiguous memory and are several times faster than traversing the tree for each row by indexing.
    """
    leaf_values = []
    index_type = np.min_scalar_type(len(tree)).type

    def get_leaf_indices(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if node.feature is None:
            leaf_values.append(node.leaf)
            return index_type(len(leaf_values) - 1)
        left = get_leaf_indices(2 * node_id + 1)
        right = get_leaf_indices(2 * node_id + 2)
        right_mask = (scaled_features[node.feature] >= node.threshold).view(np.uint8)
        both_are_leaves = left.ndim == right.ndim == 0
        return left + (right_mask if both_are_leaves else (right - left) * right_mask)

    leaf_indices = get_leaf_indices(0)
    return np.array(leaf_values).take(leaf_indices)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def log_losses(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        odds_against = np.exp(margin * (1.0 - 2.0 * label))
    return np.log(np.minimum(1 + odds_against, 1 / PROBABILITY_FLOOR))


def summed_log_loss(margin: np.ndarray, label: np.ndarray) -> float:
    return float(log_losses(margin, label).sum())
