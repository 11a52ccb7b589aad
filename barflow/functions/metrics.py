"""Aggregate metrics for evaluating predictions. Class 1 is the positive class, and an undefined ratio is 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from barflow.functions.scalar import column, flag

# Log loss clips probabilities to this minimum, so it stays finite for a confidently wrong prediction.
PROBABILITY_FLOOR = 1e-15


def sigmoid(margin: Column | str) -> Column:
    return 1 / (1 + exp(-column(margin)))


def predicted_class(
    probability: Column | str = "probability", threshold: float = 0.5
) -> Column:
    return flag(column(probability) > threshold)


def ratio(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_counts(
    label: str = "target", prediction: str = "prediction"
) -> list[Column]:
    """Return the confusion matrix counts as ``tp``, ``fp``, ``fn`` and ``tn``."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        count_if((col(label) == actual) & (col(prediction) == predicted)).alias(name)
        for name, (actual, predicted) in cells.items()
    ]


def class_scores(label: str = "target", prediction: str = "prediction") -> list[Column]:
    """Return aggregate columns named ``accuracy``, ``precision``, ``recall`` and ``f1``."""
    return [
        metric(label, prediction).alias(metric.__name__)
        for metric in (accuracy, precision, recall, f1)
    ]


def accuracy(label: str = "target", prediction: str = "prediction") -> Column:
    return avg((col(label) == col(prediction)).cast("double"))


def precision(label: str = "target", prediction: str = "prediction") -> Column:
    return ratio(F.sum(col(label) * col(prediction)), F.sum(prediction))


def recall(label: str = "target", prediction: str = "prediction") -> Column:
    return ratio(F.sum(col(label) * col(prediction)), F.sum(label))


def f1(label: str = "target", prediction: str = "prediction") -> Column:
    return ratio(
        2 * F.sum(col(label) * col(prediction)), F.sum(label) + F.sum(prediction)
    )


def log_loss(label: str = "target", probability: str = "probability") -> Column:
    """Return the mean negative log probability of the true class."""
    true_class_prob = when(col(label) == 1, col(probability)).otherwise(
        1 - col(probability)
    )
    return avg(-log(greatest(true_class_prob, lit(PROBABILITY_FLOOR))))


def mean_squared_error(actual: str, predicted: str) -> Column:
    error = col(predicted) - col(actual)
    return avg(error * error)


def mean_absolute_error(actual: str, predicted: str) -> Column:
    return avg(F.abs(col(predicted) - col(actual)))
