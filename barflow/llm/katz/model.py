"""Katz model persistence and Good-Turing discounting."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barflow.sources.files import Location
from barflow.sources.tables import read_table

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5


@dataclass(frozen=True)
class Summary:
    """Model metadata and global statistics needed by every task."""

    shards: int
    shard_words: int  # approximate number of tokens per shard
    tokens: int  # training token count, including end-of-text markers
    vocabulary: int  # number of distinct training tokens
    freed: float  # unigram count mass removed by discounting
    discounts: Sequence[
        Sequence[float]
    ]  # per n-gram order, for counts 1 to MAX_DISCOUNTED_COUNT

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def word_total(self) -> int:
        """Denominator for unigram probabilities. Reserves one token for unknown words if discounting freed no mass."""
        return self.tokens + (self.freed == 0)

    @property
    def unknown_words(self) -> float:
        """Number of unknown words sharing the discounted mass, chosen so each is as likely as a word seen once."""
        return max(1.0, self.freed / self.discounts[0][0])

    @property
    def unknown_probability(self) -> float:
        return (self.freed or 1) / self.word_total / self.unknown_words

    def discounted(self, counts: np.ndarray, order: int) -> np.ndarray:
        return (
            counts
            * np.array([0.0, *self.discounts[order - 1], 1.0])[
                counts.clip(max=MAX_DISCOUNTED_COUNT + 1)
            ]
        )


@dataclass(frozen=True)
class KatzModel:
    """A model stored as a directory with a summary file and one table per order (``order=1`` is the vocabulary)."""

    folder: Location
    summary: Summary

    @classmethod
    def load(cls, folder: Location) -> "KatzModel":
        return cls(folder, Summary(**json.loads((folder / "summary.json").read_text())))

    def save_summary(self) -> None:
        """Write the summary file. Call this last so that a partially written model cannot be loaded."""
        (self.folder / "summary.json").write_text(json.dumps(asdict(self.summary)))

    def table(self, order: int) -> DataFrame:
        return read_table(self.folder / f"order={order}")


def count_spectrum(counts: np.ndarray) -> np.ndarray:
    """Return the frequency spectrum (counts of counts) for counts 1 to ``MAX_DISCOUNTED_COUNT + 1``."""
    return np.bincount(
        counts.clip(max=MAX_DISCOUNTED_COUNT + 2), minlength=MAX_DISCOUNTED_COUNT + 3
    )[1:-1]


def total_spectrum(shards: DataFrame) -> list[int]:
    """Sum the ``spectrum`` column element-wise across all shards."""
    totals = shards.agg(
        *(F.sum(col("spectrum")[index]) for index in range(MAX_DISCOUNTED_COUNT + 1))
    ).first()
    return [total or 0 for total in totals]


def good_turing_discounts(spectrum: Sequence[int]) -> list[float]:
    """Compute Katz discount ratios for counts 1 to ``MAX_DISCOUNTED_COUNT``.

    Very small or heavily duplicated corpora have irregular spectra. Ratios that are undefined or outside (0, 1) fall
    back to 1.
    """
    correction = (
        (MAX_DISCOUNTED_COUNT + 1) * spectrum[MAX_DISCOUNTED_COUNT] / spectrum[0]
        if spectrum[0]
        else 1
    )

    def compute_discount(count: int) -> float:
        if correction >= 1 or not spectrum[count - 1]:
            return 1.0
        discount = (
            (count + 1) * spectrum[count] / (count * spectrum[count - 1]) - correction
        ) / (1 - correction)
        return discount if 0 < discount < 1 else 1.0

    return [compute_discount(count) for count in range(1, MAX_DISCOUNTED_COUNT + 1)]
