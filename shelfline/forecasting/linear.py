"""Ordinary least squares from weekly cross-product matrices.

A single aggregation computes each week's sufficient statistics. Fitting on any set of weeks then
reduces to solving a 6x6 system, so a backtest can refit before every week without rescanning the
examples.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.forecasting.features import (
    DEMAND_FEATURES,
    FEATURES,
    TRAIN_FRACTION,
    assign_train_test_split,
)

# Scaling a mean by its window length gives an integer. Integer sums are order-independent,
# so the fit does not depend on how the examples are partitioned.
_INTEGER_SCALE_FACTORS = dict.fromkeys(FEATURES, 1) | {
    name: end - start + 1 for name, (start, end) in DEMAND_FEATURES.items()
}

# Singular values below this relative cutoff are treated as zero. This handles rank deficiency,
# e.g. when all training weeks fall in the same month.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class WeekMoments:
    """One week's sufficient statistics: summed cross-products of (1, scaled features, demand)."""

    date: date
    side: str | None
    examples: int
    products: np.ndarray


def compute_weekly_moments(
    examples: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> list[WeekMoments]:
    """Return each week's moments in date order, collecting only one small row per week."""
    scaled_features = (
        F.rint(F.col(name) * factor) for name, factor in _INTEGER_SCALE_FACTORS.items()
    )
    values = [F.lit(1.0), *scaled_features, F.col("units_sold").cast("double")]
    terms = examples.select(
        "date", *(value.alias(f"t{i}") for i, value in enumerate(values))
    )
    upper_indices = np.triu_indices(len(values))
    sums = F.array(*(F.expr(f"sum(t{i} * t{j})") for i, j in zip(*upper_indices)))
    weekly_sums = terms.groupBy("date").agg(
        F.count("*").alias("examples"), sums.alias("sums")
    )

    def to_symmetric_matrix(sums: list[float]) -> np.ndarray:
        matrix = np.empty((len(values), len(values)), dtype=object)
        matrix[upper_indices] = matrix[upper_indices[::-1]] = np.array(
            [*map(int, sums)], dtype=object
        )
        return matrix

    rows = (
        assign_train_test_split(weekly_sums, train_fraction).orderBy("date").collect()
    )
    return [
        WeekMoments(row.date, row.side, row.examples, to_symmetric_matrix(row.sums))
        for row in rows
    ]


def fit_linear(moments: np.ndarray) -> list[float]:
    """Return the unregularised intercept and weights, given summed ``WeekMoments.products``."""
    count, sums = moments[0, 0], moments[0, 1:]
    # Centre using Python's arbitrary-precision integers to avoid catastrophic cancellation.
    centred = (count * moments[1:, 1:] - np.outer(sums, sums)).astype(float)
    gram, target = centred[:-1, :-1], centred[:-1, -1]

    scale = np.sqrt(np.maximum(np.diag(gram), 1))
    scaled_weights, *_ = np.linalg.lstsq(
        gram / np.outer(scale, scale), target / scale, _RANK_TOLERANCE
    )
    weights = scaled_weights / scale
    means = (sums / count).astype(float)
    intercept = means[-1] - means[:-1] @ weights
    return [float(intercept), *(weights * [*_INTEGER_SCALE_FACTORS.values()]).tolist()]


def linear_prediction(weights: Column) -> Column:
    """Build the prediction expression, given the result of ``fit_linear`` as an array column."""
    return sum(
        (weights[i] * F.col(name) for i, name in enumerate(FEATURES, start=1)),
        weights[0],
    )
