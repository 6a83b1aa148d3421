"""Single-pass standardization and least squares regression.

Spark aggregates the data to means and covariances. The resulting system has one equation per
predictor regardless of row count, and its solution stays exact when predictors are collinear.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    lit,
    posexplode,
    stddev_pop,
)

# A standard deviation this small relative to the mean is floating-point noise in a constant column.
_NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, column means and population covariance matrix."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def pooled(cls, groups: Sequence[Moments]) -> Moments:
        """Combine per-group moments into overall moments."""
        counts = [group.count for group in groups]
        mean = np.average([group.mean for group in groups], axis=0, weights=counts)
        second_moments = [
            g.covariance + np.outer(g.mean - mean, g.mean - mean) for g in groups
        ]
        return cls(
            sum(counts), mean, np.average(second_moments, axis=0, weights=counts)
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``r_squared`` is None if the target is constant."""

    intercept: float
    weights: list[float]
    r_squared: float | None

    def predict(self, predictors: Sequence[str]) -> Column:
        """Return the predicted value for each row."""
        return sum(
            (w * col(x) for w, x in zip(self.weights, predictors)), lit(self.intercept)
        )


def with_z_scores(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Standardize to mean 0 and variance 1; ``columns`` maps output names to source columns.

    Constant columns become 0, and nulls are preserved.
    """
    stats = df.agg(*[array(avg(c), stddev_pop(c)) for c in columns.values()]).first()
    z_scores = {}
    for (name, source), (mean, stddev) in zip(columns.items(), stats):
        has_variance = stddev is not None and stddev > _NUMERICAL_TOLERANCE * abs(mean)
        z_scores[name] = (
            (col(source) - mean) / stddev if has_variance else F.abs(source) * 0.0
        )
    return df.withColumns(z_scores)


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[object, Moments]:
    """Compute per-group moments. ``columns`` must be non-null and ``group`` low-cardinality."""
    # Aggregate one matrix row per grouping key to stay narrow enough for whole-stage codegen.
    matrix_rows = (
        df.select(*columns, group.alias("_group"), posexplode(array(*columns)))
        .groupBy("_group", "pos")
        .agg(F.count("*"), avg("col"), array(*[covar_pop("col", c) for c in columns]))
    )
    num_cols = len(columns)
    moments: dict[object, Moments] = {}
    for key, index, count, mean, covariances in matrix_rows.collect():
        entry = moments.setdefault(
            key, Moments(count, np.zeros(num_cols), np.zeros((num_cols, num_cols)))
        )
        entry.mean[index], entry.covariance[index] = mean, covariances
    return moments


def fit_from_moments(moments: Moments, ridge: float = 0.0) -> LinearFit:
    """Regress the last column on the others. ``ridge`` penalizes the standardized weights."""
    stddev = np.sqrt(np.abs(np.diag(moments.covariance)))
    has_variance = stddev > _NUMERICAL_TOLERANCE * np.abs(moments.mean)
    scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=has_variance)
    correlation = np.nan_to_num(moments.covariance * np.outer(scale, scale))
    corr_xx = correlation[:-1, :-1]
    corr_xy = correlation[:-1, -1]
    standardized_weights = np.linalg.lstsq(
        corr_xx + ridge * np.eye(len(corr_xx)), corr_xy, _NUMERICAL_TOLERANCE
    )[0]
    weights = standardized_weights * scale[:-1] * stddev[-1]
    return LinearFit(
        intercept=float(moments.mean[-1] - weights @ moments.mean[:-1]),
        weights=weights.tolist(),
        r_squared=float(standardized_weights @ corr_xy) if has_variance[-1] else None,
    )


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], target: str
) -> LinearFit:
    """Fit ordinary least squares with an intercept. For empty input, the model predicts 0."""
    moments = compute_moments_by_group(df, [*predictors, target], lit("all"))
    return (
        fit_from_moments(moments["all"])
        if moments
        else LinearFit(0.0, [0.0] * len(predictors), None)
    )
