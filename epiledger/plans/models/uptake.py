"""Logistic curve fitting for vaccination rollouts."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    lit,
    sort_array,
    struct,
)

from epiledger.plans.inputs import FULLY_VACCINATED, get_daily_readings

# Pickle this module by value so the executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCATIONS_PER_BATCH = 256

# A series has converged once a step's change in squared error is within these tolerances.
_RELATIVE_TOLERANCE = 1e-10
_ABSOLUTE_TOLERANCE = 1e-18

# Bounds on log(plateau / max reading), the midpoint day and log(pace). They keep the fit
# finite for a rollout that has not plateaued, or that was flat from the start.
_LOWER_BOUNDS = (-10.0, -1e7, -3.0)
_UPPER_BOUNDS = (3.0, 1e7, 12.0)


def fit_logistic_curves(
    vaccinations: DataFrame, start: date, min_readings: int = 20
) -> DataFrame:
    """Fit ``plateau / (1 + exp(-(day - midpoint_day) / pace_days))`` to each location's readings.

    Days are counted from ``start``, and ``rmse`` is computed over all readings. Each location's
    readings are collected into one array, which has at most one element per calendar day.
    """
    rollouts_df = (
        get_daily_readings(vaccinations)
        .withColumn("day", datediff("date", lit(start)).cast("double"))
        .groupBy("location")
        .agg(
            count("*").alias("readings"),
            F.max(FULLY_VACCINATED).alias("max_reading"),
            sort_array(collect_list(struct("day", FULLY_VACCINATED))).alias("series"),
        )
        .filter((col("readings") >= min_readings) & (col("max_reading") > 0))
    )
    return rollouts_df.mapInArrow(
        _fit_batches,
        "location string, readings bigint, max_reading double,"
        " plateau double, midpoint_day double, pace_days double, rmse double",
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _LOCATIONS_PER_BATCH):
            chunk = batch.slice(offset, _LOCATIONS_PER_BATCH)
            days, values = (
                field.to_numpy() for field in chunk["series"].flatten().flatten()
            )
            lengths = chunk["readings"].to_numpy()
            peaks = chunk["max_reading"].to_numpy()
            targets = np.nan_to_num(
                values / np.repeat(peaks, lengths), nan=1.0, neginf=0.0
            )
            (log_plateau, midpoint, log_pace), squared_error = _fit(
                days, targets, lengths
            )
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name]
                        for name in ("location", "readings", "max_reading")
                    },
                    "plateau": np.nan_to_num(np.exp(log_plateau) * peaks),
                    "midpoint_day": midpoint,
                    "pace_days": np.exp(log_pace),
                    "rmse": np.sqrt(squared_error / lengths) * peaks,
                }
            )


def _fit(
    days: np.ndarray, targets: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run vectorized Levenberg-Marquardt on multiple series concatenated in the input arrays.

    Each series is iterated until it converges, then removed from the active set.
    """
    offsets = np.cumsum(lengths) - lengths
    first_day = days[offsets]
    last_day = days[offsets + lengths - 1]
    initial_midpoint = np.minimum.reduceat(
        np.where(targets >= 0.5, days, np.inf), offsets
    )
    params = np.column_stack(
        [
            np.zeros(len(lengths)),
            initial_midpoint,
            np.log((last_day - first_day + 1) / 10),
        ]
    )
    errors = np.zeros(len(lengths))
    damping = np.full(len(lengths), 0.01)
    active = np.arange(len(lengths))
    while len(active):
        current = params[active]
        error, hessian, gradient = _linearize(current, days, targets, lengths)
        free_mask = np.where(
            gradient > 0, current < _UPPER_BOUNDS, current > _LOWER_BOUNDS
        )
        hessian = hessian * free_mask[:, None] * free_mask[..., None]
        damped_hessian = hessian + (
            damping[active, None, None] * (hessian + 1e-12)
        ) * np.eye(3)
        step = np.linalg.solve(damped_hessian, (gradient * free_mask)[..., None])[
            ..., 0
        ]
        trial = np.clip(current + step, _LOWER_BOUNDS, _UPPER_BOUNDS)
        gain = error - _linearize(trial, days, targets, lengths)[0]

        improved = gain > 0
        params[active[improved]], errors[active] = trial[improved], np.where(
            improved, error - gain, error
        )
        damping[active] = np.maximum(
            damping[active] * np.where(improved, 0.2, 5.0), 1e-9
        )
        unconverged = np.abs(gain) > _RELATIVE_TOLERANCE * error + _ABSOLUTE_TOLERANCE
        point_mask = np.repeat(unconverged, lengths)
        active = active[unconverged]
        lengths = lengths[unconverged]
        days = days[point_mask]
        targets = targets[point_mask]
    return params.T, errors


def _linearize(
    params: np.ndarray, days: np.ndarray, targets: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return each series' sum of squared errors and both sides of its normal equations."""
    log_plateau, midpoint, log_pace = np.repeat(params, lengths, axis=0).T
    pace = np.exp(log_pace)
    logit = (days - midpoint) / pace
    sigmoid = (1 + np.tanh(logit / 2)) / 2
    fitted = np.exp(log_plateau) * sigmoid
    jacobian = np.stack(
        [fitted, fitted * (sigmoid - 1) / pace, fitted * (sigmoid - 1) * logit]
    )
    residuals = targets - fitted
    offsets = np.cumsum(lengths) - lengths
    terms = (residuals**2, jacobian[:, None] * jacobian, jacobian * residuals)
    return [np.add.reduceat(term, offsets, axis=-1).T for term in terms]
