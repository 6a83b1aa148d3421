"""Exact least squares with unit and period fixed effects.

The number of units can grow with the data, so unit effects are absorbed by demeaning within each
unit. Period effects are solved by matrix-free conjugate gradient, with one pass over the units per
iteration. Only a few values per period are collected to the driver, and the calendar limits periods
to about half a million weeks. The slope is fitted to the residuals after removing both effects.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    regr_sxx,
    regr_sxy,
    zeroifnull,
)

from epiledger.sources.staging import staged

# Convergence tolerance for the solver's squared residual, relative to the sum of squares.
_TOLERANCE = 1e-24

# Treat x as collinear with the fixed effects below this ratio of residual to total sum of squares.
_MIN_RESIDUAL_RATIO = 1e-18


@dataclass(frozen=True)
class PanelFit:
    """Panel dimensions and the fitted slope, which is None if it is not identified.

    The standard error is clustered by unit.
    """

    observations: int
    units: int
    periods: int
    slope: float | None = None
    standard_error: float | None = None


def fit_two_way_fixed_effects(
    df: DataFrame, unit_col: str, period_col: str, x: str, y: str
) -> PanelFit:
    """Regress ``y`` on ``x``. Periods are week numbers; each (unit, period) must be unique."""
    renamed_df = df.select(unit_col, period_col, x, y).toDF("unit", "period", "x", "y")
    with staged(renamed_df) as panel:
        period_totals = _compute_period_totals(panel)
        if not period_totals.num_rows:
            return PanelFit(0, 0, 0)
        # Singleton periods are fitted exactly by their fixed effect and do not inform the slope.
        effects = _solve_period_effects(
            panel, period_totals.filter(pc.field("rows") > 1)
        )
        resid_x = col("x") - col("x_effect")
        resid_y = col("y") - col("y_effect")
        xx, xy = zeroifnull("xx"), zeroifnull("xy")
        num_units, sum_xx, sum_xy, xx_xx, xx_xy, xy_xy = (
            panel.join(panel.sparkSession.createDataFrame(effects), "period", "left")
            .groupBy("unit")
            .agg(
                regr_sxx(resid_y, resid_x).alias("xx"),
                regr_sxy(resid_y, resid_x).alias("xy"),
            )
            .agg(
                count("*"),
                *[F.sum(term) for term in (xx, xy, xx * xx, xx * xy, xy * xy)],
            )
            .first()
        )

    dimensions = (int(np.sum(period_totals["rows"])), num_units, period_totals.num_rows)
    if not sum_xx > _MIN_RESIDUAL_RATIO * np.sum(period_totals["x_squared"]):
        return PanelFit(*dimensions)
    slope = sum_xy / sum_xx
    squared_scores = max(xy_xy - 2 * slope * xx_xy + slope**2 * xx_xx, 0.0)
    return PanelFit(
        *dimensions,
        slope,
        math.sqrt(squared_scores * num_units / (num_units - 1)) / sum_xx,
    )


def _compute_period_totals(panel: DataFrame) -> pa.Table:
    totals = panel.groupBy("period").agg(
        count("*").alias("rows"),
        F.sum("x").alias("x"),
        F.sum("y").alias("y"),
        F.sum(col("x") ** 2).alias("x_squared"),
        F.sum(col("y") ** 2).alias("y_squared"),
    )
    return totals.toArrow().sort_by("period")


def _solve_period_effects(panel: DataFrame, totals: pa.Table) -> pa.Table:
    """Return the period effects from regressing x and y on the fixed effects alone."""
    period_indices = pa.table(
        {"period": totals["period"], "place": np.arange(totals.num_rows)}
    )
    by_unit = (
        panel.join(panel.sparkSession.createDataFrame(period_indices), "period")
        .groupBy("unit")
        .agg(
            collect_list("place").alias("places"),
            *[avg(c).alias(c) for c in ("x", "y")],
        )
    )
    counts = totals["rows"].to_numpy()[:, None]
    with staged(by_unit) as units:
        absorbed = _sum_by_period_index(
            units.select(explode("places").alias("place"), "x", "y")
        )
        effects = _solve_conjugate_gradient(
            lambda vectors: counts * vectors
            - _sum_unit_means_by_period(units, vectors),
            targets=np.column_stack([totals["x"], totals["y"]]) - absorbed,
            diagonal=counts,
            enough=_TOLERANCE
            * np.sum([totals["x_squared"], totals["y_squared"]], axis=1),
        )
    return pa.table(
        [totals["period"], *effects.T], names=["period", "x_effect", "y_effect"]
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    diagonal: np.ndarray,
    enough: np.ndarray,
) -> np.ndarray:
    """Solve a symmetric system for each column of ``targets``, preconditioned by ``diagonal``.

    The system may be singular, as it is here: the effects are only identified up to a constant.
    """
    solution = np.zeros_like(targets)
    residual = targets.copy()
    direction = residual / diagonal
    norm_sq = (residual * direction).sum(axis=0)
    while (unconverged := norm_sq > enough).any():
        product = matvec(direction)
        for column in np.flatnonzero(unconverged):
            step = norm_sq[column] / (direction[:, column] @ product[:, column])
            solution[:, column] += step * direction[:, column]
            residual[:, column] -= step * product[:, column]
            preconditioned = residual[:, column] / diagonal[:, 0]
            prev_norm_sq, norm_sq[column] = (
                norm_sq[column],
                residual[:, column] @ preconditioned,
            )
            direction[:, column] = (
                preconditioned + norm_sq[column] / prev_norm_sq * direction[:, column]
            )
    return solution


def _sum_unit_means_by_period(units: DataFrame, effects: np.ndarray) -> np.ndarray:
    """Average ``effects`` over each unit's periods, then sum those unit means by period."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(effects)
        for batch in batches:
            lengths = batch["places"].value_lengths().to_numpy()
            period_indices = batch["places"].flatten().to_numpy()
            totals = np.add.reduceat(
                effects[period_indices], np.cumsum(lengths) - lengths
            )
            np.add.at(
                sums,
                period_indices,
                np.repeat(totals / lengths[:, None], lengths, axis=0),
            )
        yield pa.record_batch(
            {"place": np.arange(len(sums)), "x": sums[:, 0], "y": sums[:, 1]}
        )

    partial_sums = units.select("places").mapInArrow(
        sum_partition, "place long, x double, y double"
    )
    return _sum_by_period_index(partial_sums)


def _sum_by_period_index(df: DataFrame) -> np.ndarray:
    sums = df.groupBy("place").sum("x", "y").toArrow().sort_by("place")
    return np.column_stack(sums.columns[1:])
