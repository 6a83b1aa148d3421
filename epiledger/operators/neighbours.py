"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

The search has two steps. First, nearby points on a space-filling curve give each point a search
radius guaranteed to contain enough neighbours. A join on grid cells of about that size then finds
every point within the radius. The first step affects only the cost of the second, not the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from epiledger.operators.ranking import top_k_per_group
from epiledger.operators.skew import salted_join
from epiledger.scratch import checkpoint_dataframe

# Maximum number of times the bounding cube is bisected along each axis.
_DEPTH = 32

# Each shift moves the curve's discontinuities, where nearby points sort far apart.
_CURVE_SHIFTS = (0.0, 1 / 5, 2 / 5, 3 / 5)
_CURVE_WINDOW_ROWS = 10

# A cell is 1.5 to 3 radii wide. Smaller cells mean more probes, larger ones more candidates.
_CELL_PER_RADIUS = 1.5


@dataclass(frozen=True)
class _BoundingCube:
    """A cube that contains all points, with the same range on every axis."""

    axes: Sequence[str]
    low: float
    width: float

    def scaled(self, axis: str) -> Column:
        """Return one coordinate of a row's ``point``, normalized to [0, 1]."""
        return (col("point")[axis] - self.low) / self.width

    def distance(self, other: Column) -> Column:
        """Return the Euclidean distance from a row's ``point`` to ``other``."""
        return sqrt(sum((col("point")[axis] - other[axis]) ** 2 for axis in self.axes))


def find_nearest_neighbours(
    df: DataFrame, id_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``position``, ``neighbour`` and ``distance``.

    ``id_col`` must be unique and is the tie-breaker. Coordinates must be finite. The number of
    cells to search grows with the number of axes, so this suits up to about six dimensions.
    """
    points = checkpoint_dataframe(
        df.select(col(id_col).alias("id"), struct(*axes).alias("point"))
    )
    cube = _compute_bounding_cube(points, axes)

    # Rows with identical coordinates share one search, and only the first k + 1 can be neighbours.
    num_nearest = k + 1
    candidates = top_k_per_group(points, ["point"], ["id"], num_nearest).drop(
        "position"
    )
    matches = _join_within_radius(
        checkpoint_dataframe(_compute_search_radii(candidates, cube, num_nearest)),
        candidates,
        cube,
    )
    nearest = (
        top_k_per_group(matches, ["point"], ["distance", "neighbour"], num_nearest)
        .groupBy("point")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour"] != col("id")), 1, k
    )
    return (
        salted_join(points, nearest, ["point"])
        .select("id", posexplode(neighbours).alias("index", "found"))
        .select(
            "id",
            (col("index") + 1).alias("position"),
            "found.neighbour",
            "found.distance",
        )
        .withColumnRenamed("id", id_col)
    )


def _compute_bounding_cube(points: DataFrame, axes: Sequence[str]) -> _BoundingCube:
    coordinates = array("point.*")
    low, high = points.agg(
        F.min(array_min(coordinates)), F.max(array_max(coordinates))
    ).first()
    return _BoundingCube(axes, low or 0.0, 1.0 if low == high else high - low)


def _with_z_order_keys(points: DataFrame, cube: _BoundingCube) -> DataFrame:
    """Add each point's Z-order key (``place``) per ``curve``: its sub-cube index at each depth."""

    def quantize(shift: float) -> Column:
        return array(
            *[floor((cube.scaled(axis) + shift) * 2**_DEPTH) for axis in cube.axes]
        )

    def interleave_bits(bit: Column) -> Column:
        return sum(
            getbit(col("cell")[axis], bit) * 2**axis for axis in range(len(cube.axes))
        )

    cells = array(*[quantize(shift) for shift in _CURVE_SHIFTS])
    return points.select("*", posexplode(cells).alias("curve", "cell")).withColumn(
        "place", transform(sequence(lit(_DEPTH), lit(0)), interleave_bits)
    )


def _compute_search_radii(
    points: DataFrame, cube: _BoundingCube, num_nearest: int
) -> DataFrame:
    """Compute a ``radius`` covering ``num_nearest`` points and a grid ``level`` per distinct point."""
    curve_window = Window.partitionBy("curve", "stretch").orderBy("place")
    max_lag = max(_CURVE_WINDOW_ROWS, num_nearest)
    nearby_points = array(
        *[
            F.lag("point", lag).over(curve_window)
            for lag in range(-max_lag, max_lag + 1)
        ]
    )
    distances = transform(array_compact("passed"), cube.distance)
    # Distinct distances imply distinct points, as do repeated distances on the same curve.
    distinct_distances = sort_array(array_distinct(flatten(collect_list("closest"))))
    radius = least(
        get(distinct_distances, num_nearest - 1),
        F.min(get("closest", num_nearest - 1)),
        lit(cube.width * len(cube.axes)),
    )
    cell_width = greatest(
        col("radius") * _CELL_PER_RADIUS / cube.width, lit(2.0**-_DEPTH)
    )
    return (
        _with_z_order_keys(points, cube)
        .repartitionByRange("curve", "place", "point")
        .withColumn("stretch", spark_partition_id())
        .withColumn("passed", nearby_points)
        .select(
            "point", F.slice(sort_array(distances), 1, num_nearest).alias("closest")
        )
        .groupBy("point")
        .agg(radius.alias("radius"))
        .withColumn("level", floor(-log2(cell_width)))
    )


def _join_within_radius(
    queries: DataFrame, points: DataFrame, cube: _BoundingCube
) -> DataFrame:
    """Join each query ``point`` to every ``neighbour`` whose ``distance`` is within its radius."""
    cells_per_axis = F.pow(2.0, "level")
    cell_cols = {axis: f"cell_{index}" for index, axis in enumerate(cube.axes)}

    levels = [level for (level,) in queries.select("level").distinct().collect()]
    grid_index = points.withColumn(
        "level", explode(lit(levels).cast("array<bigint>"))
    ).select(
        "level",
        *[
            floor(cube.scaled(a) * cells_per_axis).alias(c)
            for a, c in cell_cols.items()
        ],
        col("id").alias("neighbour"),
        col("point").alias("other"),
    )

    # Enumerate the cells that intersect the search ball, one axis at a time. "slack" is the
    # remaining squared radius, in cell widths, padded to allow for floating-point error.
    padded_radius = (col("radius") / cube.width * (1 + 1e-9) + 1e-14) * cells_per_axis
    probes = queries.withColumn("slack", padded_radius * padded_radius)
    for axis, cell_col in cell_cols.items():
        centre = cube.scaled(axis) * cells_per_axis
        extent = sqrt("slack")
        axis_dist = greatest(
            col(cell_col) - centre, centre - col(cell_col) - 1, lit(0.0)
        )
        probes = probes.withColumn(
            cell_col, explode(sequence(floor(centre - extent), floor(centre + extent)))
        ).withColumn("slack", greatest(col("slack") - axis_dist * axis_dist, lit(0.0)))

    # Salt the join: an outlier's cells can be so wide that a single one contains all points.
    # Force a sort-merge join: Spark estimates size before the explode and may broadcast too much.
    return (
        salted_join(grid_index.hint("merge"), probes, ["level", *cell_cols.values()])
        .withColumn("distance", cube.distance(col("other")))
        .filter(col("distance") <= col("radius"))
        .select("point", "neighbour", "distance")
    )
