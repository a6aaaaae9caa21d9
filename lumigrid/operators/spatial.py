"""Spatial grid operations: hole filling, connected components, quadtree binning, interpolation.

These operate on tables of cells, so group sizes are bounded by the grid, not the data volume.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.binning import Axis, Grid
from lumigrid.functions.numeric import is_finite
from lumigrid.session import materialize

_CORNER_OFFSETS = [(0, 0), (1, 0), (0, 1), (1, 1)]


def fill_holes(cells: DataFrame, grid: Grid) -> DataFrame:
    """Impute each sensor's null ``light`` values from neighbouring cells.

    In each iteration, an empty cell takes the mean of its already filled 4-connected neighbours,
    and ``fill_round`` records the iteration. Cells without a row are outside the domain and are
    never filled; unreachable cells are dropped.
    """
    shape = grid.shape

    def fill_sensor(pdf: pd.DataFrame) -> pd.DataFrame:
        light, fill_round = _fill_plane(
            pdf.cell.to_numpy(), pdf.light.to_numpy(float), shape
        )
        return pdf.assign(light=light, fill_round=fill_round).dropna(subset="light")

    by_sensor = cells.select("sensor_id", "cell", "light").groupBy("sensor_id")
    return by_sensor.applyInPandas(
        fill_sensor, "sensor_id long, cell long, light double, fill_round int"
    )


def _fill_plane(
    cells: np.ndarray, values: np.ndarray, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    def sum_neighbours(array: np.ndarray) -> np.ndarray:
        padded = np.pad(array, 1)
        return (
            padded[:-2, 1:-1] + padded[2:, 1:-1] + padded[1:-1, :-2] + padded[1:-1, 2:]
        )

    light = np.full(shape, np.nan)
    in_domain = np.zeros(shape, dtype=bool)
    light.flat[cells], in_domain.flat[cells] = values, True
    fill_round = np.zeros(shape, dtype=np.int32)
    while True:
        is_filled = ~np.isnan(light)
        neighbour_counts = sum_neighbours(is_filled.astype(int))
        frontier = in_domain & ~is_filled & (neighbour_counts > 0)
        if not frontier.any():
            return light.flat[cells], fill_round.flat[cells]
        light[frontier] = (
            sum_neighbours(np.where(is_filled, light, 0.0))[frontier]
            / neighbour_counts[frontier]
        )
        fill_round[frontier] = fill_round.max() + 1


def label_connected_regions(cells: DataFrame, grid: Grid, kind_col: str) -> DataFrame:
    """Add ``region_id`` and ``region_size``, connecting face-adjacent cells with equal ``kind_col``.

    A region's id is its smallest cell id. Each slab of constant x is labelled independently; labels
    are then merged across adjacent slabs using the small set of distinct edges between them.
    ``cells`` is read several times, so it should be materialized.
    """

    def merge_labels(
        labelled: DataFrame, axis_names: list[str], group_col: str
    ) -> DataFrame:
        next_cells = [
            F.when(
                grid.index(name) < grid.axes[name].bins - 1,
                F.col("cell") + grid.stride(name),
            )
            for name in axis_names
        ]
        neighbours = labelled.select(
            F.col("cell").alias("to"), kind_col, F.col("region_id").alias("other")
        )
        links = (
            labelled.withColumn("to", F.explode(F.array(*next_cells)))
            .transform(lookup, neighbours, ["to", kind_col], at_most=grid.size)
            .select(group_col, "region_id", "other")
            .distinct()
        )
        roots = links.groupBy(group_col).applyInPandas(
            _resolve_component_labels, "region_id long, root long"
        )
        merged = lookup(labelled, roots, "region_id", "left", at_most=grid.size)
        merged = merged.withColumn("region_id", F.coalesce("root", "region_id"))
        return materialize(merged.drop("root"))

    singletons = cells.withColumns(
        {"region_id": F.col("cell"), "slab": grid.index("x")}
    )
    regions = merge_labels(
        merge_labels(singletons, list(grid.axes)[1:], "slab"), ["x"], kind_col
    )
    region_sizes = regions.groupBy("region_id").agg(F.count("*").alias("region_size"))
    with_sizes = lookup(regions, region_sizes, "region_id", at_most=grid.size)
    return with_sizes.select(*cells.columns, "region_id", "region_size")


def _resolve_component_labels(links: pd.DataFrame) -> pd.DataFrame:
    """Map each label in the edge list ``links`` to the smallest label in its connected component."""
    labels, endpoints = np.unique(
        np.concatenate([links.region_id, links.other]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(labels))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"region_id": labels, "root": labels[root]})


def quadtree_leaf_grid(low: float, side: float, max_depth: int) -> Grid:
    """Return the leaf grid of a square quadtree fully subdivided to ``max_depth``."""
    return Grid.square(Axis(low, side / 2**max_depth, 2**max_depth))


def adaptive_cells(moments: DataFrame, leaf_grid: Grid, capacity: int) -> DataFrame:
    """Merge ``quadtree_leaf_grid`` cells into the largest squares with at most ``capacity`` points.

    Takes ``cell``, ``n`` and ``sum_q``; returns ``x``, ``y``, ``depth``, ``n`` and ``sum_q``. All
    depths are counted in one aggregation. A node is kept if its parent must be split and the node
    itself need not be, which avoids iterating over depths.
    """
    max_depth = leaf_grid.x.bins.bit_length() - 1
    depth = F.col("depth")
    nodes = (
        moments.withColumns({"ix": leaf_grid.index("x"), "iy": leaf_grid.index("y")})
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
        .withColumns(
            {i: F.expr(f"shiftright({i}, {max_depth} - depth)") for i in ("ix", "iy")}
        )
        .groupBy(depth, "ix", "iy")
        .agg(F.sum("n").alias("n"), F.sum("sum_q").alias("sum_q"))
    )
    sibling_window = Window.partitionBy(
        depth, F.shiftright("ix", 1), F.shiftright("iy", 1)
    )
    side = (leaf_grid.x.high - leaf_grid.x.low) / F.pow(2, depth)
    return (
        nodes.withColumn("parent_n", F.sum("n").over(sibling_window))
        .where((depth == 0) | (F.col("parent_n") > capacity))
        .where((depth == max_depth) | (F.col("n") <= capacity))
        .select(
            (leaf_grid.x.low + (F.col("ix") + 0.5) * side).alias("x"),
            (leaf_grid.y.low + (F.col("iy") + 0.5) * side).alias("y"),
            depth,
            "n",
            "sum_q",
        )
    )


def interpolate(
    points: DataFrame, table: DataFrame, grid: Grid, value_col: str
) -> DataFrame:
    """Add ``expected``, the bilinear interpolation of ``value_col`` at each emission point.

    The result is null unless all four surrounding cell centres have a finite value in ``table``.
    """

    def floor_to_centre(name: str) -> Column:
        axis = grid.axes[name]
        offset = (axis.low + axis.width / 2) % axis.width
        steps = F.floor((F.col(f"initial_{name}") - offset) / axis.width)
        return F.when(is_finite(f"initial_{name}"), steps * float(axis.width) + offset)

    finite_cells = table.where(is_finite(value_col)).select("x", "y", value_col)
    cell_count = finite_cells.count()
    joined = points.withColumns(
        {"x0": floor_to_centre("x"), "y0": floor_to_centre("y")}
    )
    u = (F.col("initial_x") - F.col("x0")) / grid.x.width
    v = (F.col("initial_y") - F.col("y0")) / grid.y.width
    expected = F.lit(0.0)
    for i, j in _CORNER_OFFSETS:
        corner_xy = {
            "x": F.col("x0") + i * grid.x.width,
            "y": F.col("y0") + j * grid.y.width,
        }
        corner_values = finite_cells.withColumnRenamed(value_col, f"at_{i}{j}")
        joined = lookup(
            joined.withColumns(corner_xy),
            corner_values,
            ["x", "y"],
            "left",
            at_most=cell_count,
        )
        expected += F.col(f"at_{i}{j}") * (u if i else 1 - u) * (v if j else 1 - v)
    return joined.select(*points.columns, expected.alias("expected"))
