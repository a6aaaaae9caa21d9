"""Test axis binning and grid cell indexing."""

import bisect
import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumigrid import settings as presets
from lumigrid.functions.binning import Axis, Grid
from lumigrid.operators.rings import slice_columns
from tests.comparing import evaluate_expression
from tests.toy_data import INF, NAN


def test_bins_are_right_closed_and_include_lowest_edge(spark):
    values = [-0.5, 0.0, -0.0, 10.0, 10.5, 20.0, 20.5, NAN, INF, -INF, None]
    centres = evaluate_expression(
        spark, Axis.covering(0, 20, 10).bin_centre("value"), values
    )
    assert centres == [None, 5, 5, 5, 15, 15, None, None, None, None, None]


def test_last_bin_may_extend_past_requested_upper_bound(spark):
    axis = Axis.covering(0, 25, 10)
    assert evaluate_expression(spark, axis.bin_centre("value"), [28.0, 30.0, 30.5]) == [
        25,
        25,
        None,
    ]


def test_depth_axis_excludes_zero_and_includes_max_depth(spark):
    depths = evaluate_expression(
        spark, presets.LARGE_PSF.depth.index("-value"), [0.0, -0.5, -1, -10, -10.5]
    )
    assert depths == [None, 0, 0, 9, None]


def test_tiny_values_are_binned_correctly_despite_float_rounding(spark):
    axis = presets.LARGE_S2_GRID.x
    assert evaluate_expression(
        spark, axis.bin_centre("value"), [-1e-300, 0.0, 1e-300]
    ) == [-10, -10, 10]


@settings(max_examples=15, deadline=None)
@given(
    low=st.decimals(-1000, 1000, places=3),
    width=st.decimals(Decimal("0.01"), 100, places=2),
    bins=st.integers(1, 60),
)
def test_bin_index_matches_binary_search_of_decimal_edges(spark, low, width, bins):
    edges = [float(low + index * width) for index in range(bins + 1)]
    values = [
        math.nextafter(edge, towards) for edge in edges for towards in (-INF, edge, INF)
    ]
    expected = [
        (
            max(bisect.bisect_left(edges, value) - 1, 0)
            if edges[0] <= value <= edges[-1]
            else None
        )
        for value in values
    ]
    assert (
        evaluate_expression(
            spark, Axis(float(low), float(width), bins).index("value"), values
        )
        == expected
    )


def test_released_grids_have_expected_shapes():
    assert presets.LARGE_S1_GRID.shape == (17, 17, 60)
    assert (presets.LARGE_S1_GRID.x.high, presets.LARGE_S1_GRID.z.high) == (
        587.945,
        1195,
    )
    assert presets.SMALL_S1_GRID.shape == (21, 21, 21)
    assert presets.SMALL_S2.table_grid.shape == (84, 84)
    assert presets.TWO_STEP_S1_GRID.shape == (50, 50, 26)
    assert presets.TWO_STEP_S2_GRID.shape == (50, 50, 14)


def test_cell_centres_round_trip_to_cell_indices(spark):
    grid = Grid(Axis(-522.665, 65.33, 17), Axis(0, 0.1, 7), Axis(-5, 20, 3))
    centres = spark.range(grid.size).toDF("cell").select("cell", *grid.centres())
    assert (
        centres.filter(grid.is_centre() & (grid.cell() == centres.cell)).count()
        == grid.size
    )


def test_invalid_axes_raise_value_error():
    with pytest.raises(ValueError, match="positive width"):
        Axis(0, -1, 5)
    with pytest.raises(ValueError, match="share column names"):
        slice_columns(Axis.covering(0, 10, 0.5))
