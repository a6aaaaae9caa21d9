"""Column expressions for binning on uniform axes and grids.

Bins are right-closed, ``(a, b]``. Edges are computed from the decimal representation of the axis
settings, so 326.625 falls exactly on the edge -522.665 + 13 * 65.33, with no rounding error.

Values and indexes are passed as column names or SQL expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

_OVERLAPS_TYPE = "array<array<struct<index: bigint, share: double>>>"


def _to_exact_fraction(number: float) -> Fraction:
    return Fraction(str(number))


@dataclass(frozen=True)
class Axis:
    """An axis of equal-width bins starting at ``low``, which is included if ``include_low``."""

    low: float
    width: float
    bins: int
    include_low: bool = True

    def __post_init__(self) -> None:
        if self.width <= 0 or self.bins < 1:
            raise ValueError(
                f"an axis needs a positive width and at least one bin: {self}"
            )

    @classmethod
    def covering(
        cls, low: float, high: float, width: float, include_low: bool = True
    ) -> Axis:
        """Create the shortest axis that covers ``high``; its last edge may exceed ``high``."""
        bins = math.ceil(
            (_to_exact_fraction(high) - _to_exact_fraction(low))
            / _to_exact_fraction(width)
        )
        return cls(low, width, bins, include_low)

    @property
    def high(self) -> float:
        """The upper edge of the last bin."""
        return self.edge(self.bins)

    @property
    def edges(self) -> list[float]:
        """All ``bins + 1`` edges, in ascending order."""
        return [self.edge(index) for index in range(self.bins + 1)]

    def edge(self, index: int) -> float:
        """Return the edge at a zero-based index."""
        return float(
            _to_exact_fraction(self.low) + index * _to_exact_fraction(self.width)
        )

    def contains(self, value: str) -> Column:
        """Test whether a value is in range (false for NaN). Supports Parquet predicate pushdown."""
        return F.expr(_in_range_sql(self, value))

    def index(self, value: str) -> Column:
        """Return a value's zero-based bin index, or null if it is null, NaN or out of range."""
        return F.expr(_bin_index_sql(self, value))

    def bin_centre(self, value: str) -> Column:
        """Return the centre of a value's bin, or null if it falls in no bin."""
        return F.expr(_bin_centre_sql(self, _bin_index_sql(self, value)))

    def low_edge(self, index: str) -> Column:
        """Return the lower edge of the bin with this index."""
        return F.expr(_position_sql(self, index))

    def overlaps(self, other: Axis) -> Column:
        """Map each bin to the ``index`` and overlap ``share`` of the ``other`` bins it spans."""
        scale = _to_exact_fraction(self.width) / _to_exact_fraction(other.width)
        start = (
            _to_exact_fraction(self.low) - _to_exact_fraction(other.low)
        ) / _to_exact_fraction(other.width)
        bin_exprs = []
        for low, high in pairwise(
            start + step * scale for step in range(self.bins + 1)
        ):
            overlapping = range(
                max(math.floor(low), 0), min(math.ceil(high), other.bins)
            )
            shares = {
                i: float((min(high, i + 1) - max(low, i)) / scale) for i in overlapping
            }
            bin_exprs.append(
                f"array({', '.join(f'({i}, {share}d)' for i, share in shares.items())})"
            )
        return F.expr(f"array({', '.join(bin_exprs)})").cast(_OVERLAPS_TYPE)


def _position_sql(axis: Axis, steps: str) -> str:
    """Build ``low + steps * width`` for whole or half steps; only the final division rounds."""
    low = _to_exact_fraction(axis.low)
    width = _to_exact_fraction(axis.width)
    scale = math.lcm(low.denominator, width.denominator)
    return f"((({steps}) * {width * scale}d + {low * scale}d) / {scale}d)"


def _bin_centre_sql(axis: Axis, index: str) -> str:
    return _position_sql(axis, f"{index} + 0.5d")


def _bin_offset_sql(axis: Axis, value: str) -> str:
    return f"(({value}) - {axis.low}d) / {axis.width}d"


def _in_range_sql(axis: Axis, value: str) -> str:
    lower_op = ">=" if axis.include_low else ">"
    return f"({value}) {lower_op} {axis.low}d AND ({value}) <= {axis.high}d"


def _bin_index_sql(axis: Axis, value: str) -> str:
    """Find the nearest edge by division, then compare the value with that edge to pick the bin."""
    nearest_edge = f"rint({_bin_offset_sql(axis, value)})"
    index = f"{nearest_edge} - int(({value}) <= {_position_sql(axis, nearest_edge)})"
    return f"if({_in_range_sql(axis, value)}, int(greatest({index}, 0d)), NULL)"


def _is_bin_centre_sql(axis: Axis, value: str) -> str:
    nearest_centre = _bin_centre_sql(
        axis, f"rint({_bin_offset_sql(axis, value)} - 0.5d)"
    )
    return f"{_in_range_sql(axis, value)} AND ({value}) = {nearest_centre}"


@dataclass(frozen=True)
class Grid:
    """A grid of cells in x, y and optionally z, with zero-based ids in row-major order.

    Jobs group by the integer ``cell`` id and only convert it to coordinates at the end.
    """

    x: Axis
    y: Axis
    z: Axis | None = None

    @classmethod
    def square(cls, xy_axis: Axis, z: Axis | None = None) -> Grid:
        """Create a grid with the same axis in x and y."""
        return cls(xy_axis, xy_axis, z)

    @property
    def axes(self) -> dict[str, Axis]:
        """The axes by name, in coordinate order."""
        axes_by_name = {"x": self.x, "y": self.y, "z": self.z}
        return {name: axis for name, axis in axes_by_name.items() if axis is not None}

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins along each axis."""
        return tuple(axis.bins for axis in self.axes.values())

    @property
    def size(self) -> int:
        """The number of cells."""
        return math.prod(self.shape)

    @property
    def plane(self) -> Grid:
        """This grid without its z axis."""
        return Grid(self.x, self.y)

    def contains(self, prefix: str = "") -> Column:
        """Test whether the point in columns ``<prefix>x``, ``<prefix>y``, ... is in the grid."""
        predicates = (
            _in_range_sql(axis, prefix + name) for name, axis in self.axes.items()
        )
        return F.expr(" AND ".join(predicates))

    def is_centre(self) -> Column:
        """Test whether the point in columns ``x``, ``y``, ... is exactly at a cell centre."""
        return F.expr(
            " AND ".join(
                _is_bin_centre_sql(axis, name) for name, axis in self.axes.items()
            )
        )

    def cell(self, prefix: str = "") -> Column:
        """Return the id of the cell containing the point in ``<prefix>x``, ``<prefix>y``, ..."""
        terms = (
            f"{_bin_index_sql(axis, prefix + name)} * {self.stride(name)}L"
            for name, axis in self.axes.items()
        )
        return F.expr(f"{' + '.join(terms)} AS cell")

    def stride(self, axis_name: str) -> int:
        """Return the difference between the ids of adjacent cells along an axis."""
        return math.prod(self.shape[list(self.axes).index(axis_name) + 1 :])

    def index(self, axis_name: str) -> Column:
        """Return the bin index along one axis for the ``cell`` column."""
        return F.expr(self._bin_of_cell(axis_name))

    def centres(self, prefix: str = "") -> list[Column]:
        """Return the centre of each row's ``cell`` as columns ``<prefix>x``, ``<prefix>y``, ..."""
        return [
            F.expr(f"{self._centre_of_cell(name)} AS {prefix}{name}")
            for name in self.axes
        ]

    def within(self, radius: float) -> Column:
        """Test whether the centre of each row's ``cell`` is within ``radius`` of the z axis."""
        x = self._centre_of_cell("x")
        y = self._centre_of_cell("y")
        return F.expr(f"pow({x}, 2) + pow({y}, 2) <= {radius * radius}d")

    def _bin_of_cell(self, axis_name: str) -> str:
        return f"(cell div {self.stride(axis_name)}) % {self.axes[axis_name].bins}"

    def _centre_of_cell(self, axis_name: str) -> str:
        return _bin_centre_sql(self.axes[axis_name], self._bin_of_cell(axis_name))
