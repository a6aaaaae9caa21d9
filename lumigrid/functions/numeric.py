"""Arithmetic that returns null for undefined results, with or without ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance of a row's emission point from the z axis, as a SQL expression that an Axis can bin.
EMISSION_RADIUS = "sqrt(initial_x * initial_x + initial_y * initial_y)"


def is_finite(name: str) -> Column:
    """Test whether a column is finite: false for null, NaN and infinite values."""
    return F.expr(f"coalesce(abs({name}) < double('Infinity'), false)")


def finite_or_zero(name: str) -> Column:
    """Return the column's value if it is finite, otherwise 0."""
    return F.expr(f"if(abs({name}) < double('Infinity'), {name}, 0d)")


def charge_per_photon(
    charge: Column | str, nphotons: Column | str = "nphotons"
) -> Column:
    """Return the charge per emitted photon."""
    return F.try_divide(charge, nphotons)


def relative_std_percent(std: Column, mean: Column) -> Column:
    """Return the standard deviation as a percentage of the mean, or null if the mean is 0."""
    return F.try_divide(100 * std, mean)


def psf_value(
    charge: Column | str, entries: Column | str, nphotons: int | None
) -> Column:
    """Return the charge per entry per photon, or null if either count is zero or missing."""
    return charge_per_photon(
        F.try_divide(charge, entries), F.lit(nphotons).cast("long")
    )


def planar_distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the Euclidean distance between two points in the x-y plane.

    ``hypot`` is avoided because its last digit can differ from NumPy's result for this formula,
    and the point-spread function counts distances that are exactly equal.
    """
    dx, dy = f"({x1} - {x2})", f"({y1} - {y2})"
    return F.expr(f"sqrt({dx} * {dx} + {dy} * {dy})")


def array_sum(values: Column | str) -> Column:
    """Sum the elements of an array, which must not contain nulls."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def row_sum(columns: Sequence[str]) -> Column:
    """Sum the given columns row-wise, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce(`{name}`, 0d)" for name in columns))
