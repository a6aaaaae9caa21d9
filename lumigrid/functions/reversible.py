"""Floating-point sums that support exact retraction of individual terms.

Adding a large float and then subtracting it loses the smaller terms to rounding. Instead, each
float is converted to fixed point within its exponent *band*, and each band is summed separately.
These sums are exact, so they don't depend on order or grouping, and retractions cancel exactly.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# A band spans a factor of 2^20, which leaves 17 decimal places and headroom to sum 10^14 terms.
_BAND_BITS = 20
_MIN_BAND = -53
FIXED_POINT_TYPE = "decimal(38, 17)"


def exponent_band(value: Column) -> Column:
    """Return the exponent band of a finite float."""
    band = F.floor(F.log2(F.abs(value)) / _BAND_BITS)
    return F.greatest(band, F.lit(_MIN_BAND)).cast("int")


def to_fixed_point(value: Column, band: Column) -> Column:
    """Convert a float to a fixed-point multiple of its band's unit."""
    return (value / F.pow(2.0, band * _BAND_BITS)).cast(FIXED_POINT_TYPE)


def sum_of_bands(
    units_col: str, band_col: str = "band", over: WindowSpec | None = None
) -> Column:
    """Aggregate a group's fixed-point sums (one per band) into a float, smallest band first.

    With ``over``, aggregate over each window partition and return the total on every row.
    """

    def to_float(units: Column, band: Column) -> Column:
        return units.cast("double") * F.pow(2.0, band * _BAND_BITS)

    def add_band(acc: Column, band_sum: Column) -> Column:
        return acc + to_float(band_sum[units_col], band_sum[band_col])

    if over is not None:
        window = over.orderBy(band_col).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(to_float(F.col(units_col), F.col(band_col))).over(window)
    return F.aggregate(
        F.sort_array(F.collect_list(F.struct(band_col, units_col))),
        F.lit(0.0),
        add_band,
    )
