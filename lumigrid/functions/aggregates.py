"""Vector, bitmap and frequency-weighted aggregate expressions.

Values, weights and ids are passed as column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_charge() -> Column:
    """Return the sum of ``charge``, aliased as ``charge``, treating nulls as 0."""
    return F.expr("sum(coalesce(charge, 0)) AS charge")


def vector_sum(element_sql: str, size: int) -> Column:
    """Return an array of sums, one for each index ``{i}`` in the template ``element_sql``."""
    return F.expr(
        f"array({', '.join(f'sum({element_sql.format(i=i)})' for i in range(size))})"
    )


def id_bitmap_bucket(id_col: str) -> Column:
    """Return the grouping key that lets ``id_bitmap_agg`` pack 64 consecutive ids into one row."""
    return F.shiftright(id_col, 6).alias("word")


def id_bitmap_agg(id_col: str, condition: Column | None = None) -> Column:
    """Aggregate the ids of one ``id_bitmap_bucket`` into a bitmap, so duplicates count once."""
    bit = F.expr(f"shiftleft(1L, int({id_col} & 63))")
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))


def weighted_mean(value: str, weight: str) -> Column:
    """Return the mean of ``value``, using ``weight`` as a frequency weight."""
    return F.expr(_weighted_mean_sql(value, weight))


def sum_squared_deviations(value: str, weight: str) -> Column:
    """Compute ``sum(weight * (value - mean)^2)`` in one pass; exactly 0 if all values are equal.

    This uses covariances, which Spark updates around running means. Subtracting raw sums of
    squares would suffer catastrophic cancellation when the variance is small.
    """
    per_row_sql = (
        f"covar_pop({weight} * {value}, {value})"
        f" - {_weighted_mean_sql(value, weight)} * covar_pop({weight}, {value})"
    )
    return F.expr(
        f"if(min({value}) < max({value}), greatest(count(*) * ({per_row_sql}), 0d), 0d)"
    )


def weighted_stddev(value: str, weight: str) -> Column:
    """Return the weighted sample standard deviation (divisor n - 1), or null for a single value."""
    return F.sqrt(
        F.try_divide(
            sum_squared_deviations(value, weight), F.expr(f"sum({weight}) - 1")
        )
    )


def _weighted_mean_sql(value: str, weight: str) -> str:
    return f"try_divide(sum({weight} * {value}), sum({weight}))"
