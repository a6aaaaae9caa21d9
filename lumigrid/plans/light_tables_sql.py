"""DuckDB reference queries for the direct light-table jobs."""

from lumigrid.plans.shared_sql import (
    LARGE_S1,
    LARGE_S2,
    SMALL_S1,
    SMALL_S2,
    SPREAD,
    pmt_columns,
)


def wide_table_sql(ctes: str, index_cols: str, agg_expr: str, pmt_count: int) -> str:
    """Build a query that aggregates the ``samples`` CTE into a column per PMT and a total."""
    return f"""
WITH {ctes},
entries AS (SELECT sensor_id, {index_cols}, {agg_expr} AS v FROM samples GROUP BY sensor_id, {index_cols})
SELECT {index_cols}, {pmt_columns("v", pmt_count)}, sum(v) AS pmt_total
FROM entries WHERE v IS NOT NULL AND sensor_id BETWEEN 0 AND {pmt_count - 1} GROUP BY {index_cols}
"""


LARGE_S1_MEANS = wide_table_sql(LARGE_S1, "x, y, z", "avg(light)", 36)
LARGE_S2_MEANS = wide_table_sql(LARGE_S2, "x, y", "avg(light)", 36)
LARGE_S1_SPREADS = wide_table_sql(LARGE_S1, "x, y, z", SPREAD, 36)
LARGE_S2_SPREADS = wide_table_sql(LARGE_S2, "x, y", SPREAD, 36)
SMALL_S1_MEANS = wide_table_sql(SMALL_S1, "x, y, z", "avg(light)", 12)
SMALL_S2_MEANS = wide_table_sql(SMALL_S2, "x, y", "avg(light)", 12)
SMALL_S1_SPREADS = wide_table_sql(SMALL_S1, "x, y, z", SPREAD, 12)
SMALL_S2_SPREADS = wide_table_sql(SMALL_S2, "x, y", SPREAD, 12)
