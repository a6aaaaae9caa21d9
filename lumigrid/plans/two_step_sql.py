"""DuckDB reference queries for the two-step jobs, computing the tables directly from samples."""

from lumigrid.plans.shared_sql import labels, pmt_columns, samples

_S1_SAMPLES = samples("large_s1", "large", labels((-500, 20, 50), (0, 20, 26)))
S2_SAMPLES = samples("large_s2", "large", labels((-500, 20, 50), (-12, 1, 14)))

_AXES = {"x": "-490, 500, 20", "y": "-490, 500, 20", "z": "10, 520, 20"}


def dense_grid(index_cols: str) -> str:
    """Build a subquery of all cell centres along the comma-separated axes in ``index_cols``."""
    axes = (
        f"(SELECT CAST(range AS DOUBLE) AS {name} FROM range({_AXES[name]}))"
        for name in index_cols.split(", ")
    )
    return f"(SELECT * FROM {', '.join(axes)})"


def dense_table(value_col: str, index_cols: str) -> str:
    """Build a query that pivots a column of ``entries`` onto the full grid, filling gaps with 0."""
    return f"""
SELECT {index_cols}, {pmt_columns(value_col, 36, "0")},
       coalesce(sum({value_col}) FILTER (sensor_id BETWEEN 0 AND 35), 0) AS pmt_total
FROM {dense_grid(index_cols)} LEFT JOIN entries USING ({index_cols}) GROUP BY {index_cols}"""


def light_and_error_tables(ctes: str, index_cols: str, source: str = "samples") -> str:
    """Build a query for the dense light and error tables from the samples in ``source``."""
    return f"""
WITH {ctes},
entries AS (
    SELECT sensor_id, {index_cols}, avg(light) AS mean,
           100 * stddev_pop(light) / nullif(avg(light), 0) AS raw,
           CASE WHEN raw >= 0.001 THEN raw ELSE 0 END AS spread
    FROM {source} GROUP BY sensor_id, {index_cols}
)
SELECT 'light' AS member, * FROM ({dense_table("mean", index_cols)})
UNION ALL SELECT 'error', * FROM ({dense_table("spread", index_cols)})
"""


S2_SUMS_PER_RUN = f"""
WITH {S2_SAMPLES}
SELECT file_id, sensor_id, x, y, z, count(*) AS n, sum(light) AS sum_q,
       sum(light * light) AS sum_q2
FROM samples GROUP BY ALL
"""

DENSE_S1_TABLES = light_and_error_tables(_S1_SAMPLES, "x, y, z")
DENSE_S2_TABLES = light_and_error_tables(S2_SAMPLES, "x, y")
