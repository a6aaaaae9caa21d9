"""DuckDB reference queries for the point-source jobs."""

from lumigrid.plans.shared_sql import (
    NUMBERS_IN_FILE_NAME,
    SPREAD,
    pmt_columns,
    production,
)


def _per_run_sql(agg_expr: str, extra_columns: str = "") -> str:
    return f"""
WITH {production("small_point", "small")},
named AS (SELECT file_id, nphotons, {NUMBERS_IN_FILE_NAME} AS point FROM runs),
samples AS (
    SELECT *, charge / nphotons AS light FROM pmt_charges JOIN named USING (file_id)
    WHERE len(point) >= 3 AND sensor_id BETWEEN 0 AND 11
),
entries AS (SELECT file_id, point, sensor_id, {agg_expr} AS v FROM samples GROUP BY 1, 2, 3)
SELECT file_id, point[1] AS x, point[2] AS y, point[3] AS z, {pmt_columns("v", 12)} {extra_columns}
FROM entries WHERE v IS NOT NULL GROUP BY file_id, point
"""


MEANS_PER_RUN = _per_run_sql("avg(light)", ", sum(v) AS pmt_total")
SPREADS_PER_RUN = _per_run_sql(SPREAD)
