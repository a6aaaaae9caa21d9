"""DuckDB reference queries for the cell width selection and rebinning jobs."""

from lumigrid.plans.shared_sql import (
    SUMMED_MOMENTS,
    CURRENT_BATCHES,
    LARGE_S1,
    LARGE_S2,
)
from lumigrid.plans.two_step_sql import dense_grid


def _leave_one_out_mean(partition_keys: str) -> str:
    window_spec = f"""(PARTITION BY {partition_keys} ORDER BY file_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)"""
    return f"avg(light) OVER {window_spec}"


def _bin_overlaps(centres: str, low: float, width: float, bins: int) -> str:
    return f"""(
    SELECT CAST(c AS DOUBLE) AS source,
           CAST(round({low} + (i + 0.5) * {width}, 2) AS DOUBLE) AS target,
           (least(c + 10, {low} + (i + 1) * {width}) - greatest(c - 10, {low} + i * {width})) / 20
               AS share
    FROM range({centres}) a(c), range({bins}) b(i) WHERE share > 0
)"""


RESIDUALS_PER_CELL_WIDTH = f"""
WITH {LARGE_S2},
widths AS (SELECT unnest([5, 10, 20, 50, 100]) AS cell_width),
binned AS (
    SELECT *, greatest(ceil((initial_x + 500) / cell_width), 1) AS i,
           greatest(ceil((initial_y + 500) / cell_width), 1) AS j
    FROM samples, widths
),
predicted AS (
    SELECT cell_width, light, {_leave_one_out_mean("cell_width, sensor_id, i, j")} AS nearby,
           {_leave_one_out_mean("cell_width, sensor_id")} AS overall
    FROM binned
)
SELECT cell_width, count(light) AS n, count(light) - count(nearby) AS uncovered_n,
       avg(abs(light - coalesce(nearby, overall, 0))) AS mean_miss
FROM widths LEFT JOIN predicted USING (cell_width) GROUP BY cell_width
"""

ARCHIVE_ON_CURRENT_GRID = f"""
WITH {LARGE_S1}, {CURRENT_BATCHES},
across AS {_bin_overlaps("-490, 500, 20", -522.665, 65.33, 17)},
along AS {_bin_overlaps("10, 520, 20", -5, 20, 60)},
archived AS (
    SELECT sensor_id, x, y, z, {SUMMED_MOMENTS}
    FROM moment_rows JOIN current_batches USING (batch_id) SEMI JOIN pmts USING (sensor_id)
    SEMI JOIN {dense_grid("x, y, z")} USING (x, y, z)
    WHERE signal_type = 'S1' AND moment_rows.n > 0 GROUP BY 1, 2, 3, 4
),
moved AS (
    SELECT sensor_id, a.target AS x, b.target AS y, c.target AS z,
           sum(n * a.share * b.share * c.share) AS old_n,
           sum(sum_q * a.share * b.share * c.share) / old_n AS old_light
    FROM archived JOIN across a ON a.source = x JOIN across b ON b.source = y
    JOIN along c ON c.source = z GROUP BY 1, 2, 3, 4
),
today AS (SELECT sensor_id, x, y, z, avg(light) AS new_light FROM samples GROUP BY ALL)
SELECT sensor_id, x, y, z, coalesce(old_n, 0) AS old_n, old_light, new_light,
       new_light / nullif(old_light, 0) AS ratio
FROM moved FULL JOIN today USING (sensor_id, x, y, z) WHERE sensor_id BETWEEN 0 AND 35
"""
