"""DuckDB reference SQL for the jobs that process delivered partial sums."""

from lumigrid.plans.shared_sql import SUMMED_MOMENTS, CURRENT_BATCHES, LARGE_S2
from lumigrid.plans.two_step_sql import dense_table, dense_grid


def _merged_ctes(signal: str, index_cols: str) -> str:
    return f"""{CURRENT_BATCHES},
merged AS (
    SELECT sensor_id, {index_cols}, {SUMMED_MOMENTS}
    FROM moment_rows JOIN current_batches USING (batch_id) JOIN sensors USING (sensor_id)
    SEMI JOIN {dense_grid(index_cols)} USING ({index_cols})
    WHERE signal_type = '{signal}' AND detector = 'large' AND kind = 'PMT'
    GROUP BY sensor_id, {index_cols}
),
entries AS (
    SELECT sensor_id, {index_cols}, sum_q / n AS mean,
           100 * sqrt(greatest(sum_q2 / n - mean * mean, 0)) / nullif(mean, 0) AS raw,
           CASE WHEN raw >= 0.001 THEN raw ELSE 0 END AS spread
    FROM merged WHERE n > 0
)"""


_S1_CTES = _merged_ctes("S1", "x, y, z")
_S2_CTES = _merged_ctes("S2", "x, y")

MERGED_S1_MEANS = f"WITH {_S1_CTES} {dense_table('mean', 'x, y, z')}"
MERGED_S1_SPREADS = f"WITH {_S1_CTES} {dense_table('spread', 'x, y, z')}"
MERGED_S2_MEANS = f"WITH {_S2_CTES} {dense_table('mean', 'x, y')}"
MERGED_S2_SPREADS = f"WITH {_S2_CTES} {dense_table('spread', 'x, y')}"

CURRENT_SUMS_PER_TASK = f"""
WITH {CURRENT_BATCHES}
SELECT task_id, sensor_id, x, y, z, batch_id, signal_type, {SUMMED_MOMENTS}
FROM moment_rows JOIN current_batches USING (batch_id) GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

FINDINGS_PER_BATCH = f"""
WITH {CURRENT_BATCHES},
checked AS (
    SELECT *, coalesce(isfinite(sum_q) AND isfinite(sum_q2), FALSE) AS complete,
           list_contains(range(-490, 500, 20), x) AND list_contains(range(-490, 500, 20), y)
               AS on_grid,
           row_number() OVER (PARTITION BY batch_id, sensor_id, x, y, z) > 1 AS repeated
    FROM moment_rows
)
SELECT batch_id, batch_id IN (SELECT batch_id FROM current_batches) AS is_current,
       count(n) AS row_count, count(*) FILTER (NOT on_grid) AS off_grid_rows,
       count(*) FILTER (NOT complete) AS missing_rows,
       count(*) FILTER (complete AND (n < 0 OR n * sum_q2 < 0.999 * pow(sum_q, 2)))
           AS impossible_rows,
       count(*) FILTER (repeated) AS repeated_rows
FROM moment_batches LEFT JOIN checked USING (batch_id) GROUP BY batch_id
"""

FIRST_POPULATED_CELLS = f"""
WITH {_S2_CTES}
SELECT CAST(row_number() OVER (ORDER BY sensor_id, x, y) AS INT) AS row_no, sensor_id, x, y, n,
       sum_q / n AS mean_light, count(*) OVER () AS populated_cells
FROM merged WHERE n > 0 AND sum_q > 0 QUALIFY row_no <= 10
"""

SUMS_PER_CELL_WIDTH = f"""
WITH {_S2_CTES},
coarse AS (
    SELECT w AS cell_width, sensor_id, (floor((x + 500) / w) + 0.5) * w - 500 AS x,
           (floor((y + 500) / w) + 0.5) * w - 500 AS y, {SUMMED_MOMENTS}
    FROM merged, unnest([20, 40, 100]) widths(w) GROUP BY 1, 2, 3, 4
)
SELECT *, sum_q / n AS mean_light FROM coarse WHERE n > 0
"""

COMBINED_MEANS = f"""
WITH {LARGE_S2}, {_S2_CTES},
fresh AS (SELECT sensor_id, x, y, count(*) AS n, sum(light) AS sum_q FROM samples GROUP BY ALL)
SELECT sensor_id, x, y, coalesce(fresh.n, 0) AS new_n, coalesce(merged.n, 0) AS stored_n,
       (coalesce(fresh.sum_q, 0) + coalesce(merged.sum_q, 0)) / (new_n + stored_n) AS mean_light
FROM fresh FULL JOIN merged USING (sensor_id, x, y) WHERE new_n + stored_n > 0
"""

CONTRIBUTIONS_PER_VERSION = f"""
WITH {CURRENT_BATCHES},
batches AS (
    SELECT batch_id, signal_type, coalesce(sim_version, 'unknown') AS sim_version,
           task_id = max(task_id) OVER (PARTITION BY signal_type) AS is_last
    FROM current_batches WHERE signal_type IN ('S1', 'S2')
),
used AS (
    SELECT batch_id, sensor_id, x, y, CASE WHEN signal_type = 'S1' THEN z ELSE 0 END AS layer, n
    FROM moment_rows JOIN batches USING (batch_id) JOIN sensors USING (sensor_id)
    SEMI JOIN {dense_grid("x, y")} USING (x, y)
    WHERE detector = 'large' AND kind = 'PMT'
      AND (signal_type = 'S2' OR list_contains(range(10, 520, 20), z))
)
SELECT signal_type, sim_version, count(DISTINCT batch_id) AS batch_count,
       CAST(coalesce(sum(used.n), 0) AS BIGINT) AS n,
       count(DISTINCT (sensor_id, x, y, layer)) FILTER (used.n > 0) AS entry_count,
       bool_or(is_last) AS in_config
FROM batches LEFT JOIN used USING (batch_id) GROUP BY 1, 2
"""
