"""DuckDB reference query for the light table with resubmitted events deduplicated."""

from lumigrid.plans.shared_sql import LARGE_S2, PARAM_AS_BIGINT, SPREAD

DEDUPLICATED_EVENT_LIGHT = f"""
WITH {LARGE_S2},
seeds AS (
    SELECT file_id, max({PARAM_AS_BIGINT}) AS seed FROM run_config
    WHERE param_key = 'random_seed' GROUP BY file_id
),
kept AS (
    SELECT file_id, event_id FROM points LEFT JOIN seeds USING (file_id)
    QUALIFY seed IS NULL
         OR rank() OVER (PARTITION BY seed, event_id ORDER BY arrived_at, file_id) = 1
)
SELECT sensor_id, x, y, count(*) AS n, avg(light) AS mean_light, {SPREAD} AS spread
FROM samples SEMI JOIN kept USING (file_id, event_id) GROUP BY 1, 2, 3
"""
