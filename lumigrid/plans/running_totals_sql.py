"""DuckDB reference query for the rolling tables, computed directly from the latest run per seed."""

from lumigrid.plans.shared_sql import PARAM_AS_BIGINT
from lumigrid.plans.two_step_sql import S2_SAMPLES, light_and_error_tables

_LATEST_SAMPLES = f"""{S2_SAMPLES},
seeds AS (
    SELECT file_id, max({PARAM_AS_BIGINT}) AS seed FROM run_config WHERE param_key = 'random_seed' GROUP BY 1
),
latest AS (
    SELECT file_id FROM listed LEFT JOIN seeds USING (file_id)
    QUALIFY seed IS NULL
         OR row_number() OVER (PARTITION BY seed ORDER BY arrived_at DESC, file_id DESC) = 1
),
latest_samples AS (SELECT * FROM samples SEMI JOIN latest USING (file_id))"""

TABLES_OF_LATEST_SUBMISSIONS = light_and_error_tables(
    _LATEST_SAMPLES, "x, y", "latest_samples"
)
