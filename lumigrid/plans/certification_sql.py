"""DuckDB SQL reference query for run certification."""

from lumigrid.plans.reading_audits_sql import MISPLACED_SENSORS_PER_RUN
from lumigrid.plans.run_audits_sql import UNUSUAL_SETTINGS
from lumigrid.plans.shared_sql import PARAM_AS_BIGINT, PHOTONS

STATUS_PER_RUN = f"""
WITH {PHOTONS},
seeds AS (
    SELECT file_id, max({PARAM_AS_BIGINT}) AS seed FROM run_config WHERE param_key = 'random_seed' GROUP BY 1
),
complete AS (
    SELECT file_id, count(DISTINCT event_id) AS events
    FROM particles SEMI JOIN sns_response USING (file_id, event_id) GROUP BY 1
),
checked AS (
    SELECT *, coalesce(events, 0) AS event_count,
           CASE WHEN nphotons IS NULL THEN 'no_photons'
                WHEN events IS NULL THEN 'no_events'
                WHEN file_id IN (SELECT file_id FROM ({UNUSUAL_SETTINGS})) THEN 'other_settings'
                WHEN file_id IN (
                    SELECT file_id FROM ({MISPLACED_SENSORS_PER_RUN}) WHERE moved_sensors > 0
                ) THEN 'moved_sensors' END AS fault
    FROM run_files LEFT JOIN photons USING (file_id) LEFT JOIN seeds USING (file_id)
    LEFT JOIN complete USING (file_id)
),
ranked AS (
    SELECT *, CASE WHEN fault IS NULL AND seed IS NOT NULL THEN nullif(first_value(file_id) OVER (
        PARTITION BY production, seed, fault ORDER BY event_count DESC, arrived_at, file_id
    ), file_id) END AS kept_file_id
    FROM checked
)
SELECT file_id, production, event_count,
       coalesce(fault, if(kept_file_id IS NULL, 'accepted', 'resubmitted')) AS status, kept_file_id
FROM ranked
"""
