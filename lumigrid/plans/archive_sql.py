"""DuckDB SQL reference queries for the archive jobs."""

from lumigrid.plans.shared_sql import CHARGE, PARAM_AS_BIGINT, PHOTONS

_COLUMNS = {
    "run_config": "param_key param_value",
    "particles": "event_id particle_no particle_name initial_x initial_y initial_z",
    "sns_response": "event_id sensor_id time_bin charge",
    "sns_positions": "sensor_id sensor_name x y z",
    "hits": "event_id hit_no x y z hit_time energy volume_name",
}

INVENTORY = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, file_id, count(*) AS row_count,
       {" + ".join(f"count(*) - count({name})" for name in columns.split())} AS null_cells
FROM {table} GROUP BY file_id
""" for table, columns in _COLUMNS.items())

PMT_CHARGE_PER_POINT = f"""
WITH {PHOTONS},
declared AS (
    SELECT file_id, max({PARAM_AS_BIGINT}) AS num_events FROM run_config
    WHERE param_key = 'num_events' GROUP BY file_id
),
charges AS (
    SELECT file_id, event_id, sensor_id, {CHARGE} AS charge
    FROM sns_response JOIN run_files USING (file_id) JOIN sensors USING (detector, sensor_id)
    WHERE kind = 'PMT' GROUP BY 1, 2, 3
)
SELECT file_id, event_id, sensor_id, charge, initial_x, initial_y, initial_z, nphotons, num_events
FROM charges JOIN particles USING (file_id, event_id) JOIN photons USING (file_id)
LEFT JOIN declared USING (file_id)
"""
