"""DuckDB reference queries for the sensor and reading data quality checks."""

from lumigrid.plans.shared_sql import CHARGE, PHOTONS

BRIGHTEST_EVENT_READINGS = f"""
WITH brightest AS (
    SELECT production, file_id, event_id, {CHARGE} AS event_charge
    FROM sns_response JOIN run_files USING (file_id) GROUP BY 1, 2, 3
    QUALIFY row_number()
        OVER (PARTITION BY production ORDER BY event_charge DESC, file_id, event_id) = 1
)
SELECT production, file_id, event_id, sensor_id, time_bin, charge, event_charge
FROM sns_response JOIN brightest USING (file_id, event_id)
"""

CHARGE_PER_OUTCOME = f"""
WITH {PHOTONS},
emitted AS (
    SELECT file_id, event_id, count(*) FILTER (abs(initial_x) <= 500 AND abs(initial_y) <= 500)
           AS inside
    FROM particles GROUP BY 1, 2
)
SELECT CASE WHEN nphotons IS NULL THEN 'no_photons' WHEN kind IS NULL THEN 'unknown_sensor'
            WHEN kind <> 'PMT' THEN 'not_pmt' WHEN inside IS NULL THEN 'no_particle'
            WHEN inside = 0 THEN 'off_grid' ELSE 'used' END AS fate,
       count(*) AS row_count, count(DISTINCT (file_id, event_id)) AS event_count,
       {CHARGE} AS charge
FROM sns_response JOIN run_files USING (file_id) LEFT JOIN photons USING (file_id)
LEFT JOIN (SELECT sensor_id, kind FROM sensors WHERE detector = 'large') USING (sensor_id)
LEFT JOIN emitted USING (file_id, event_id)
WHERE production = 'large_s2' GROUP BY 1
"""

MISPLACED_SENSORS_PER_RUN = """
WITH compared AS (
    SELECT file_id, sensor_id, kind, CASE WHEN isfinite(x) AND isfinite(y) THEN
           sqrt((x - sensor_x) * (x - sensor_x) + (y - sensor_y) * (y - sensor_y)) END AS shift
    FROM sns_positions JOIN run_files USING (file_id) LEFT JOIN sensors USING (detector, sensor_id)
)
SELECT file_id, count(DISTINCT sensor_id) AS sensor_count,
       count(DISTINCT sensor_id) FILTER (kind IS NULL) AS unknown_sensors,
       count(DISTINCT sensor_id) FILTER (shift > 0.01) AS moved_sensors,
       max(shift) FILTER (shift > 0.01) AS max_offset
FROM compared GROUP BY file_id
"""

OCCUPANCY_PER_SENSOR = f"""
WITH readings AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, event_id, sensor_id) AS in_event
    FROM sns_response JOIN run_files USING (file_id)
),
totals AS (
    SELECT detector, production, count(DISTINCT (file_id, event_id)) AS total
    FROM readings GROUP BY 1, 2
)
SELECT detector, production, sensor_id, kind, count(event_id) AS reading_count,
       count(DISTINCT (file_id, event_id)) FILTER (event_id IS NOT NULL) AS event_count,
       coalesce(max(in_event), 0) AS most_readings, {CHARGE} AS charge,
       event_count / max(total) AS occupancy
FROM (SELECT DISTINCT detector, production FROM run_files) JOIN sensors USING (detector)
LEFT JOIN totals USING (detector, production)
LEFT JOIN readings USING (detector, production, sensor_id) GROUP BY 1, 2, 3, 4
"""

CHARGE_PER_TIME_BIN = f"""
WITH bins AS (
    SELECT production, kind, time_bin, 25 * CAST(time_bin AS DOUBLE) AS start_ns,
           count(*) AS reading_count, {CHARGE} AS charge
    FROM sns_response JOIN run_files USING (file_id) JOIN sensors USING (detector, sensor_id)
    WHERE time_bin IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, sum(charge) OVER (PARTITION BY production, kind ORDER BY time_bin)
          / nullif(sum(charge) OVER (PARTITION BY production, kind), 0) AS cumulative_share
FROM bins
"""

# Exact distinct counts that the HyperLogLog sketches approximate.
EXACT_SENSOR_REACH = """
SELECT production, sensor_id, count(*) AS reading_count, count(DISTINCT event_id) AS exact_events
FROM sns_response JOIN run_files USING (file_id) GROUP BY 1, 2
"""
