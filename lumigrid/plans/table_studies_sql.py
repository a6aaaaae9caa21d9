"""DuckDB reference queries for the light table diagnostics."""

from lumigrid.plans.shared_sql import (
    LARGE_S1,
    LARGE_S2,
    SMALL_S1,
    SPREAD,
    STD_LIGHT,
    centre,
)

_RADIUS = "sqrt(initial_x * initial_x + initial_y * initial_y)"

DISTINCT_VALUES_PER_ENTRY = f"""
WITH {LARGE_S1}
SELECT sensor_id, x, y, z, count(*) AS n,
       count(DISTINCT (charge // gcd(charge, nphotons), nphotons // gcd(charge, nphotons)))
           AS distinct_values
FROM samples GROUP BY ALL
"""

ONE_SENSOR_LAYER = f"""
WITH {LARGE_S1}
SELECT x, y, z, avg(light) AS mean_light, sensor_x, sensor_y
FROM samples JOIN pmts USING (sensor_id) WHERE sensor_id = 4 AND z = 165 GROUP BY ALL
"""

PROJECTED_SUMS = f"""
WITH {SMALL_S1},
entries AS (
    SELECT sensor_id, x, y, avg(light) AS mean, {SPREAD} AS spread
    FROM samples GROUP BY sensor_id, x, y, z
),
every AS (
    SELECT * FROM (SELECT DISTINCT sensor_id FROM entries), (SELECT DISTINCT x FROM entries),
                  (SELECT DISTINCT y FROM entries)
)
SELECT sensor_id, x, y, coalesce(sum(mean), 0) AS light_sum, coalesce(sum(spread), 0) AS error_sum
FROM every LEFT JOIN entries USING (sensor_id, x, y) GROUP BY ALL
"""

MEANS_WITH_AND_WITHOUT_ZEROS = f"""
WITH {LARGE_S2}
SELECT sensor_id, x, y, count(*) AS point_count, count(charge) AS n,
       avg(charge / nphotons) AS mean_seen, avg(coalesce(charge, 0) / nphotons) AS mean_all
FROM (SELECT * FROM placed, pmts) LEFT JOIN pmt_charges USING (file_id, event_id, sensor_id)
GROUP BY ALL
"""

LIGHT_BY_RADIUS_AND_HEIGHT = f"""
WITH {LARGE_S1},
binned AS (
    SELECT {centre(_RADIUS, 0, 50, 10)} AS radius, {centre("initial_z", 0, 100, 12)} AS z,
           charge / nphotons AS light
    FROM points JOIN event_charges USING (file_id, event_id)
)
SELECT radius, z, count(*) AS n, avg(light) AS mean_light, {STD_LIGHT} AS std_light
FROM binned WHERE radius + z IS NOT NULL GROUP BY radius, z
"""

CLOSURE_PER_RUN = f"""
WITH {LARGE_S2},
predicted AS (
    SELECT file_id, light, avg(light) OVER (
        PARTITION BY sensor_id, x, y ORDER BY file_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS expectation
    FROM samples
)
SELECT file_id, count(*) AS n, sum(light) AS observed, sum(expectation) AS expected,
       observed / nullif(expected, 0) AS ratio
FROM predicted WHERE expectation IS NOT NULL GROUP BY file_id
"""
