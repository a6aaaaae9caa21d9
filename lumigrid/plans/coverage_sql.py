"""DuckDB reference SQL for the coverage jobs."""

from lumigrid.plans.shared_sql import LARGE_S1, LARGE_S2, SPREAD

MEAN_EMISSION_POINTS = """
WITH scopes AS (
    SELECT production, file_id, 'all' AS scope FROM run_files
    UNION ALL
    SELECT production, file_id, 'first_501' FROM run_files
    QUALIFY row_number() OVER (PARTITION BY production ORDER BY file_path, file_id) <= 501
),
usable AS (SELECT * FROM particles WHERE isfinite(initial_x) AND isfinite(initial_y))
SELECT production, scope, count(initial_x) AS point_count, avg(initial_x) AS mean_x,
       avg(initial_y) AS mean_y
FROM scopes LEFT JOIN usable USING (file_id) GROUP BY 1, 2
"""

POINTS_PER_VOXEL = f"""
WITH {LARGE_S1},
voxels AS (
    SELECT CAST(65.33 * i - 490 AS DOUBLE) AS x, CAST(65.33 * j - 490 AS DOUBLE) AS y,
           CAST(20 * k + 5 AS DOUBLE) AS z
    FROM range(17) a(i), range(17) b(j), range(60) c(k)
)
SELECT x, y, z, count(file_id) AS point_count, count(DISTINCT file_id) AS file_count,
       x * x + y * y <= 250000 AS in_active
FROM voxels LEFT JOIN placed USING (x, y, z) GROUP BY x, y, z
"""

PRECISION_PER_CELL = f"""
WITH {LARGE_S2},
entries AS (
    SELECT x, y, count(*) AS n, CASE WHEN avg(light) > 0 THEN {SPREAD} END AS spread
    FROM samples GROUP BY sensor_id, x, y
)
SELECT x, y, count(spread) AS pmt_count, max(spread / sqrt(n)) AS worst_error,
       max(spread * spread) AS events_needed
FROM entries GROUP BY x, y
"""

ADAPTIVE_SQUARES = f"""
WITH {LARGE_S2},
lit AS MATERIALIZED (
    SELECT row_number() OVER () AS point_no, initial_x, initial_y, charge / nphotons AS light
    FROM placed JOIN event_charges USING (file_id, event_id)
),
nested AS (
    SELECT point_no, light, CAST(range AS INT) AS depth, 1000 / pow(2, range) AS side,
           (greatest(ceil((initial_x + 500) / side), 1) - 0.5) * side - 500 AS x,
           (greatest(ceil((initial_y + 500) / side), 1) - 0.5) * side - 500 AS y
    FROM lit, range(11)
),
unsplit AS (
    SELECT * FROM nested QUALIFY count(*) OVER (PARTITION BY depth, x, y) <= 40 OR depth = 10
),
chosen AS (
    SELECT * FROM unsplit QUALIFY row_number() OVER (PARTITION BY point_no ORDER BY depth) = 1
)
SELECT x, y, depth, count(*) AS n, avg(light) AS mean_light FROM chosen GROUP BY ALL
"""
