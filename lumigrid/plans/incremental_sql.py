"""DuckDB reference query for the incremental light table."""

from lumigrid.plans.shared_sql import LARGE_S2, utc_date

WEEKLY_HISTORY = f"""
WITH {LARGE_S2},
weeks AS (
    SELECT CAST(date_trunc('week', {utc_date("arrived_at")}) AS DATE) AS week_start,
           sensor_id, x, y, count(*) AS added, sum(light) AS light
    FROM samples GROUP BY 1, 2, 3, 4
)
SELECT week_start, sensor_id, x, y, added, CAST(sum(added) OVER so_far AS BIGINT) AS n,
       sum(light) OVER so_far / sum(added) OVER so_far AS mean_light
FROM weeks WINDOW so_far AS (PARTITION BY sensor_id, x, y ORDER BY week_start)
"""
