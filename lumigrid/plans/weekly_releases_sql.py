"""DuckDB reference query for the weekly release history after retention cleanup."""

from lumigrid.plans.shared_sql import LARGE_S2, utc_date

_WEEK = f"CAST(date_trunc('week', {utc_date('arrived_at')}) AS DATE)"

RELEASES_AFTER_CLEANUP = f"""
WITH {LARGE_S2},
releases AS (
    SELECT CAST(row_number() OVER (ORDER BY week_start) AS INTEGER) AS version_no, week_start,
           CASE WHEN version_no = count(*) OVER () THEN 'current' WHEN version_no = 1 THEN 'pinned'
                WHEN version_no = count(*) OVER () - 1 THEN 'kept' ELSE 'removed' END AS status
    FROM (SELECT DISTINCT {_WEEK} AS week_start FROM listed)
),
entries AS (
    SELECT version_no, x, y, sensor_id, avg(light) AS light
    FROM releases JOIN samples ON {_WEEK} <= week_start
    WHERE sensor_id BETWEEN 0 AND 35 GROUP BY ALL
),
cells AS (SELECT version_no, count(*) AS n, sum(light) AS light FROM entries GROUP BY 1, x, y),
remaining AS (
    SELECT version_no, count(n) AS table_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS entry_count,
           coalesce(sum(light), 0) AS total_light
    FROM releases LEFT JOIN cells USING (version_no) WHERE status <> 'removed' GROUP BY 1
)
SELECT * FROM releases LEFT JOIN remaining USING (version_no)
"""
