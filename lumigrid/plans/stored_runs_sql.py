"""DuckDB reference query for the per-run report of a curated archive."""

from lumigrid.plans.shared_sql import CHARGE, PHOTONS, utc_date

ARCHIVED_ROWS_PER_RUN = f"""
WITH {PHOTONS},
points AS (
    SELECT file_id, count(*) AS n FROM particles SEMI JOIN photons USING (file_id) GROUP BY 1
),
readings AS (
    SELECT file_id, count(*) AS n, {CHARGE} AS charge
    FROM sns_response SEMI JOIN photons USING (file_id) GROUP BY 1
)
SELECT file_id, production,
       CAST(date_trunc('week', {utc_date("arrived_at")}) AS DATE) AS week_start,
       CASE WHEN nphotons IS NULL THEN 'withdrawn' ELSE 'archived' END AS status,
       coalesce(points.n, 0) AS particle_rows, coalesce(readings.n, 0) AS reading_rows,
       coalesce(charge, 0) AS charge
FROM run_files LEFT JOIN photons USING (file_id)
LEFT JOIN points USING (file_id) LEFT JOIN readings USING (file_id)
"""
