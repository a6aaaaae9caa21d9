"""DuckDB reference SQL for the weekly snapshots of the delivered sums."""

from lumigrid.plans.shared_sql import SUMMED_MOMENTS, utc_date

WEEKLY_SNAPSHOTS = f"""
WITH sums AS (SELECT batch_id, count(*) AS row_count, {SUMMED_MOMENTS} FROM moment_rows GROUP BY 1),
batches AS (
    SELECT *, CAST(date_trunc('week', {utc_date("written_at")}) AS DATE) AS loaded_in
    FROM moment_batches LEFT JOIN sums USING (batch_id)
),
fates AS (
    SELECT *, lead(loaded_in) OVER (PARTITION BY task_id ORDER BY written_at, batch_id) AS gone_in
    FROM batches
),
weekly AS (
    SELECT *, coalesce(gone_in > week_start, true) AS kept
    FROM (SELECT DISTINCT loaded_in AS week_start FROM batches)
    JOIN fates ON loaded_in <= week_start
)
SELECT week_start, signal_type, count(*) FILTER (kept) AS task_count,
       CAST(coalesce(sum(row_count) FILTER (kept), 0) AS BIGINT) AS kept_rows,
       CAST(coalesce(sum(row_count) FILTER (gone_in = week_start), 0) AS BIGINT) AS dropped_rows,
       CAST(coalesce(sum(n) FILTER (kept), 0) AS BIGINT) AS n,
       coalesce(sum(sum_q) FILTER (kept), 0) AS sum_q,
       coalesce(sum(sum_q2) FILTER (kept), 0) AS sum_q2
FROM weekly GROUP BY 1, 2
"""
