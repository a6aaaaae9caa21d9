"""DuckDB reference queries for the run audit jobs."""

from lumigrid.plans.shared_sql import (
    NUMBERS_IN_FILE_NAME,
    PARAM_AS_BIGINT,
    PHOTONS,
    FILE_STEM,
)

RUN_PARAMETERS = f"""
WITH numbers AS (
    SELECT file_id,
           CASE WHEN param_key = '/Generator/ScintGenerator/nphotons' THEN {PARAM_AS_BIGINT} END AS photons,
           CASE WHEN param_key = 'num_events' THEN {PARAM_AS_BIGINT} END AS declared
    FROM run_config FULL JOIN run_files USING (file_id)
)
SELECT file_id, nullif(max(photons), 0) AS nphotons, max(declared) AS num_events,
       count(DISTINCT photons) > 1 OR count(DISTINCT declared) > 1 AS conflicting
FROM numbers GROUP BY file_id
"""

FILE_NAME_NUMBERS = f"""
WITH names AS (
    SELECT *, string_split({FILE_STEM}, '_') AS tokens, {NUMBERS_IN_FILE_NAME} AS numbers,
           CASE WHEN production = 'small_point' AND len(numbers) >= 3 THEN numbers END AS point
    FROM run_files
)
SELECT file_id, string_split(file_path, '/')[-1] AS base_name,
       CASE WHEN regexp_full_match(tokens[2], '[0-9]{{1,18}}') THEN CAST(tokens[2] AS BIGINT) END
           AS file_number,
       CASE WHEN regexp_full_match(tokens[-1], '[0-9]{{1,18}}') THEN CAST(tokens[-1] AS BIGINT) END
           AS last_number,
       point[1] AS x, point[2] AS y, point[3] AS z
FROM names
"""

PHOTON_COUNTS_PER_PRODUCTION = f"""
WITH {PHOTONS}
SELECT production, count(*) AS file_count, count(*) - count(nphotons) AS files_without,
       count(DISTINCT nphotons) AS distinct_counts, min(nphotons) AS min_photons,
       max(nphotons) AS max_photons, count(DISTINCT nphotons) = 1 AS is_uniform
FROM run_files LEFT JOIN photons USING (file_id) GROUP BY production
"""

REPEATED_EVENT_IDS = """
SELECT production, event_id, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
       max(in_file) AS most_in_one_file, min(file_id) AS first_file_id
FROM (SELECT *, count(*) OVER (PARTITION BY file_id, event_id) AS in_file FROM particles)
JOIN run_files USING (file_id) GROUP BY 1, 2 HAVING count(*) > 1
"""

EVENT_COUNTS_PER_RUN = f"""
WITH silent AS (SELECT * FROM particles ANTI JOIN sns_response USING (file_id, event_id)),
orphans AS (SELECT * FROM sns_response ANTI JOIN particles USING (file_id, event_id)),
counted AS (
    SELECT file_id,
        (SELECT max({PARAM_AS_BIGINT}) FROM run_config
         WHERE file_id = f.file_id AND param_key = 'num_events') AS declared,
        (SELECT count(DISTINCT event_id) FROM particles WHERE file_id = f.file_id)
            AS particle_events,
        (SELECT count(DISTINCT event_id) FROM silent WHERE file_id = f.file_id) AS silent_events,
        (SELECT count(DISTINCT event_id) FROM orphans WHERE file_id = f.file_id) AS orphan_events
    FROM run_files f
)
SELECT *, CASE sign(particle_events - declared) WHEN -1 THEN 'short' WHEN 0 THEN 'ok'
          WHEN 1 THEN 'excess' ELSE 'undeclared' END AS status
FROM counted
"""

OVERLAPPING_RUNS = """
WITH ranges AS (
    SELECT file_id, production, min(event_id) AS low, max(event_id) AS high,
           list(DISTINCT event_id) AS ids
    FROM particles JOIN run_files USING (file_id) GROUP BY 1, 2
)
SELECT a.file_id AS file_a, b.file_id AS file_b, production, greatest(a.low, b.low) AS first_id,
       least(a.high, b.high) AS last_id, len(list_intersect(a.ids, b.ids)) AS shared_events
FROM ranges a JOIN ranges b USING (production)
WHERE a.file_id < b.file_id AND a.low <= b.high AND b.low <= a.high
"""

MISSING_JOB_RANGES = r"""
WITH jobs AS (
    SELECT production, file_id,
           TRY_CAST(regexp_extract(file_path, '_([0-9]{1,18})\.h5$', 1) AS BIGINT) AS job
    FROM run_files WHERE detector = 'large'
),
posts AS (
    SELECT production, job FROM jobs SEMI JOIN sns_response USING (file_id)
    UNION SELECT production, min(job) - 1 FROM jobs GROUP BY production
    UNION SELECT production, max(job) + 1 FROM jobs GROUP BY production
)
SELECT production, job + 1 AS first_job,
       lead(job) OVER (PARTITION BY production ORDER BY job) - 1 AS last_job,
       last_job - first_job + 1 AS job_count
FROM posts WHERE job IS NOT NULL QUALIFY job_count > 0
"""

RESUBMITTED_RUNS = f"""
WITH seeds AS (
    SELECT file_id, max({PARAM_AS_BIGINT}) AS seed FROM run_config
    WHERE param_key = 'random_seed' GROUP BY file_id HAVING seed IS NOT NULL
),
copies AS (
    SELECT file_id, production, seed, first_value(file_id)
           OVER (PARTITION BY production, seed ORDER BY arrived_at, file_id) AS kept_file_id
    FROM run_files JOIN seeds USING (file_id) QUALIFY file_id <> kept_file_id
),
balances AS (
    SELECT c.file_id, sum(CASE WHEN r.file_id = c.file_id THEN 1 ELSE -1 END) AS balance
    FROM (SELECT file_id, unnest([file_id, kept_file_id]) AS either FROM copies) c
    JOIN sns_response r ON r.file_id = either
    GROUP BY c.file_id, event_id, sensor_id, time_bin, charge
)
SELECT file_id, production, seed, kept_file_id,
       CAST(sum(greatest(balance, 0)) AS BIGINT) AS extra_rows,
       CAST(sum(greatest(-balance, 0)) AS BIGINT) AS lacking_rows
FROM copies LEFT JOIN balances USING (file_id) GROUP BY ALL
"""

UNUSUAL_SETTINGS = """
WITH watched AS (
    SELECT DISTINCT file_id, param_key, coalesce(trim(param_value, ' '), '') AS param_value,
           production
    FROM run_config JOIN run_files USING (file_id)
    WHERE param_key = 'sim_version' OR starts_with(param_key, '/Geometry/')
       OR starts_with(param_key, '/Physics/')
),
usual AS (
    SELECT production, param_key, param_value AS usual_value, count(*) AS usual_files
    FROM watched GROUP BY 1, 2, 3
    QUALIFY row_number()
        OVER (PARTITION BY production, param_key ORDER BY count(*) DESC, param_value) = 1
)
SELECT file_id, param_key, param_value, production, usual_value, usual_files
FROM watched JOIN usual USING (production, param_key) WHERE param_value <> usual_value
"""
