"""DuckDB reference SQL for the comparisons with earlier releases."""

from lumigrid.plans.shared_sql import LARGE_S2

PMT_LIST = f"[{', '.join(f'pmt_{i}' for i in range(36))}]"

_VERSION_CTES = f"""{LARGE_S2},
older AS (
    SELECT * FROM (
        SELECT x, y, unnest(range(36)) AS sensor_id, unnest({PMT_LIST}) AS old_light
        FROM old_light_table
    ) WHERE isfinite(old_light)
),
newer AS (SELECT sensor_id, x, y, avg(light) AS new_light FROM samples GROUP BY ALL)"""

_RELEASED_COLUMNS = {
    "old_light_table": ["x", "y", *(f"pmt_{i}" for i in range(36)), "pmt_total"],
    "old_psf": ["dist_xy", *(f"z_m{k}" for k in range(1, 11))],
}
_PROFILE_UNION = " UNION ALL ".join(
    f"""
SELECT '{table}' AS product, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count(v) AS missing, count(DISTINCT v) AS distinct_values,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT CASE WHEN isfinite({name}) OR isinf({name}) THEN {name} END AS v FROM {table})"""
    for table, names in _RELEASED_COLUMNS.items()
    for name in names
)

COLUMN_PROFILES = f"""
SELECT *, sum(missing) OVER (PARTITION BY product) = 0 AS product_complete FROM ({_PROFILE_UNION})
"""

BIN_EDGES = """
WITH centres AS (
    SELECT signal_type AS source, unnest(['x', 'y', 'z']) AS axis, unnest([x, y, z]) AS centre
    FROM moment_rows JOIN moment_batches USING (batch_id)
    UNION SELECT 'old_light_table', unnest(['x', 'y']), unnest([x, y]) FROM old_light_table
),
inner_edges AS (
    SELECT *, CAST(row_number() OVER along - 1 AS INT) AS bin_no,
           (lag(centre) OVER along + centre) / 2 AS below,
           (lead(centre) OVER along + centre) / 2 AS above
    FROM centres WHERE isfinite(centre) WINDOW along AS (PARTITION BY source, axis ORDER BY centre)
)
SELECT source, axis, bin_no, centre, coalesce(below, 2 * centre - above) AS low_edge,
       coalesce(above, 2 * centre - below) AS high_edge
FROM inner_edges
"""

DENSITY_HISTOGRAMS = f"""
WITH {_VERSION_CTES},
spans AS (
    SELECT sensor_id, min(old_light) AS low, max(old_light) AS high, (high - low) / 100 AS width
    FROM older GROUP BY sensor_id HAVING low < high
),
bins AS (SELECT *, CAST(range AS INT) AS bin_no FROM spans, range(100)),
both_versions AS (
    SELECT sensor_id, old_light AS v, TRUE AS is_old FROM older
    UNION ALL SELECT sensor_id, new_light, FALSE FROM newer
),
counted AS (
    SELECT b.sensor_id, bin_no, low, width, count(*) FILTER (is_old) AS olds,
           count(*) FILTER (NOT is_old) AS news
    FROM bins b LEFT JOIN both_versions t
      ON t.sensor_id = b.sensor_id AND v BETWEEN low + bin_no * width AND high
     AND (bin_no = 99 OR v < low + (bin_no + 1) * width)
    GROUP BY ALL
)
SELECT sensor_id, bin_no, low + bin_no * width AS low_edge,
       olds / nullif(sum(olds) OVER (PARTITION BY sensor_id) * width, 0) AS old_density,
       news / nullif(sum(news) OVER (PARTITION BY sensor_id) * width, 0) AS new_density
FROM counted
"""

ENTRY_DIFFERENCES = f"""
WITH {_VERSION_CTES}
SELECT sensor_id, x, y, new_light, old_light,
       CASE WHEN new_light IS NULL THEN 'old_only' WHEN old_light IS NULL THEN 'new_only'
            ELSE 'both' END AS status,
       new_light / nullif(old_light, 0) AS ratio
FROM newer FULL JOIN older USING (sensor_id, x, y)
"""

INTERPOLATED_LIGHT = f"""
WITH {LARGE_S2},
lit AS (
    SELECT file_id, event_id, initial_x, initial_y, charge / nphotons AS light,
           20 * floor((initial_x - 10) / 20) + 10 AS x0,
           20 * floor((initial_y - 10) / 20) + 10 AS y0
    FROM lone_points JOIN event_charges USING (file_id, event_id)
),
looked_up AS (
    SELECT file_id, event_id,
           sum(pmt_total * (1 - abs(initial_x - x) / 20) * (1 - abs(initial_y - y) / 20))
               AS expected
    FROM (
        SELECT *, x0 + unnest([0, 20, 0, 20]) AS x, y0 + unnest([0, 0, 20, 20]) AS y FROM lit
    ) JOIN old_light_table USING (x, y)
    WHERE isfinite(pmt_total + initial_x + initial_y) GROUP BY 1, 2 HAVING count(*) = 4
)
SELECT file_id, event_id, light, expected, light / nullif(expected, 0) AS ratio
FROM lit LEFT JOIN looked_up USING (file_id, event_id)
"""

_ITERATION_CTES = ", ".join(f"""
scales_{step} AS MATERIALIZED (
    SELECT file_id, sum(light) / sum(factor * old_light) AS factor
    FROM kept JOIN gains_{step - 1} USING (sensor_id) GROUP BY file_id
),
gains_{step} AS MATERIALIZED (
    SELECT sensor_id, sum(light) / sum(factor * old_light) AS factor
    FROM kept JOIN scales_{step} USING (file_id) GROUP BY sensor_id
)""" for step in range(1, 11))

SCALES_AND_GAINS = f"""
WITH {_VERSION_CTES},
kept AS MATERIALIZED (
    SELECT file_id, sensor_id, light, old_light FROM samples JOIN older USING (sensor_id, x, y)
    WHERE light > 0 AND old_light > 0
),
gains_0 AS (SELECT DISTINCT sensor_id, 1 AS factor FROM kept), {_ITERATION_CTES}
SELECT 'file' AS kind, file_id AS subject_id, factor FROM scales_10
UNION ALL SELECT 'pmt', sensor_id, factor FROM gains_10
"""
