"""DuckDB reference queries for the release jobs."""

from lumigrid.plans import light_tables_sql, point_spread_sql
from lumigrid.plans.shared_sql import SPREAD, labels, samples

PUBLISHED_CONFIGS = f"""
WITH light_tables(product, detector, signal, table_rows) AS (
    SELECT 'light_table_s1', 'large', 'S1', count(*) FROM ({light_tables_sql.LARGE_S1_MEANS})
    UNION ALL
    SELECT 'light_table_s2', 'large', 'S2', count(*) FROM ({light_tables_sql.LARGE_S2_MEANS})
    UNION ALL
    SELECT 'small_light_table_s1', 'small', 'S1', count(*) FROM ({light_tables_sql.SMALL_S1_MEANS})
    UNION ALL
    SELECT 'small_light_table_s2', 'small', 'S2', count(*) FROM ({light_tables_sql.SMALL_S2_MEANS})
),
configs AS (
    SELECT product, table_rows, map_concat(
        MAP {{'table_type': 'energy', 'signal_type': signal, 'sensor': 'pmt',
             'detector': detector}},
        CASE detector
        WHEN 'large' THEN MAP {{'ACTIVE_rad': '1000', 'EL_GAP': '10.0', 'pitch_x': '15',
                               'pitch_y': '15', 'sim_version': 'v3_04'}}
        ELSE MAP {{'ACTIVE_rad': '208.0', 'EL_GAP': '6.0', 'pitch_x': '10', 'pitch_y': '10'}} END
    ) AS config
    FROM light_tables
    UNION ALL
    SELECT 'point_spread_function', count(*),
           MAP {{'detector': 'large', 'ACTIVE_rad': '500.0', 'EL_GAP': '10.0', 'signal_type': 'S2',
                'sensor': 'SIPM', 'pitch_z': '1.0', 'sim_version': 'v3_04'}}
    FROM ({point_spread_sql.LARGE_PSF_TABLE}) WHERE COLUMNS(*) IS NOT NULL HAVING count(*) = 500
)
SELECT product, unnest(map_keys(config)) AS parameter, unnest(map_values(config)) AS param_value,
       table_rows
FROM configs
"""

FIRST_RUN_SETTINGS = """
WITH first_runs AS (
    SELECT * FROM run_files SEMI JOIN run_config USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY production ORDER BY file_path, file_id) = 1
)
SELECT production, file_id, file_path, param_key, param_value
FROM first_runs JOIN run_config USING (file_id)
"""

_COARSE_S1 = samples("large_s1", "large", labels((-500, 80, 13), (0, 100, 12)))


def _coarse_values(member: str, statistic: str) -> str:
    return f"""
SELECT '{member}' AS member, * FROM (
    UNPIVOT ({light_tables_sql.wide_table_sql(_COARSE_S1, "x, y, z", statistic, 36)})
    ON COLUMNS('pmt_.*') INTO NAME column_name VALUE cell_value
)"""


COARSE_VALUES = f"""
{_coarse_values("light", "avg(light)")} UNION ALL {_coarse_values("error", SPREAD)}
UNION ALL (
    WITH {point_spread_sql.psf_ctes("large", 10, 500)},
    coarse AS (
        SELECT floor(dist_xy / 5) * 5 AS x, 'z_m' || ((slice_no + 1) // 2 * 2) AS column_name,
               sum(charge) / sum(entries) / (SELECT n FROM common) AS cell_value
        FROM sums GROUP BY 1, 2
    )
    SELECT 'psf', x, 0, 0, column_name, cell_value FROM coarse
    WHERE (SELECT count(cell_value) FROM coarse) = 500
)
"""
