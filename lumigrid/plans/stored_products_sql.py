"""DuckDB reference queries for the jobs that read published products."""

from lumigrid.plans.light_tables_sql import LARGE_S2_MEANS
from lumigrid.plans.point_spread_sql import LARGE_PSF_TABLE
from lumigrid.plans.shared_sql import LARGE_S1, SPREAD


def _column_diff_query(
    product: str, old_table: str, new_query: str, keys: str, columns: list[str]
) -> str:
    unpivot_select = (
        f"{keys}, unnest({columns}) AS column_name, unnest([{', '.join(columns)}]) AS v"
    )
    finite_select = "*, TRUE AS has_row, CASE WHEN isfinite(v) THEN v END AS known"
    return f"""
SELECT '{product}' AS product, column_name,
       count(*) FILTER (in_old AND was IS NULL) AS old_missing,
       count(*) FILTER (in_new AND now IS NULL) AS new_missing,
       count(now - was) AS shared, count(was) - count(now - was) AS old_only,
       count(now) - count(now - was) AS new_only,
       avg(was + 0 * now) AS old_mean, avg(now + 0 * was) AS new_mean,
       sqrt(avg((now - was) * (now - was))) AS rms_change, max(abs(now - was)) AS max_change
FROM (SELECT unnest({columns}) AS column_name)
LEFT JOIN (
    SELECT column_name, o.has_row AS in_old, n.has_row AS in_new, o.known AS was, n.known AS now
    FROM (SELECT {finite_select} FROM (SELECT {unpivot_select} FROM {old_table})) o
    FULL JOIN (SELECT {finite_select} FROM (SELECT {unpivot_select} FROM ({new_query}))) n USING ({keys}, column_name)
) USING (column_name)
GROUP BY column_name"""


_PMT_COLUMNS = [f"pmt_{i}" for i in (*range(36), "total")]
_SLICE_COLUMNS = [f"z_m{k}" for k in range(1, 11)]

CHANGES_PER_COLUMN = f"""
{_column_diff_query("light", "old_light_table", LARGE_S2_MEANS, "x, y", _PMT_COLUMNS)}
UNION ALL {_column_diff_query("psf", "old_psf", LARGE_PSF_TABLE, "dist_xy", _SLICE_COLUMNS)}
"""

LIGHT_AND_SPREAD_PER_SENSOR = f"""
WITH {LARGE_S1}
SELECT sensor_id, x, y, z, avg(light) AS mean_light, {SPREAD} AS spread, sensor_x, sensor_y
FROM samples JOIN pmts USING (sensor_id) WHERE sensor_id BETWEEN 0 AND 35
GROUP BY sensor_id, x, y, z, sensor_x, sensor_y
"""
