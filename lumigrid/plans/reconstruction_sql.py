"""DuckDB reference query for the maximum-likelihood cell search."""

from lumigrid.plans.comparisons_sql import PMT_LIST
from lumigrid.plans.shared_sql import LARGE_S2

_CHARGE_LIST = ", ".join(
    f"greatest(max(charge) FILTER (sensor_id = {i}), 0)" for i in range(36)
)

MOST_LIKELY_CELLS = f"""
WITH {LARGE_S2},
candidates AS MATERIALIZED (
    SELECT x, y, [ln(p / list_sum(pattern)) FOR p IN pattern] AS log_shares
    FROM (SELECT x, y, {PMT_LIST} AS pattern FROM old_light_table)
    WHERE len([p FOR p IN pattern IF p > 0 AND isfinite(p)]) = 36
),
vectors AS MATERIALIZED (
    SELECT file_id, event_id, CAST([{_CHARGE_LIST}] AS DOUBLE[]) AS q
    FROM pmt_charges GROUP BY 1, 2 HAVING list_max(q) > 0
),
best AS (
    SELECT file_id, event_id,
           min({{'loss': -list_dot_product(q, log_shares), 'x': x, 'y': y}}) AS cell
    FROM vectors, candidates GROUP BY 1, 2
),
truth AS (SELECT * FROM particles QUALIFY count(*) OVER (PARTITION BY file_id, event_id) = 1)
SELECT file_id, event_id, cell.x, cell.y, -cell.loss AS score,
       CASE WHEN isfinite(initial_x) AND isfinite(initial_y)
            THEN sqrt(pow(cell.x - initial_x, 2) + pow(cell.y - initial_y, 2)) END AS miss_distance
FROM best LEFT JOIN truth USING (file_id, event_id)
"""
