"""DuckDB reference query for the spread breakdown, comparing each sample to its run and cell means."""

from lumigrid.plans.shared_sql import LARGE_S2


def _spread(deviation: str) -> str:
    percent = f"100 * sqrt(avg(({deviation}) ** 2)) / nullif(any_value(cell_mean), 0)"
    return f"CASE WHEN abs({percent}) < 1e-9 THEN 0 ELSE {percent} END"


SPREAD_WITHIN_AND_BETWEEN_RUNS = f"""
WITH {LARGE_S2},
centred AS (
    SELECT *, avg(charge) OVER (PARTITION BY sensor_id, x, y, file_id) / nphotons AS run_mean,
           avg(light) OVER (PARTITION BY sensor_id, x, y) AS cell_mean
    FROM samples
)
SELECT sensor_id, x, y, count(*) AS n, count(DISTINCT file_id) AS run_count,
       any_value(cell_mean) AS mean_light, {_spread("light - run_mean")} AS within_spread,
       {_spread("run_mean - cell_mean")} AS between_spread,
       {_spread("light - cell_mean")} AS total_spread
FROM centred GROUP BY 1, 2, 3
"""
