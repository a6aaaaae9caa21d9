"""DuckDB reference query for charge prediction, using a cross join of deposits and sensors."""

from lumigrid.plans.shared_sql import DISTANCE, centre


def _positive_or_zero(column: str) -> str:
    return f"CASE WHEN isfinite({column}) AND {column} > 0 THEN {column} ELSE 0 END"


EXPECTED_CHARGES = f"""
WITH deposits AS (
    SELECT file_id, event_id, CAST(x AS DOUBLE) AS initial_x, CAST(y AS DOUBLE) AS initial_y,
           50000000 * CAST(energy AS DOUBLE) AS photons
    FROM hits JOIN run_files USING (file_id)
    WHERE detector = 'large' AND isfinite(x) AND isfinite(y) AND isfinite(energy) AND energy > 0
),
cells AS (
    SELECT x, y, unnest(range(36)) AS sensor_id,
           unnest([{", ".join(_positive_or_zero(f"pmt_{i}") for i in range(36))}]) AS light
    FROM old_light_table
),
rings AS (
    SELECT dist_xy, ({" + ".join(_positive_or_zero(f"z_m{k}") for k in range(1, 11))}) / 10 AS light
    FROM old_psf
),
pairs AS (SELECT * FROM deposits, sensors WHERE detector = 'large'),
lit AS (
    SELECT file_id, event_id, pairs.sensor_id, kind, photons * light AS charge
    FROM pairs JOIN cells ON cells.sensor_id = pairs.sensor_id
         AND x = {centre("initial_x", -500, 20, 50)} AND y = {centre("initial_y", -500, 20, 50)}
    WHERE kind = 'PMT'
    UNION ALL
    SELECT file_id, event_id, sensor_id, kind, photons * light
    FROM pairs JOIN rings ON dist_xy = greatest(ceil({DISTANCE}) - 1, 0) WHERE kind = 'SIPM'
)
SELECT file_id, event_id, sensor_id, kind, sum(charge) AS expected_charge
FROM lit GROUP BY ALL HAVING expected_charge >= 0.01
"""
