"""DuckDB reference SQL for the SiPM efficiency check, using a cross join of events and sensors."""

from lumigrid.plans.shared_sql import CHARGE, DISTANCE, production

EFFICIENCY_PER_SIPM = f"""
WITH {production("large_s2", "large")},
sipm_charges AS (SELECT * FROM charges SEMI JOIN sipms USING (sensor_id)),
bursts AS (
    SELECT *, ceil(-initial_z) AS slice_no
    FROM lone_points SEMI JOIN sipm_charges USING (file_id, event_id)
    WHERE isfinite(initial_x) AND isfinite(initial_y) AND isfinite(initial_z)
),
yields AS (
    SELECT dist_xy, unnest(range(1, 11)) AS slice_no,
           unnest([{", ".join(f"z_m{k}" for k in range(1, 11))}]) AS light
    FROM old_psf WHERE isfinite(dist_xy)
),
pairs AS (SELECT *, greatest(ceil({DISTANCE}) - 1, 0) AS dist_xy FROM bursts, sipms),
lit AS (
    SELECT sensor_id, nphotons * light AS expected, coalesce(charge, 0) AS charge
    FROM pairs JOIN yields USING (slice_no, dist_xy)
    LEFT JOIN sipm_charges USING (file_id, event_id, sensor_id)
    WHERE isfinite(light) AND nphotons * light >= 5
),
seen AS (
    SELECT sensor_id, sensor_x, sensor_y, count(expected) AS lit_events,
           count(*) FILTER (charge <= 0) AS silent_events, {CHARGE} AS charge,
           coalesce(sum(expected), 0) AS expected_charge
    FROM sipms LEFT JOIN lit USING (sensor_id) GROUP BY ALL
)
SELECT *, charge / nullif(expected_charge, 0) AS efficiency,
       CASE WHEN lit_events < 3 THEN 'unlit' WHEN silent_events = lit_events THEN 'dead'
            WHEN efficiency < 0.5 THEN 'dim' ELSE 'ok' END AS status
FROM seen
"""
