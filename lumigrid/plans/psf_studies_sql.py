"""DuckDB reference queries for the point-spread function analyses."""

from lumigrid.plans.point_spread_sql import psf_ctes
from lumigrid.plans.shared_sql import DISTANCE

_PSF_CTES = psf_ctes("large", 10, 500)
_IN_BOX_PREDICATE = (
    "initial_x BETWEEN 3.7 AND 19.25 AND initial_y BETWEEN 6.4 AND 21.95"
)
_OLD_SLICE_COLUMNS = ", ".join(f"z_m{k}" for k in range(1, 11))

POINTS_IN_BOX = f"""
SELECT file_id, event_id, initial_x - 11.475 AS shifted_x, initial_y - 14.175 AS shifted_y,
       initial_z
FROM particles JOIN run_files USING (file_id) WHERE production = 'large_psf' AND {_IN_BOX_PREDICATE}
"""

POINTS_PER_SQUARE_MM = """
SELECT floor(initial_x) + 0.5 AS x, floor(initial_y) + 0.5 AS y, count(*) AS point_count
FROM particles JOIN run_files USING (file_id)
WHERE production = 'large_psf' AND isfinite(initial_x) AND isfinite(initial_y)
GROUP BY 1, 2
"""

EVENTS_PER_SLICE = f"""
WITH {_PSF_CTES}
SELECT 'z_m' || range AS slice_name, count(slice_no) AS event_count
FROM range(1, 11) LEFT JOIN sliced ON slice_no = range GROUP BY range
UNION ALL SELECT 'total', count(*) FROM sliced
"""

CELL_STATISTICS = f"""
WITH {_PSF_CTES},
every AS (
    SELECT CAST(k AS INT) AS slice_no, CAST(d AS DOUBLE) AS dist_xy
    FROM range(1, 11) a(k), range(500) b(d)
)
SELECT slice_no, dist_xy, coalesce(charge, 0) AS charge, coalesce(entries, 0) AS entries,
       coalesce(pair_count, 0) AS pair_count, coalesce(silent_pairs, 0) AS silent_pairs,
       coalesce(event_count, 0) AS event_count
FROM every LEFT JOIN cells USING (slice_no, dist_xy)
"""

UNIT_CELL_PSF = f"""
WITH {psf_ctes("large", 10, 500, _IN_BOX_PREDICATE)}
SELECT slice_no, dist_xy, charge, entries, psf FROM cells
"""

VERSION_RATIO = f"""
WITH {_PSF_CTES},
compared AS (
    SELECT slice_no, dist_xy, psf, [{_OLD_SLICE_COLUMNS}][slice_no] AS old
    FROM cells LEFT JOIN old_psf USING (dist_xy)
)
SELECT slice_no, dist_xy, psf AS new_value, CASE WHEN isfinite(old) THEN old END AS old_value,
       psf / nullif(old_value, 0) AS ratio
FROM compared
"""

CONTAINMENT_RADII = f"""
WITH {_PSF_CTES},
readings AS (
    SELECT slice_no, charge, {DISTANCE} AS distance
    FROM sns_response JOIN sliced USING (file_id, event_id) JOIN sipms USING (sensor_id)
    WHERE charge > 0
),
enclosed AS (
    SELECT slice_no, CAST(greatest(ceil(distance), 1) AS INT) AS radius,
           sum(charge) OVER (PARTITION BY slice_no ORDER BY distance) AS inside,
           sum(charge) OVER (PARTITION BY slice_no) AS whole
    FROM readings WHERE distance <= 500
)
SELECT slice_no, CAST(max(whole) AS BIGINT) AS charge,
       min(radius) FILTER (100 * inside >= 50 * whole) AS r50,
       min(radius) FILTER (100 * inside >= 90 * whole) AS r90,
       min(radius) FILTER (100 * inside >= 99 * whole) AS r99
FROM enclosed GROUP BY slice_no
"""

NEAR_SENSOR_VALUES = f"""
WITH {psf_ctes("large", 10, 50)}
SELECT file_id, event_id, sensor_id, slice_no, distance, coalesce(charge, 0) / nphotons AS value
FROM pairs
"""
