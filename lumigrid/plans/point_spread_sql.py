"""DuckDB reference queries for the point-spread jobs, using a cross join of events and SiPMs."""

from lumigrid.plans.shared_sql import CHARGE, DISTANCE, production


def psf_ctes(
    detector: str, slice_count: int, max_distance: int, event_filter: str = "TRUE"
) -> str:
    """Build CTEs for the accepted events (``sliced``), their sensor ``pairs`` and PSF ``cells``."""
    return f"""{production(f"{detector}_psf", detector)},
common AS (SELECT CASE WHEN min(nphotons) = max(nphotons) THEN min(nphotons) END AS n FROM runs),
sliced AS (
    SELECT *, CAST(ceil(-initial_z) AS INT) AS slice_no FROM lone_points
    WHERE initial_z < 0 AND initial_z >= -{slice_count} AND {event_filter}
),
distances AS (
    SELECT file_id, event_id, sensor_id, slice_no, nphotons, {DISTANCE} AS distance
    FROM sliced, sipms
),
pairs AS (
    SELECT *, greatest(ceil(distance) - 1, 0) AS dist_xy
    FROM distances LEFT JOIN charges USING (file_id, event_id, sensor_id) WHERE distance <= {max_distance}
),
sums AS (
    SELECT slice_no, dist_xy, {CHARGE} AS charge,
           count(DISTINCT (file_id, event_id, distance)) AS entries, count(*) AS pair_count,
           count(*) - count(charge) AS silent_pairs,
           count(DISTINCT (file_id, event_id)) AS event_count
    FROM pairs GROUP BY 1, 2
),
cells AS (SELECT *, charge / entries / (SELECT n FROM common) AS psf FROM sums)"""


def _psf_table_sql(detector: str, slice_count: int, max_distance: int) -> str:
    columns = ", ".join(
        f"max(psf) FILTER (slice_no = {k}) AS z_m{k}" for k in range(1, slice_count + 1)
    )
    return f"""
WITH {psf_ctes(detector, slice_count, max_distance)}
SELECT dist_xy, {columns}
FROM (SELECT CAST(range AS DOUBLE) AS dist_xy FROM range({max_distance})) LEFT JOIN cells USING (dist_xy)
GROUP BY dist_xy
"""


LARGE_PSF_TABLE = _psf_table_sql("large", 10, 500)
SMALL_PSF_TABLE = _psf_table_sql("small", 6, 200)
