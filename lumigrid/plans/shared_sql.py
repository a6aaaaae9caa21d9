"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

Each query is a simple single-node implementation of a job and shares no code or settings with it,
so the tests can compare the two. The queries check for NaN with ``isfinite`` because DuckDB may
evaluate a comparison from Parquet statistics, which exclude NaN.
"""

PARAM_AS_BIGINT = (
    "CASE WHEN regexp_full_match(trim(param_value, ' '), '[0-9]{1,18}') "
    "THEN CAST(trim(param_value, ' ') AS BIGINT) END"
)

PHOTONS = f"""photons AS (
    SELECT file_id, max({PARAM_AS_BIGINT}) AS nphotons FROM run_config
    WHERE param_key = '/Generator/ScintGenerator/nphotons' GROUP BY file_id HAVING nphotons > 0
)"""

CURRENT_BATCHES = """current_batches AS (
    SELECT * FROM moment_batches
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY written_at DESC, batch_id DESC) = 1
)"""

SUMMED_MOMENTS = """CAST(sum(n) AS BIGINT) AS n,
    sum(CASE WHEN isfinite(sum_q) THEN sum_q ELSE 0 END) AS sum_q,
    sum(CASE WHEN isfinite(sum_q2) THEN sum_q2 ELSE 0 END) AS sum_q2"""

CHARGE = "CAST(sum(coalesce(charge, 0)) AS BIGINT)"

STD_LIGHT = (
    "CASE WHEN count(*) > 1 THEN "
    "CASE WHEN min(light) = max(light) THEN 0 ELSE stddev_samp(light) END END"
)
SPREAD = f"100 * {STD_LIGHT} / nullif(avg(light), 0)"

FILE_STEM = r"regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.[^.]*$', '')"
NUMBERS_IN_FILE_NAME = (
    rf"CAST(regexp_extract_all({FILE_STEM}, '-?[0-9]+(?:\.[0-9]+)?') AS DOUBLE[])"
)

DISTANCE = """sqrt((sensor_x - initial_x) * (sensor_x - initial_x)
    + (sensor_y - initial_y) * (sensor_y - initial_y))"""


def utc_date(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def centre(value: str, low: float, width: float, bins: int) -> str:
    """Return a SQL expression for the centre of a value's right-closed bin, or null if out of range."""
    high = round(low + width * bins, 6)
    return (
        f"CASE WHEN isfinite({value}) AND {value} BETWEEN {low} AND {high} THEN "
        f"round({low} + (greatest(ceil(({value} - ({low})) / {width}), 1) - 0.5) * {width}, 2) END"
    )


def labels(
    xy_axis: tuple[float, float, int], z_axis: tuple[float, float, int] | None = None
) -> str:
    """Return the select list for a point's x, y and z bin centres; z is 0 if there is no z axis."""
    x = centre("initial_x", *xy_axis)
    y = centre("initial_y", *xy_axis)
    return f"{x} AS x, {y} AS y, {centre('initial_z', *z_axis) if z_axis else 0} AS z"


LARGE_S1_CELL = labels((-522.665, 65.33, 17), (-5, 20, 60))
LARGE_S2_CELL = labels((-500, 20, 50))
SMALL_S1_CELL = labels((-210, 20, 21), (0, 25, 21))
SMALL_S2_CELL = labels((-210, 5, 84), (-10, 10, 1))


def production(name: str, detector: str) -> str:
    """Return the grid-independent CTEs for a production."""
    return f"""{PHOTONS},
listed AS (SELECT * FROM run_files WHERE production = '{name}'),
runs AS (SELECT file_id, file_path, arrived_at, nphotons FROM listed JOIN photons USING (file_id)),
pmts AS (SELECT * FROM sensors WHERE detector = '{detector}' AND kind = 'PMT'),
sipms AS (SELECT * FROM sensors WHERE detector = '{detector}' AND kind = 'SIPM'),
points AS (SELECT * FROM particles JOIN runs USING (file_id)),
lone_points AS (SELECT * FROM points QUALIFY count(*) OVER (PARTITION BY file_id, event_id) = 1),
charges AS (
    SELECT file_id, event_id, sensor_id, {CHARGE} AS charge
    FROM sns_response SEMI JOIN listed USING (file_id) GROUP BY 1, 2, 3
),
pmt_charges AS (SELECT * FROM charges SEMI JOIN pmts USING (sensor_id)),
event_charges AS (SELECT file_id, event_id, {CHARGE} AS charge FROM pmt_charges GROUP BY 1, 2)"""


def samples(name: str, detector: str, cell_columns: str) -> str:
    """Return a production's CTEs, plus ``placed`` (points binned into cells) and ``samples``."""
    return f"""{production(name, detector)},
placed AS (SELECT * FROM (SELECT *, {cell_columns} FROM points) WHERE x + y + z IS NOT NULL),
samples AS (
    SELECT *, charge / nphotons AS light FROM placed JOIN pmt_charges USING (file_id, event_id)
)"""


LARGE_S1 = samples("large_s1", "large", LARGE_S1_CELL)
LARGE_S2 = samples("large_s2", "large", LARGE_S2_CELL)
SMALL_S1 = samples("small_s1", "small", SMALL_S1_CELL)
SMALL_S2 = samples("small_s2", "small", SMALL_S2_CELL)


def pmt_columns(value: str, pmt_count: int, default: str = "NULL") -> str:
    """Return aggregate expressions that pivot ``value`` into one column per PMT."""
    return ", ".join(
        f"coalesce(max({value}) FILTER (sensor_id = {i}), {default}) AS pmt_{i}"
        for i in range(pmt_count)
    )
