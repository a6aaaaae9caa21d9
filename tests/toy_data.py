"""Builders for small test input tables, populated row by row. All values are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lumigrid.sources.schemas import RUN_TABLES, SCHEMAS

NAN, INF = math.nan, math.inf
PHOTONS_KEY = "/Generator/ScintGenerator/nphotons"
MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(
    path: Path, table: str, rows: Iterable[tuple], without: Iterable[str] = ()
) -> None:
    """Write rows to one Parquet file using the table's schema, dropping columns in ``without``."""
    fields = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema).drop_columns(without), path)


class ToyData:
    """Test data builder that stores each input table as a list of rows."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {table: [] for table in SCHEMAS}

    def add(self, table: str, *rows: tuple) -> None:
        self.rows[table].extend(rows)

    def sensor(
        self, sensor_id, sensor_type="PMT", at=(0.0, 0.0), detector="large"
    ) -> None:
        self.add("sensors", (sensor_id, detector, sensor_type, *at, None, None, None))

    def run(
        self,
        file_id,
        production,
        nphotons=100,
        path=None,
        arrived=MONDAY,
        finished=None,
    ):
        path = path or f"store/{production}_7_{file_id}.h5"
        detector = production.split("_")[0]
        self.add("run_files", (file_id, path, detector, production, finished, arrived))
        if nphotons is not None:
            self.add("run_config", (file_id, PHOTONS_KEY, str(nphotons)))

    def event(self, file_id, event_id, point, readings=()) -> None:
        """Add (sensor_id, charge) readings and, unless ``point`` is None, a particle there."""
        if point is not None:
            self.add("particles", (file_id, event_id, 1, "photon", *point))
        for time_bin, (sensor_id, charge) in enumerate(readings):
            self.add("sns_response", (file_id, event_id, sensor_id, time_bin, charge))

    def write(self, folder: Path) -> str:
        for table, rows in self.rows.items():
            write_rows(folder / f"{table}.parquet", table, rows)
        return str(folder)


def write_run(
    data: ToyData, file_id: int, path_template: str, tables=RUN_TABLES
) -> None:
    """Write one run's tables without ``file_id``, replacing ``{}`` in the path with each name."""
    for table in tables:
        run_rows = [row for row in data.rows[table] if row[0] == file_id]
        write_rows(
            Path(path_template.replace("{}", table)),
            table,
            run_rows,
            without=["file_id"],
        )


def make_odd_data(seed: int = 1) -> ToyData:
    """Generate tables covering the edge cases that their declared schemas allow."""
    rng, data = random.Random(seed), ToyData()
    _add_odd_sensors(data)
    productions = [
        f"{size}_{kind}" for size in ("large", "small") for kind in ("s1", "s2", "psf")
    ]
    for file_id, production in enumerate([*productions, "small_point"] * 9, start=-5):
        _add_odd_run(data, rng, file_id, production)
    data.run(2**62, "other_kind", path="", nphotons=None)
    _add_odd_batches(data, rng)
    _add_odd_releases(data, rng)
    for name in (
        "run_config",
        "particles",
        "sns_response",
        "sns_positions",
        "hits",
        "moment_rows",
    ):
        data.add(name, *rng.sample(data.rows[name], len(data.rows[name]) // 15))
        rng.shuffle(data.rows[name])
    return data


def make_skewed_data() -> ToyData:
    """Generate edge-case data with most events in one cell and hundreds of points in one event."""
    rng, data = random.Random(9), make_odd_data()
    data.run(100, "large_s2", nphotons=1000)
    data.run(101, "large_s2", nphotons=1000, arrived=MONDAY.replace(day=20))
    for index in range(18_000):
        charge = int(rng.lognormvariate(8, 0.5))
        data.event(100 + index % 2, index // 3, (101.0, 101.0, -0.5), [(0, charge)])
    for _ in range(300):
        data.event(100, 0, (101.0, 101.0, -0.5))
    return data


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.15):
    return rng.choice(edge_cases) if rng.random() < share else default


def _add_odd_sensors(data: ToyData) -> None:
    for sensor_id in (0, 1, 2, 4, 35, 40):
        data.sensor(sensor_id, at=(10.0 * sensor_id, -25.5))
    for sensor_id in (0, 3, 11, 12):
        data.sensor(sensor_id, at=(5.0, 7.0 * sensor_id), detector="small")
    for index in range(25):
        position = (11.5 + 15.5 * (index % 5 - 2), 14.25 + 15.5 * (index // 5 - 2))
        data.sensor(1000 + index, "SIPM", position)
        data.sensor(1005 + index, "SIPM", (position[1], -position[0]), "small")
    data.sensor(1030, "SIPM", (511.5, 14.25))
    data.sensor(1031, "SIPM", (11.5, 14.25))
    data.sensor(4, "SIPM", (0.0, 0.0), "small")


def _make_odd_point(rng: random.Random, production: str) -> tuple:
    if production.endswith("psf"):
        x, y = (
            _maybe_edge_case(
                rng, rng.uniform(0, 25), 11.5, 14.25, 3.7, 19.25, share=0.4
            )
            for _ in "xy"
        )
    else:
        edge_cases = (
            -500.0,
            500.0,
            0.0,
            -0.0,
            20.0,
            -210.0,
            210.0,
            500.5,
            -522.665,
            1e300,
        )
        stddev = rng.choice((2, 25, 25))
        x, y = (_maybe_edge_case(rng, rng.gauss(28, stddev), *edge_cases) for _ in "xy")
    z = rng.uniform(140, 190) if production.endswith("s1") else rng.uniform(-11, 0.5)
    z = _maybe_edge_case(rng, z, 0.0, -10.0, -6.0, -5.0, 175.0, 525.0, 1195.0)
    return tuple(
        _maybe_edge_case(rng, value, None, NAN, INF, -INF, share=0.04)
        for value in (x, y, z)
    )


def _add_odd_run(
    data: ToyData, rng: random.Random, file_id: int, production: str
) -> None:
    job_id = rng.randrange(14)
    if production == "small_point":
        edge_case_names = (
            "p_x1_y2.h5",
            "p_1.5.2_-3_4_5.sim.h5",
            "p_٣_1_2.h5",
            "1--2-3",
            "a_1_2_3.h5\n",
        )
        filename = _maybe_edge_case(
            rng, f"point_x-{job_id}_y42.5_z170.h5", *edge_case_names, share=0.5
        )
    else:
        edge_case_names = (
            f"r_{job_id}.H5",
            f"r_{job_id}.h5\n",
            f"r_{'9' * 19}.h5",
            f"é _00{job_id}.h5",
            "_",
            ".h5",
        )
        filename = _maybe_edge_case(
            rng,
            f"{production}_41_{job_id}.h5",
            f"r_{'9' * 18}.h5",
            *edge_case_names,
            share=0.3,
        )
    arrived_at = MONDAY + timedelta(
        days=rng.choice((0, 6, 7, 20)), minutes=rng.choice((0, -1))
    )
    delay = timedelta(hours=1, microseconds=rng.choice((-1, 0, 1, 10**11)))
    if rng.random() < 0.93:
        path = f"{rng.choice(('a', 'B', 'ｚ', '😀'))}.d/jobid_{file_id}/{filename}"
        data.run(
            file_id,
            production,
            None,
            path,
            arrived_at,
            _maybe_edge_case(rng, arrived_at - delay, None),
        )

    photon_counts = ("1000",) if production.endswith("psf") else ("1000", "500", "3000")
    invalid_values = (
        None,
        "",
        "0",
        "1e+06",
        "-5",
        "+7",
        "1000\n",
        "\t1000",
        "١٠",
        "9" * 19,
    )
    settings = [
        (
            PHOTONS_KEY,
            _maybe_edge_case(
                rng, rng.choice(photon_counts), " 01000 ", *invalid_values
            ),
        ),
        (
            _maybe_edge_case(rng, PHOTONS_KEY.lower(), PHOTONS_KEY, share=0.4),
            rng.choice(("0", "1000", None)),
        ),
        (
            "num_events",
            _maybe_edge_case(rng, str(rng.randrange(8, 14)), *invalid_values),
        ),
        ("random_seed", _maybe_edge_case(rng, str(rng.randrange(4)), *invalid_values)),
        ("sim_version", rng.choice(("v3", " v3", "V3", None, ""))),
        (
            rng.choice(("/Geometry/gap", "/geometry/gap", "/Physics/")),
            rng.choice(("ｚ", "😀")),
        ),
        ("comment", 'two\nlines, "quoted"'),
    ]
    data.add("run_config", *((file_id, *setting) for setting in settings))

    first_event_id = rng.choice((-20, 0, 10, 60, 2**40))
    sensor_ids = [0, 1, 2, 3, 4, 11, 12, 35, 40, 999, *range(1008, 1018), 1030, 1031]
    for event_id in rng.sample(
        range(first_event_id, first_event_id + 25), rng.choice((0, 12, 12, 20))
    ):
        data.event(
            file_id,
            event_id,
            _maybe_edge_case(rng, _make_odd_point(rng, production), None, share=0.05),
        )
        if rng.random() < 0.05:
            data.event(file_id, event_id, _make_odd_point(rng, production))
        for sensor_id in rng.choices(sensor_ids, k=rng.choice((0, 2, 25, 25, 25))):
            time_bin = _maybe_edge_case(rng, rng.randrange(6), None, -3, 10**17)
            charge = _maybe_edge_case(rng, rng.randrange(20, 90), None, 0, -3, 4000)
            data.add("sns_response", (file_id, event_id, sensor_id, time_bin, charge))
        data.add(
            "hits",
            (file_id, event_id, 1, 0.5, -0.0, NAN, 1.0, None, rng.choice(("", None))),
        )
    for sensor_id in rng.sample(sensor_ids, 6):
        x = _maybe_edge_case(
            rng, 10.0 * sensor_id, None, NAN, INF, 10.0 * sensor_id + 0.005, share=0.4
        )
        data.add("sns_positions", (file_id, sensor_id, " Pmt", x, -25.5, None))


def _add_odd_batches(data: ToyData, rng: random.Random) -> None:
    for batch_id in range(30):
        signal = rng.choice(("S1", "S2", "S2", "s2"))
        written_at = MONDAY + timedelta(days=rng.randrange(3))
        if batch_id % 10:
            data.add(
                "moment_batches",
                (batch_id, signal, rng.randrange(16), None, written_at),
            )
        for _ in range(rng.choice((0, 30, 30, 30))):
            x, y = (
                _maybe_edge_case(
                    rng, rng.choice((10.0, 30.0)), -490.0, 12.5, -0.0, 510.0
                )
                for _ in "xy"
            )
            z = _maybe_edge_case(rng, rng.choice((10.0, -0.5)), 0.0, NAN, INF)
            n = _maybe_edge_case(rng, rng.randrange(1, 9), 0, -2)
            mean = rng.uniform(0.1, 0.2)
            sums = (n * mean, n * mean * mean * rng.choice((1, 1.1, 1.2, 0.5)))
            sums = [
                _maybe_edge_case(rng, value, None, NAN, INF, -value, share=0.1)
                for value in sums
            ]
            data.add(
                "moment_rows",
                (batch_id, rng.choice((0, 1, 3, 35, 40)), x, y, z, n, *sums),
            )


def _add_odd_releases(data: ToyData, rng: random.Random) -> None:
    centres = (-30.0, -10.0, 10.0, 30.0, 50.0, 55.5)
    for x, y in rng.sample([(x, y) for x in centres for y in centres], 33):
        edge_cases = (None, NAN, INF, 0.0, -0.1)
        pmt_values = [
            _maybe_edge_case(rng, rng.uniform(0.02, 0.2), *edge_cases, share=0.02)
            for _ in range(36)
        ]
        total = _maybe_edge_case(rng, rng.uniform(1, 2), NAN, 0.0, share=0.1)
        data.add("old_light_table", (x, y, *pmt_values, total))
    for distance in (*range(20), 20.5, *range(22, 60)):
        psf_value = 1 / (1 + (distance / 8) ** 2) ** 1.5
        psf_values = [
            _maybe_edge_case(rng, psf_value, None, NAN, INF, 0.0, -1.0, share=0.1)
            for _ in range(10)
        ]
        data.add("old_psf", (float(distance), *psf_values))
