"""Detector definitions and product settings. Lengths are in mm."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from lumigrid.functions.binning import Axis, Grid


@dataclass(frozen=True)
class Detector:
    """A detector definition, including its catalogue name and the PMTs that become table columns.

    ``table_config`` is metadata published with every light table. It does not affect any grid.
    """

    name: str
    pmt_ids: tuple[int, ...]
    active_radius: float
    table_config: Mapping[str, str]
    sensor_prefix: str = "pmt"

    def config(self, signal: str) -> dict[str, str]:
        """Return the parameters published with a light table of this signal type."""
        return {
            "detector": self.name,
            "table_type": "energy",
            "signal_type": signal,
            "sensor": self.sensor_prefix,
            **self.table_config,
        }


@dataclass(frozen=True)
class LightTableSettings:
    """Settings for building a light table. Emission points outside ``grid`` are excluded."""

    product: str
    production: str
    detector: Detector
    signal: str
    grid: Grid
    with_errors: bool = True

    def __post_init__(self) -> None:
        if self.signal not in ("S1", "S2"):
            raise ValueError(
                f"the signal of a light table is S1 or S2, not {self.signal!r}"
            )

    @property
    def table_grid(self) -> Grid:
        """The output grid. S2 light comes from a thin gap, so it is aggregated over z."""
        return self.grid.plane if self.signal == "S2" else self.grid

    @property
    def config(self) -> dict[str, str]:
        """The parameters published with the table."""
        return self.detector.config(self.signal)

    def with_config(self, /, **overrides: str) -> LightTableSettings:
        """Return a copy with the given published parameters added or overridden."""
        config = {**self.detector.table_config, **overrides}
        return replace(self, detector=replace(self.detector, table_config=config))


@dataclass(frozen=True)
class PsfSettings:
    """Settings for building a point-spread function. ``depth`` bins -z, the depth into the gap."""

    product: str
    production: str
    detector: Detector
    distance: Axis
    depth: Axis
    config: Mapping[str, str]


@dataclass(frozen=True)
class BoundingBox:
    """A rectangle in x and y with inclusive bounds."""

    x_range: tuple[float, float]
    y_range: tuple[float, float]


LARGE = Detector(
    name="large",
    pmt_ids=tuple(range(36)),
    active_radius=500.0,
    # Downstream consumers of the published tables expect these parameter names and values.
    table_config={
        "ACTIVE_rad": "1000",
        "EL_GAP": "10.0",
        "pitch_x": "15",
        "pitch_y": "15",
        "sim_version": "v3_04",
    },
)
SMALL = Detector(
    name="small",
    pmt_ids=tuple(range(12)),
    active_radius=208.0,
    table_config={
        "ACTIVE_rad": "208.0",
        "EL_GAP": "6.0",
        "pitch_x": "10",
        "pitch_y": "10",
    },
)

# Grids of the released tables. Each axis is given as lower bound, upper bound and bin width.
LARGE_S1_GRID = Grid.square(
    Axis.covering(-522.665, 522.665, 65.33), Axis.covering(-5, 1190, 20)
)
LARGE_S2_GRID = Grid.square(Axis.covering(-500, 500, 20))
SMALL_S1_GRID = Grid.square(Axis.covering(-210, 210, 20), Axis.covering(0, 510, 25))
SMALL_S2_GRID = Grid.square(Axis.covering(-210, 210, 5), Axis.covering(-10, 0, 10))
TWO_STEP_S1_GRID = Grid.square(Axis.covering(-500, 500, 20), Axis.covering(0, 510, 20))
TWO_STEP_S2_GRID = Grid.square(Axis.covering(-500, 500, 20), Axis.covering(-12, 2, 1))

LARGE_S1 = LightTableSettings("light_table_s1", "large_s1", LARGE, "S1", LARGE_S1_GRID)
LARGE_S2 = LightTableSettings("light_table_s2", "large_s2", LARGE, "S2", LARGE_S2_GRID)
SMALL_S1 = LightTableSettings(
    "small_light_table_s1", "small_s1", SMALL, "S1", SMALL_S1_GRID, with_errors=False
)
SMALL_S2 = LightTableSettings(
    "small_light_table_s2", "small_s2", SMALL, "S2", SMALL_S2_GRID, with_errors=False
)
TWO_STEP_S1 = replace(
    LARGE_S1, product="two_step_light_table_s1", grid=TWO_STEP_S1_GRID
)
TWO_STEP_S2 = replace(
    LARGE_S2, product="two_step_light_table_s2", grid=TWO_STEP_S2_GRID
)

LARGE_PSF = PsfSettings(
    product="point_spread_function",
    production="large_psf",
    detector=LARGE,
    distance=Axis.covering(0, 500, 1),
    depth=Axis.covering(0, 10, 1, include_low=False),
    config={
        "detector": "large",
        "ACTIVE_rad": "500.0",
        "EL_GAP": "10.0",
        "signal_type": "S2",
        "sensor": "SIPM",
        "pitch_z": "1.0",
        "sim_version": "v3_04",
    },
)
SMALL_PSF = PsfSettings(
    product="small_point_spread_function",
    production="small_psf",
    detector=SMALL,
    distance=Axis.covering(0, 200, 1),
    depth=Axis.covering(0, 6, 1, include_low=False),
    config={
        "detector": "small",
        "ACTIVE_rad": "208.0",
        "EL_GAP": "6.0",
        "signal_type": "S2",
        "sensor": "SIPM",
        "pitch_z": "1.0",
    },
)

# A square one sensor pitch wide around the SiPM targeted by the large PSF runs.
PSF_UNIT_CELL = BoundingBox(x_range=(3.7, 19.25), y_range=(6.4, 21.95))

# Width of one time bin in the sensor readings.
TIME_BIN_NS = 25.0

# The production in which each run emits from a single point, encoded in its file name.
POINT_SOURCE_PRODUCTION = "small_point"

# All publishable products, keyed by detector and signal.
PRODUCTS: Mapping[tuple[str, str], LightTableSettings | PsfSettings] = {
    ("large", "S1"): LARGE_S1,
    ("large", "S2"): LARGE_S2,
    ("large", "PSF"): LARGE_PSF,
    ("small", "S1"): SMALL_S1,
    ("small", "S2"): SMALL_S2,
    ("small", "PSF"): SMALL_PSF,
}
