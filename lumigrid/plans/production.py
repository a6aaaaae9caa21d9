"""Access to a production's runs and the base DataFrames shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumigrid.functions.binning import Grid
from lumigrid.functions.numeric import charge_per_photon
from lumigrid.operators import events
from lumigrid.operators.runs import FileSet, photon_counts
from lumigrid.operators.sensors import SensorSet, filter_by_sensors, load_sensors
from lumigrid.session import materialize, run_concurrently
from lumigrid.settings import Detector, LightTableSettings, PsfSettings
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import VersionedFolder


class GridMismatchError(ValueError):
    """Stored aggregates belong to a different production or grid and cannot be updated."""


class Production:
    """The listed runs of one production, together with its detector's sensors.

    A run is *usable* if it has a photon count. Views containing emission points or light exclude
    unusable runs, which are reported by ``skipped_files``.
    """

    def __init__(self, tables: Tables, name: str, detector: Detector) -> None:
        self.tables = tables.of_production(name)
        self.detector = detector
        self.listing = FileSet(tables["run_files"].filter(F.col("production") == name))

    @classmethod
    def of(
        cls, tables: Tables, settings: LightTableSettings | PsfSettings
    ) -> Production:
        """Create the production specified by a product's settings."""
        return cls(tables, settings.production, settings.detector)

    @cached_property
    def pmts(self) -> SensorSet:
        """The detector's catalogued PMTs."""
        return load_sensors(self.tables["sensors"], self.detector.name, "PMT")

    @cached_property
    def sipms(self) -> SensorSet:
        """The detector's catalogued SiPMs."""
        return load_sensors(self.tables["sensors"], self.detector.name, "SIPM")

    @cached_property
    def runs(self) -> DataFrame:
        """``file_id`` and ``nphotons`` of the usable runs, materialized once."""
        return materialize(
            self.listing.reduce(self.tables["run_config"], photon_counts)
        )

    @cached_property
    def photon_extremes(self) -> set[int]:
        """The minimum and maximum photon counts; a single value if all runs have the same count."""
        return set(self.runs.agg(F.min("nphotons"), F.max("nphotons")).first()) - {None}

    def prefetch(self, sensors: SensorSet) -> None:
        """Load the photon counts and ``sensors`` concurrently, before steps that need both."""
        run_concurrently(self.tables.spark, lambda: self.runs, lambda: sensors.size)

    def skipped_files(self) -> DataFrame:
        """Return ``file_id``, ``file_path`` and ``reason`` for each unusable run."""
        skipped = self.listing.files.join(self.runs, "file_id", "left_anti")
        return skipped.select(
            "file_id", "file_path", F.lit("no_photons").alias("reason")
        )

    def with_photons(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to usable runs and add each run's ``nphotons``."""
        return self.listing.attach(df, self.runs)

    def points(self) -> DataFrame:
        """Return all emission points of the usable runs, with ``nphotons``."""
        return self.with_photons(events.emission_points(self.tables["particles"]))

    def single_points(self) -> DataFrame:
        """Return ``points`` restricted to events with exactly one emission point."""
        return self.with_photons(events.single_points(self.scan("particles")))

    def charges(self, sensors: SensorSet) -> DataFrame:
        """Return the total ``charge`` per event and responding sensor, across all listed runs."""
        return self._reduced(sensors, events.integrate_charge)

    def vectors(self, sensors: SensorSet, sensor_ids: Sequence[int]) -> DataFrame:
        """Return one ``charges`` array of per-sensor totals per event, in ``sensor_ids`` order."""
        return self._reduced(
            sensors, lambda readings: events.charge_vectors(readings, sensor_ids)
        )

    def pmt_patterns(self, sensor_ids: Sequence[int] | None = None) -> DataFrame:
        """Return PMT ``vectors`` with missing or negative charges replaced by 0.

        ``sensor_ids`` defaults to the PMTs that make up the light table's columns.
        """
        clamped = F.transform("charges", lambda charge: F.greatest(charge, F.lit(0)))
        vectors = self.vectors(
            self.pmts, self.detector.pmt_ids if sensor_ids is None else sensor_ids
        )
        return vectors.withColumn("charges", clamped)

    def event_cells(self, grid: Grid, predicate: Column | None = None) -> DataFrame:
        """Count the points matching ``predicate`` per event and ``cell``, as ``copies``."""
        points = self.points() if predicate is None else self.points().filter(predicate)
        return deduplicate_with_counts(events.assign_grid_cells(points, grid), "cell")

    def pmt_light(
        self,
        points: DataFrame,
        pmts: SensorSet | None = None,
        join: events.EventJoin = events.attach_position,
    ) -> DataFrame:
        """Join points to each PMT that responded in their event and add its ``light``.

        Light is charge per emitted photon. PMTs without readings are omitted, not zero-filled.
        """
        readings = self.scan("sns_response")
        charges = events.join_charges_to_points(
            readings, pmts or self.pmts, points, join
        )
        return charges.withColumn("light", charge_per_photon("charge"))

    def samples(self, grid: Grid, predicate: Column | None = None) -> DataFrame:
        """Return one row per event, responding PMT and ``cell``, with ``light`` and ``copies``.

        Readings and points are both pre-aggregated per event before the join, so neither long
        waveforms nor heavily duplicated particles cause skew.
        """
        self.prefetch(self.pmts)
        return self.pmt_light(self.event_cells(grid, predicate))

    def total_light(self, points: DataFrame) -> DataFrame:
        """Add ``light`` summed over all PMTs to points, dropping events without PMT readings."""
        charges = events.event_charge(
            filter_by_sensors(self.scan("sns_response"), self.pmts)
        )
        return events.attach_position(charges, points).withColumn(
            "light", charge_per_photon("charge")
        )

    def scan(self, table_name: str) -> DataFrame:
        """Read a prefiltered table; a later join with the usable runs must drop any other runs."""
        return self.listing.prefilter(self.tables[table_name])

    def _reduced(
        self, sensors: SensorSet, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        readings = self.tables["sns_response"]
        return self.listing.reduce(
            readings, lambda df: aggregate(filter_by_sensors(df, sensors))
        )


def deduplicate_with_counts(points: DataFrame, *bin_cols: Column | str) -> DataFrame:
    """Deduplicate points by event and ``bin_cols``, recording the row count in ``copies``."""
    return points.groupBy(*EVENT_KEY, "nphotons", *bin_cols).agg(
        F.count("*").alias("copies")
    )


def table_samples(production: Production, settings: LightTableSettings) -> DataFrame:
    """Return a light table's input samples, binned on its ``table_grid``."""
    return production.samples(settings.table_grid, settings.grid.contains("initial_"))


def origin(production: Production, settings: LightTableSettings | PsfSettings) -> str:
    """Return a lineage string identifying a product's input runs and settings."""
    return f"{production.listing.fingerprint} {settings!r}"


def validate_grid_metadata(
    folder: VersionedFolder, settings: LightTableSettings | PsfSettings, **options: Any
) -> dict[str, Any]:
    """Return the production and binning metadata to store with the aggregates.

    Raises ``GridMismatchError`` if ``folder`` already has different metadata.
    """
    settings_dict = asdict(settings)
    metadata = {
        key: settings_dict.get(key)
        for key in ("production", "grid", "distance", "depth")
    }
    metadata |= options
    stored = folder.notes().get("basis", metadata)
    if stored != metadata:
        raise GridMismatchError(
            f"{folder.path} holds sums for {stored}, not for {metadata}"
        )
    return metadata
