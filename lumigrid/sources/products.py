"""Publish and read products: a table, its config and related members, replaced atomically."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.binning import Axis
from lumigrid.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# Tables with up to this many grid cells are sorted in one task, avoiding range-partition sampling.
MAX_CELLS_IN_ONE_FILE = 100_000


@dataclass(frozen=True)
class Product:
    """The tables and metadata published together in one directory.

    ``tables`` holds the member ``table`` and optionally ``error``, both published in ascending
    order of the ``order`` columns. ``reports`` describes the excluded data. ``origin`` identifies
    the input runs and settings, and ``axes`` defines the binning of each coordinate.
    """

    tables: Mapping[str, DataFrame]
    order: Sequence[str]
    config: Mapping[str, str]
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    origin: str | None = None
    axes: Mapping[str, Axis] = field(default_factory=dict)

    def in_order(self, member: str) -> DataFrame:
        """Return a member of ``tables``, sorted by the ``order`` columns."""
        df = self.tables[member]
        num_cells = math.prod(axis.bins for axis in self.axes.values())
        if self.axes and num_cells <= MAX_CELLS_IN_ONE_FILE:
            return df.coalesce(1).sortWithinPartitions(*self.order)
        return df.orderBy(*self.order)


def product_config(spark: SparkSession, config: Mapping[str, str]) -> DataFrame:
    """Convert a config mapping to a DataFrame with ``parameter`` and ``value`` columns."""
    config_map = F.create_map(
        *(F.lit(text) for entry in config.items() for text in entry)
    )
    return spark.range(0, 1, 1, 1).select(
        F.explode(config_map).alias("parameter", "value")
    )


def publish_product(folder: VersionedFolder, product: Product, **metadata: Any) -> None:
    """Commit a new version. It replaces the previous one only after all members are written."""
    tables = {member: product.in_order(member) for member in product.tables}
    members = {
        **tables,
        **product.reports,
        "config": product_config(folder.spark, product.config),
    }
    sort_orders = dict.fromkeys(tables, list(product.order))
    axes = {name: asdict(axis) for name, axis in product.axes.items()}
    folder.commit(
        members, order=sort_orders, origin=product.origin, axes=axes, **metadata
    )
    if log.isEnabledFor(logging.INFO):
        row_counts = {member: folder.read(member).count() for member in members}
        log.info("published %s with rows %s", folder.path, row_counts)


def write_product(spark: SparkSession, path: str, product: Product) -> None:
    """Publish a product to the versioned directory at ``path``."""
    publish_product(VersionedFolder(spark, path), product)


def read_product(
    spark: SparkSession, path: str, member: str = "table", version: int | None = None
) -> DataFrame:
    """Read a member of the current or specified product version, in its published sort order."""
    folder = VersionedFolder(spark, path)
    df = folder.read(member, version)
    sort_cols = folder.notes(version)["order"].get(member)
    # A single file keeps its row order, but Spark reads multiple files by size, so re-sort those.
    return df.orderBy(*sort_cols) if sort_cols and len(df.inputFiles()) > 1 else df


def product_coordinates(
    spark: SparkSession, path: str, member: str = "table"
) -> list[str]:
    """Return the key columns of a published table."""
    sort_orders = VersionedFolder(spark, path).notes().get("order", {})
    if member not in sort_orders:
        raise FileNotFoundError(f"{path} has no published table {member!r}")
    return sort_orders[member]


def product_origin(spark: SparkSession, path: str) -> str | None:
    """Return the published product's ``origin``, or None if nothing is published."""
    return VersionedFolder(spark, path).notes().get("origin")
