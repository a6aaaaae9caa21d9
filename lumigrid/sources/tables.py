"""Access a job's input tables by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.sources.schemas import RUN_TABLES, SCHEMAS


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))


class Tables:
    """The tables in a folder, each a Parquet file or dataset named ``<name>.parquet``.

    ``source`` is either the folder path or another ``Tables``, whose overrides are inherited.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: TableSource,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        has_parent = isinstance(source, Tables)
        self.spark = spark
        self.folder = source.folder if has_parent else source
        self.overrides = {
            **(source.overrides if has_parent else {}),
            **(overrides or {}),
        }

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table's override, or read its current files with the declared schema."""
        if name in self.overrides:
            df = self.overrides[name]
            return df.drop("production") if name in RUN_TABLES else df
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def location(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        unknown = sorted(overrides.keys() - SCHEMAS.keys())
        if unknown:
            raise ValueError(f"unknown tables: {unknown}")
        return Tables(self.spark, self, overrides)

    def of_production(self, name: str) -> Tables:
        """Return a copy in which tables partitioned by production are pruned to the given one."""
        pruned = {
            table: df.filter(df.production == name)
            for table, df in self.overrides.items()
            if table in RUN_TABLES and "production" in df.columns
        }
        return self.replace(**pruned)


# A job's input: a folder path, or tables with overrides from another source, such as a warehouse.
TableSource = str | Tables
