"""Readers for the raw landing tables of a GPS trajectory collection.

The landing zone holds one Parquet table per raw input:

* ``user_dirs``        one row per entry of the ``Data/`` folder (a user)
* ``labeled_id_lines`` the lines of ``labeled_ids.txt``
* ``label_lines``      the lines of every ``Data/<user>/labels.txt``
* ``plt_files``        every upload of a ``Data/<user>/Trajectory/*.plt``
* ``time_probes``      point-in-time lookup requests
* ``spots``            places of interest
* ``day_logs``         position fixes of loggers that run all day

Each reader applies the table's explicit schema, so no inference runs and
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trailspark import schemas


def read_landing_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table ``<root>/<name>.parquet`` with its schema."""
    schema = schemas.LANDING[name]
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    # Project onto the declared columns and types without inference.
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Landing:
    """Lazy handles on the landing tables under one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_landing_table(self.spark, self.root, name)

    @property
    def user_dirs(self) -> DataFrame:
        return self.table("user_dirs")

    @property
    def labeled_id_lines(self) -> DataFrame:
        return self.table("labeled_id_lines")

    @property
    def label_lines(self) -> DataFrame:
        return self.table("label_lines")

    @property
    def plt_files(self) -> DataFrame:
        return self.table("plt_files")

    @property
    def time_probes(self) -> DataFrame:
        return self.table("time_probes")

    @property
    def spots(self) -> DataFrame:
        return self.table("spots")

    @property
    def day_logs(self) -> DataFrame:
        return self.table("day_logs")
