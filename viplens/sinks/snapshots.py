"""Tables that are replaced together, such as stored totals and consumer positions.

Each replacement writes all tables into a new folder `version=<number>-<id>`
and then adds an empty file `_COMMITTED` to it. Readers take the newest folder
that has this file, so they see all of the new tables or none, and a write
that was interrupted leaves the previous version in place. Older versions
stay for readers that still use them, until the owner of the folder removes
them. One job at a time may write.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from viplens.sinks.files import create_marker, matching

MARKER = "_COMMITTED"


class Snapshots:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _newest(self):
        """Folder of the newest complete version, or None."""
        markers = matching(self.spark, f"{self.path}/version=*/{MARKER}")
        return markers[-1].rsplit("/", 1)[0] if markers else None

    def read(self, name: str, initial: DataFrame = None) -> DataFrame:
        """The current table `name`; `initial` before the first replacement."""
        folder = self._newest()
        if folder is None:
            return initial
        return self.spark.read.parquet(f"{folder}/{name}")

    def replace(self, **tables: DataFrame) -> None:
        """Make these the current tables. They may be derived from the version they replace."""
        newest = self._newest()
        number = int(newest.rsplit("version=", 1)[1].split("-")[0]) + 1 if newest else 0
        folder = f"{self.path}/version={number:010d}-{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
        create_marker(self.spark, f"{folder}/{MARKER}")
