"""The tables that users read, replaced together and restored as a whole.

A table's rows are written once to a folder of their own and never changed.  A release names the folder of
every table; the newest release is the live one, so all tables change at the same moment, when its small
file gets its name.  A snapshot keeps a release under a timestamp, and restoring it makes it the newest
again.  Neither copies any rows.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fathom.session import list_names, read_small, write_small


class LiveTables:
    """The live tables and snapshots under ``root``; one job at a time may publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.releases = os.path.join(root, "releases")
        self.snapshots = os.path.join(root, "snapshots")

    def release(self) -> dict[str, list[str]]:
        """Folder and schema of every live table; empty before the first release."""
        names = list_names(self.spark, self.releases)
        return json.loads(read_small(self.spark, os.path.join(self.releases, names[-1]))) if names else {}

    def publish(self, tables: dict[str, tuple[str, T.StructType]]) -> None:
        """Make ``tables`` (folder and schema by name) live; others stay."""
        release = self.release() | {n: [path, schema.json()] for n, (path, schema) in tables.items()}
        self._add(release)

    def _add(self, release: dict[str, list[str]]) -> None:
        number = len(list_names(self.spark, self.releases)) + 1
        write_small(self.spark, os.path.join(self.releases, f"{number:08d}.json"), json.dumps(release))

    def read(self, name: str) -> DataFrame:
        """A live table.  What was read before stays readable after the next release."""
        return self._table(*self.release()[name])

    def read_snapshot(self, snapshot: str, name: str) -> DataFrame:
        """A table as it was when ``snapshot`` was taken."""
        return self._table(*json.loads(read_small(self.spark, os.path.join(self.snapshots, f"{snapshot}.json")))[name])

    def _table(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(path)

    def snapshot(self, name: str) -> None:
        """Keep all live tables under ``name``."""
        write_small(self.spark, os.path.join(self.snapshots, f"{name}.json"), json.dumps(self.release()))

    def snapshot_names(self) -> list[str]:
        """Snapshots, the oldest first."""
        return [n.removesuffix(".json") for n in list_names(self.spark, self.snapshots)]

    def restore(self, name: str) -> None:
        """Make the tables of a snapshot live again, all at once; the snapshot itself stays."""
        self._add(json.loads(read_small(self.spark, os.path.join(self.snapshots, f"{name}.json"))))
