"""Job output storage: plain Parquet tables, partitioned by the run that wrote the rows.

::

    match_participants/1/run=1/     appending adds a partition to the table's folder
    match_participants/1/run=2/
    players/2/run=2/                Parquet cannot update rows, so a rewrite creates a new version folder
    _runs/2-daily_run.done          commit marker, written last

Rows become visible only once their run is committed, so an interrupted job can safely be rerun. Nothing is
ever overwritten or deleted. Concurrent writers are not supported.
"""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import STORED_TABLES, Table
from matchlake.session import run_concurrently
from matchlake.sources.changes import Changes
from matchlake.sources.folders import Folder
from matchlake.sources.tables import (
    COMPRESSION_OPTIONS,
    TableFolder,
    Tables,
    conform_to_schema,
    empty_table,
)

_RUN_MARKER_PATTERN = re.compile(r"(\d+)-(.+)\.(started|done)")


@dataclass(frozen=True)
class Run:
    number: int
    label: str


class Warehouse:
    """Read and write the current version of the tables under ``path``.

    Stored tables that have not been written yet fall back to ``seed``, or are empty if there is none.
    The first change to a table also copies its seed rows into the warehouse.
    """

    def __init__(self, spark: SparkSession, path: str, seed: Tables | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._seed = seed
        self._runs = Folder(spark, f"{self.path}/_runs")
        self._done = {
            int(marker[1]): marker[2]
            for marker in self._markers()
            if marker[3] == "done"
        }

    def _markers(self) -> list[re.Match]:
        return list(
            filter(None, map(_RUN_MARKER_PATTERN.fullmatch, self._runs.names()))
        )

    def _finished(self, folder: str, prefix: str = "") -> list[int]:
        """Return the sorted numbers of the committed runs that have an entry in the folder."""
        names = (
            name.removeprefix(prefix) for name in Folder(self.spark, folder).names()
        )
        return sorted(
            int(name) for name in names if name.isdecimal() and int(name) in self._done
        )

    @property
    def labels(self) -> list[str]:
        """Return the labels of the committed runs, oldest first."""
        return [self._done[run_number] for run_number in sorted(self._done)]

    def location(self, name: str) -> str | None:
        """Return the folder of a table's current version, or None if it has not been published."""
        versions = self._finished(f"{self.path}/{name}") if self._done else []
        return f"{self.path}/{name}/{versions[-1]}" if versions else None

    def has(self, name: str) -> bool:
        return self.location(name) is not None

    def _partitions(self, name: str) -> list[str]:
        folder = self.location(name)
        return (
            [
                f"{folder}/run={run_number}"
                for run_number in self._finished(folder, "run=")
            ]
            if folder
            else []
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of any published table by name."""
        if partitions := self._partitions(name):
            return self.spark.read.parquet(*partitions)
        raise KeyError(f"No table {name} has been published under {self.path}.")

    def __getitem__(self, table: Table) -> DataFrame:
        if partitions := self._partitions(table.name):
            return self.spark.read.schema(table.schema).parquet(*partitions)
        if self._seed is not None and table in STORED_TABLES:
            return self._seed[table]
        return empty_table(self.spark, table)

    def begin(self, label: str) -> Run:
        """Start a run. Use this directly when a job derives tables from others written in the same run."""
        run = Run(
            1 + max((int(marker[1]) for marker in self._markers()), default=0), label
        )
        self._runs.touch(f"{run.number}-{label}.started")
        return run

    def fresh_folder(self, run: Run, name: str) -> str:
        """Return the path for this run's new version of a table, model or other artifact."""
        return f"{self.path}/{name}/{run.number}"

    def write(
        self, run: Run, table: Table | str, rows: DataFrame, append: bool = False
    ) -> DataFrame:
        """Write one table of an uncommitted run and return a DataFrame that reads back the written rows."""
        name, rows = (
            (table.name, conform_to_schema(rows, table))
            if isinstance(table, Table)
            else (table, rows)
        )
        partition_path = f"{self.location(name) if append else self.fresh_folder(run, name)}/run={run.number}"
        rows.write.options(**COMPRESSION_OPTIONS).parquet(partition_path)
        return self.spark.read.schema(rows.schema).parquet(partition_path)

    def _write_table(self, run: Run, changes: Changes, table: Table | str) -> None:
        """Write the full table if it is replaced, new or has updated rows; otherwise only append."""
        updates = changes.update.get(table)
        if (
            table in changes.replace
            or not self.has(table.name)
            or (updates is not None and not updates.isEmpty())
        ):
            self.write(run, table, changes.applied(self, table))
        elif table in changes.append:
            self.write(run, table, changes.append[table], append=True)

    def write_changes(self, run: Run, changes: Changes) -> None:
        """Write the changed tables of an uncommitted run concurrently."""
        run_concurrently(
            self.spark,
            [
                partial(self._write_table, run, changes, table)
                for table in changes.tables
            ],
        )

    def finish(self, run: Run, changes: Changes) -> None:
        """Write the remaining tables of a run, then commit it by creating its ``.done`` marker."""
        self.write_changes(run, changes)
        self._runs.touch(f"{run.number}-{run.label}.done")
        self._done[run.number] = run.label

    def publish(self, label: str, changes: Changes) -> None:
        """Apply the changes atomically: if any write fails, none of them become visible."""
        self.finish(self.begin(label), changes)


class CurrentTables(TableFolder):
    """Read the logs and roster from an input folder, and the current stored tables from a warehouse."""

    def __init__(self, spark: SparkSession, path: str, warehouse_path: str):
        super().__init__(spark, path)
        self._warehouse = Warehouse(
            spark, warehouse_path, seed=TableFolder(spark, path)
        )
        if not self._warehouse.labels:
            raise FileNotFoundError(
                f"Nothing has been published under {warehouse_path}."
            )

    def __getitem__(self, table: Table) -> DataFrame:
        return (
            self._warehouse[table]
            if table in STORED_TABLES
            else super().__getitem__(table)
        )
