"""Table change sets and the staging of changes between the steps of a run."""

from collections.abc import Collection
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matchlake.schemas import REJECTED_RESPONSES, REJECTED_ROWS, Table
from matchlake.session import run_concurrently
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import Tables, conform_to_schema


def _apply_updates(df: DataFrame, updates: DataFrame, table: Table) -> DataFrame:
    return conform_to_schema(
        df.join(updates, list(table.key), "left_anti"), table
    ).unionByName(conform_to_schema(updates, table))


@dataclass
class Changes:
    """A change set, applied in order: ``replace`` whole tables, ``append`` rows, then ``update`` rows by key.

    Data for a ``Table`` is conformed to its schema; data for a plain table name is written as is.
    """

    replace: dict[Table | str, DataFrame] = field(default_factory=dict)
    append: dict[Table, DataFrame] = field(default_factory=dict)
    update: dict[Table, DataFrame] = field(default_factory=dict)

    @property
    def tables(self) -> list[Table | str]:
        return list(self.replace | self.append | self.update)

    def only(self, tables: Collection[Table | str]) -> "Changes":
        operations = (self.replace, self.append, self.update)
        return Changes(
            *(
                {table: df for table, df in operation.items() if table in tables}
                for operation in operations
            )
        )

    def merge(self, table: Table, merged_df: DataFrame) -> None:
        """Split a merge result into appends and updates based on its ``action`` column."""
        self.append[table] = merged_df.filter("action = 'inserted'")
        if table.updatable:
            self.update[table] = merged_df.filter("action = 'updated'")

    def applied(self, base: Tables, table: Table | str) -> DataFrame:
        """Return the full table after applying these changes to ``base``."""
        df = self.replace[table] if table in self.replace else base[table]
        if table in self.append:
            df = conform_to_schema(df, table).unionByName(
                conform_to_schema(self.append[table], table)
            )
        return (
            _apply_updates(df, self.update[table], table)
            if table in self.update
            else df
        )


def _deduplicate_rejects(step_rejects: list[DataFrame], table: Table) -> DataFrame:
    """Union the rejected rows of several steps, dropping keys already rejected by an earlier step."""
    indexed_dfs = (
        conform_to_schema(df, table).withColumn("step", lit(step))
        for step, df in enumerate(step_rejects)
    )
    first_step = F.min("step").over(Window.partitionBy(*table.key))
    return (
        reduce(DataFrame.union, indexed_dfs)
        .withColumn("first", first_step)
        .filter("step = first")
    )


class StagedTables:
    """A view of the base tables with a run's staged changes applied, so each table is written only once per run.

    Quarantine tables are the exception: steps only append to them, so reads return their state before the run.
    """

    def __init__(self, base: Tables):
        self._base = base
        self._changes = Changes()
        self._rejects: dict[Table, list[DataFrame]] = {
            REJECTED_RESPONSES: [],
            REJECTED_ROWS: [],
        }
        self._unsettled: set[Table] = set()

    def __getitem__(self, table: Table) -> DataFrame:
        return self._changes.applied(self._base, table)

    @property
    def changes(self) -> Changes:
        """Return the combined changes of all steps."""
        rejects = {
            table: _deduplicate_rejects(dfs, table)
            for table, dfs in self._rejects.items()
            if dfs
        }
        return Changes(
            self._changes.replace, rejects | self._changes.append, self._changes.update
        )

    def apply(self, step_changes: Changes) -> None:
        replacements = self._changes.replace
        appends = self._changes.append
        updates = self._changes.update
        for table, df in step_changes.replace.items():
            replacements[table] = df
            for pending in (appends, updates, self._rejects):
                pending.pop(table, None)
        for table, df in step_changes.append.items():
            if table in self._rejects:
                self._rejects[table].append(df)
            elif table in appends:
                appends[table] = conform_to_schema(appends[table], table).union(
                    conform_to_schema(df, table)
                )
            else:
                appends[table] = df
        self._unsettled |= step_changes.update.keys() & updates.keys()
        for table, df in step_changes.update.items():
            updates[table] = (
                _apply_updates(updates[table], df, table) if table in updates else df
            )

    def settle(self) -> None:
        """Materialize updates chained onto earlier ones, so that query plans do not grow with each step."""
        updates = self._changes.update
        if tables := list(self._unsettled & updates.keys()):
            actions = [partial(materialize, updates[table]) for table in tables]
            updates.update(
                zip(tables, run_concurrently(updates[tables[0]].sparkSession, actions))
            )
        self._unsettled.clear()
