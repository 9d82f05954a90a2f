"""Shared defaults and helpers for the entry points."""

import datetime
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import Table
from matchlake.sources.scratch import new_scratch_path
from matchlake.sources.tables import TableFolder
from matchlake.sources.warehouse import Warehouse

# Default as-of date and training cutoff. The cutoff is exclusive: models train only on earlier data.
AS_OF_DATE = datetime.date(2024, 2, 1)
TRAINING_CUTOFF = datetime.date(2023, 11, 1)

SQL_FOLDER = Path(__file__).parent / "sql"

# Input to a read-only entry point: a directory path or a ``TableFolder`` such as ``CurrentTables``.
Source = str | TableFolder


def open_tables(spark: SparkSession, source: Source) -> TableFolder:
    return source if isinstance(source, TableFolder) else TableFolder(spark, source)


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    folder = open_tables(spark, source)
    return [folder[table] for table in tables]


def open_job(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[TableFolder, Warehouse]:
    """Return the input folder and a warehouse seeded with its stored tables."""
    inputs = TableFolder(spark, data_dir)
    return inputs, Warehouse(
        spark, output_dir or new_scratch_path(spark, "output"), seed=inputs
    )


def load_equivalent_sql(name: str) -> str:
    """Load the DuckDB statement equivalent to an entry point. It queries views named after the tables.

    Each ``-- include: part`` line is replaced with the common table expressions in ``sql/parts/part.sql``.
    """
    sql = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"(?m)^-- include: (\w+)$",
        lambda match: load_equivalent_sql(f"parts/{match[1]}"),
        sql,
    )
