"""Read declared tables from a folder containing one ``NAME.parquet`` file or directory per table."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import API_RESPONSES, Table
from matchlake.session import repartition_if_needed

STREAM_BYTES_PER_CORE = 64 * 2**20
# Parquet options for tables that consist mostly of long IDs, which the default codec compresses poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}


class Tables(Protocol):
    """Maps a table definition to its DataFrame, e.g. a ``TableFolder``, a ``Warehouse`` or a dict."""

    def __getitem__(self, table: Table) -> DataFrame: ...


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = [
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    ]
    return spark.range(1).selectExpr(*null_columns).limit(0)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select only the table's columns, in schema order and cast to their declared types."""
    if df.dtypes == [(field.name, field.type) for field in table.fields]:
        return df
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        )
    )


class TableFolder:
    """Read-only access to a folder of tables, always using their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def __getitem__(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.location(table))

    def responses(self) -> DataFrame:
        """Read the response log, repartitioning if needed to parse its bodies in parallel."""
        return repartition_if_needed(self[API_RESPONSES], "seq")

    def response_stream(self, bytes_per_core: int = STREAM_BYTES_PER_CORE) -> DataFrame:
        """Stream the response log, oldest files first, in micro-batches sized by the cluster's core count."""
        reader = self.spark.readStream.schema(API_RESPONSES.schema).options(
            maxBytesPerTrigger=bytes_per_core
            * self.spark.sparkContext.defaultParallelism,
            # By default, Spark skips late-arriving files whose modification time is more than a week old.
            maxFileAge="36500d",
        )
        # Use a glob pattern so that the source can be either a single file or a folder.
        stream = reader.parquet(f"{self.path}/{{{API_RESPONSES.name}.parquet}}")
        return repartition_if_needed(stream, "seq", scan=self[API_RESPONSES])
