"""Two-step incremental processing shared by all streaming jobs.

1. A Structured Streaming query reduces the responses that have arrived since its last run to narrow
   *increments*, and appends them to a Parquet journal. Its checkpoint makes that exactly-once.
2. New journal files are *merged* into the job's tables. Their names are published along with the
   changes, so an interruption between or within the steps neither loses nor duplicates data.

Responses can be days late and matches years old, so no watermark would be safe. The streaming query is
therefore stateless and cannot drop late rows; all aggregation happens in the merge step.
"""

from collections.abc import Callable
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, current_timestamp, unix_millis

from matchlake.schemas import Field, Table
from matchlake.sources.changes import Changes
from matchlake.sources.folders import get_input_files
from matchlake.sources.warehouse import Warehouse

POLL_SECONDS = 2


def process_available_increments(
    warehouse: Warehouse,
    job: str,
    increments: DataFrame,
    merge_fn: Callable[[DataFrame], Changes],
    in_turn: bool = False,
) -> None:
    """Write all available ``increments`` to the journal, and publish the changes ``merge_fn`` computes from them.

    With ``in_turn``, each micro-batch is published separately, in ``seq`` order, while the query is running.
    Otherwise they are merged together at the end, which suits a ``merge_fn`` that overwrites its table.
    """
    spark = warehouse.spark
    job_dir = f"{warehouse.path}/streams/{job}"
    processed_files_table = Table(f"{job}_folded_files", (Field("file", "string"),))
    processed_files = {row.file for row in warehouse[processed_files_table].collect()}
    # The timestamp only identifies a micro-batch. Batches are ordered by ``seq``, not by processing time.
    entries = increments.withColumn("batch", unix_millis(current_timestamp()))

    def read_journal(*paths: str) -> DataFrame:
        return spark.read.schema(entries.schema).parquet(*paths)

    def group_files_by_batch(paths: dict[str, str]) -> list[list[str]]:
        journal = read_journal(*paths.values()).select(
            "batch", "seq", "_metadata.file_name"
        )
        batches = (
            journal.groupBy("batch")
            .agg(F.min("seq"), collect_set("file_name"))
            .drop("batch")
            .collect()
        )
        return [file_names for _, file_names in sorted(batches)]

    def process_new_files() -> None:
        paths = {
            basename(path): path
            for path in get_input_files(read_journal(f"{job_dir}/journal"))
        }
        if new_files := {
            name: path for name, path in paths.items() if name not in processed_files
        }:
            for file_names in (
                group_files_by_batch(new_files) if in_turn else [list(new_files)]
            ):
                changes = merge_fn(
                    read_journal(*map(new_files.get, file_names)).drop("batch")
                )
                changes.append[processed_files_table] = spark.createDataFrame(
                    pa.table({"file": file_names})
                ).coalesce(1)
                warehouse.publish(job, changes)
            processed_files.update(new_files)

    writer = entries.writeStream.format("parquet").trigger(availableNow=True)
    query = writer.start(
        f"{job_dir}/journal", checkpointLocation=f"{job_dir}/checkpoint"
    )
    try:
        while not query.awaitTermination(POLL_SECONDS):
            if in_turn:
                process_new_files()
    finally:
        query.stop()
    process_new_files()
