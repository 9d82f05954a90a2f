"""Materialize intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import threading
import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.folders import Folder

_scratch_folders: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="matchlake-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared checkpoint folder."""
    return f"{get_scratch_folder(spark)}/matchlake-{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), **write_options
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back. The files are deleted on application exit.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream steps benefit
    from column pruning, and Spark chooses join strategies based on the table's actual size.
    """
    spark = rows.sparkSession
    with _lock:
        if spark not in _scratch_folders:
            folder = new_scratch_path(spark, "scratch")
            Folder(spark, folder).create_temporary()
            _scratch_folders[spark] = folder
    path = f"{_scratch_folders[spark]}/{uuid.uuid4().hex}"
    rows.write.options(**write_options).partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result, which must not be read again. No-op for other DataFrames."""
    if path := _materialized.pop(df, None):
        Folder(df.sparkSession, path).remove()
