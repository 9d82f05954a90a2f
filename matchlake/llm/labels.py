"""Sampling and fold assignment of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from matchlake.llm.text import as_utf8
from matchlake.sources.scratch import materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows of (``text``, ``label``, ``draw``), regardless of partitioning.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other rows are ignored. Rows are deduplicated by id, keeping
    the highest label and the first text in sort order. Null text is treated as empty. ``draw`` is a hash of the
    text, so duplicate texts never leak across a train/test split.
    """
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(coalesce(F.min("text"), lit("")).alias("text"))
        .select(as_utf8(), "label", xxhash64("text").alias("draw"))
    )
