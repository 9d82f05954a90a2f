"""Build packed training sequences from raw documents: filter by quality and toxicity, deduplicate, then pack.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the table directory described in
``matchlake.llm.queries``. The classifiers are trained on that directory's labelled documents and applied to ``docs``.
All stages except the last return rows of ``docs`` with all their columns. Null text is treated as empty, the filters
treat duplicate rows identically, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm import queries
from matchlake.llm.near_duplicates import drop_near_duplicates
from matchlake.llm.steps import settle


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier."""
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score() >= queries.DECISION_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents flagged by the toxicity classifier."""
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score() < queries.DECISION_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk within the packed 2,048-token sequences."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
