"""Read and write a JSON archive of match documents, partitioned by the UTC date they were received::

    day=2024-01-25/layout=lines/    one document per line
    day=2024-01-25/layout=whole/    one document per file

Files are read as text and each document is parsed independently, so a malformed one cannot affect the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    regexp_replace,
)

from matchlake.sources.documents import parse_match_bodies, filter_successful_responses


def write_match_files(responses: DataFrame, path: str) -> None:
    """Append the non-blank bodies of successful match responses to the archive, each terminated by a line feed."""
    bodies = (
        filter_successful_responses(responses, "match")
        .filter(col("body").rlike(r"[^ \t\r\n]"))
        .select(col("received_at").cast("date").alias("day"), "body")
    )
    # Line-delimited records cannot contain line breaks, and line readers strip a file's leading byte order mark.
    needs_own_file = col("body").rlike(r"[\r\n]|\A\x{FEFF}")
    for layout, condition, max_records_per_file in (
        ("lines", ~needs_own_file, 0),
        ("whole", needs_own_file, 1),
    ):
        writer = (
            bodies.filter(condition)
            .withColumn("layout", lit(layout))
            .write.mode("append")
        )
        writer.option("maxRecordsPerFile", max_records_per_file).partitionBy(
            "day", "layout"
        ).text(path)


def read_match_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all documents from one or more archives with their ``day`` and ``verdict``, including duplicates."""
    file_path = col("_metadata.file_path")
    day = (
        regexp_extract(file_path, r"/day=([^/]+)/layout=[^/]+/[^/]+\z", 1)
        .try_cast("date")
        .alias("day")
    )

    def read_layout(layout: str) -> DataFrame:
        text_df = spark.read.text(
            list(paths), wholetext=layout == "whole", recursiveFileLookup=True
        )
        return text_df.filter(file_path.rlike(rf"/layout={layout}/[^/]+\z"))

    lines_df = read_layout("lines").select(day, col("value").alias("body"))
    whole_files_df = read_layout("whole").select(
        day, regexp_replace("value", r"\n\z", "").alias("body")
    )
    return parse_match_bodies(lines_df.unionByName(whole_files_df), keep=["day"])


def summarize_archive(validated_df: DataFrame) -> DataFrame:
    """Aggregate counts and first and last archive dates per match. Malformed documents share a NULL ``matchid``."""
    return validated_df.groupBy("matchid").agg(
        count("*").alias("documents"),
        F.sum(coalesce(array_size("participants"), lit(0))).alias("entries"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
