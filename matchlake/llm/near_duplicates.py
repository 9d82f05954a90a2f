"""Cluster exact and near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts and compute their shingle weights (see ``shingles``).
2. Assign texts that match on a signature band to the same LSH bucket (see ``minhash``).
3. Verify each bucket's members against its *hub*, the member with the highest fraction of shared weight. This
   links nearly all duplicates in linear time.
4. Verify members that remain disconnected against all other members of that hub, in tiles of bounded size.
5. Compute the clusters as the connected components of the verified edges.

The result is equivalent to verifying every pair in each bucket, without materialising those pairs.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    first,
    inline,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from matchlake.llm.arrays import as_contiguous_array
from matchlake.llm.minhash import (
    SKETCH_SCHEMA,
    SketchBatch,
    similarities,
    build_sketches,
    find_spanning_edges,
)
from matchlake.llm.shingles import map_vectors
from matchlake.llm.steps import settle
from matchlake.llm.text import BLOCK_BYTES, ROW_OVERHEAD_BYTES, as_utf8
from matchlake.operators.graph import connected_components
from matchlake.operators.joins import attach

# Approximate number of shingles on each side of a comparison tile.
TILE_SHINGLES = 500_000


def _text_id() -> Column:
    """Return the first 128 bits of the SHA-256 hash of ``text``."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32)).alias(
        "text_id"
    )


def _compute_text_sketches(
    docs: DataFrame,
    doc_index: DataFrame,
    threshold: float,
    shingle_words: int,
    bands: int,
    band_rows: int,
) -> DataFrame:
    total_bytes, text_count = doc_index.agg(
        F.sum("size"), count_distinct("text_id")
    ).first()
    block_count = max(
        math.ceil((total_bytes or 0) / BLOCK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    # Include doc_id in the block hash so duplicates do not cause skew. Each text is then read in only one block.
    block = pmod(xxhash64("doc_id", "text_id"), lit(block_count)).alias("block")
    block_assignments = doc_index.groupBy("text_id").agg(F.min(block).alias("block"))
    texts = (
        docs.select("doc_id", "text", _text_id())
        .select(block, "text_id", as_utf8())
        .join(
            block_assignments.groupBy("block").agg(
                collect_list("text_id").alias("owned")
            ),
            "block",
        )
        .filter(array_contains("owned", col("text_id")))
        .drop("owned")
    )
    return map_vectors(
        texts,
        text_count,
        block_count,
        shingle_words,
        lambda rows, vectors: build_sketches(
            rows["text_id"], vectors, threshold, bands, band_rows
        ),
        SKETCH_SCHEMA,
    )


def _join_vectors(
    df: DataFrame, sketches: DataFrame, join_key: str, output_col: str = "vector"
) -> DataFrame:
    vectors = sketches.select(
        col("text_id").alias(join_key),
        struct("total", "shingles", "weights").alias(output_col),
    )
    return attach(df, vectors, [join_key], "inner")


def _build_hub_edges(sketches: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``text_id`` with every ``hub`` of its buckets other than itself.

    Each pair carries the hub's ``rank`` and a ``linked`` flag, which is true if the similarity meets ``threshold``.
    """
    bucket_members = sketches.select(
        explode("bands").alias("bucket"), "text_id", "shared_part"
    )
    hubs = (
        bucket_members.groupBy("bucket")
        .agg(
            F.max(struct("shared_part", "text_id")).alias("rank"),
            count("*").alias("members"),
        )
        .filter("members > 1")
    )
    candidate_pairs = (
        attach(bucket_members, hubs, ["bucket"], "inner")
        .select("text_id", col("rank.text_id").alias("hub"), "rank")
        .filter("text_id != hub")
        .distinct()
    )
    vector_pairs = _join_vectors(
        _join_vectors(candidate_pairs, sketches, "text_id"),
        sketches,
        "hub",
        "hub_vector",
    )
    is_linked = arrow_udf(similarities, "double")("vector", "hub_vector") >= threshold
    return vector_pairs.select(
        "text_id",
        "hub",
        "rank",
        size("vector.shingles").alias("size"),
        is_linked.alias("linked"),
    )


def _join_labels(
    df: DataFrame, labels: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add the label for ``join_key`` as ``output_col``, defaulting to the key itself if it is not in ``labels``."""
    return attach(df, labels.toDF(join_key, output_col), [join_key]).withColumn(
        output_col, coalesce(output_col, join_key)
    )


def _find_cross_label_edges(
    hub_edges: DataFrame, sketches: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Find edges between labels by comparing each hub's outliers with all of its members.

    An outlier (``is_stray``) is a member whose label differs from the hub's dominant (``main``) label.
    """
    tile_grids = (
        hub_edges.groupBy("hub", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("hub")
        .agg(
            F.max(struct("size", "label"))["label"].alias("main"),
            ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("rows"),
            ceil(F.sum("size") / tile_shingles).alias("columns"),
        )
        .filter("rows > 0")
    )
    unresolved_edges = attach(hub_edges, tile_grids, ["hub"], "inner")
    text_hash = xxhash64("text_id")

    def assign_tile(is_outlier: bool, row: Column, column: Column) -> Column:
        return struct(
            lit(is_outlier).alias("is_stray"), row.alias("row"), column.alias("column")
        )

    def map_range(count_col: str, func) -> Column:
        return transform(sequence(lit(0), col(count_col) - 1), func)

    member_tiles = map_range(
        "rows", lambda row: assign_tile(False, row, pmod(text_hash, "columns"))
    )
    outlier_tiles = map_range(
        "columns", lambda column: assign_tile(True, pmod(text_hash, "rows"), column)
    )
    tile_assignments = when(col("label") == col("main"), member_tiles).otherwise(
        concat(member_tiles, outlier_tiles)
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        outliers = tile.filter(tile["is_stray"])
        members = tile.filter(pc.invert(tile["is_stray"]))
        labels = pa.concat_arrays(
            [
                as_contiguous_array(outliers["label"]),
                as_contiguous_array(members["label"]),
            ]
        ).dictionary_encode()
        sketch_batches = SketchBatch(outliers["vector"]), SketchBatch(members["vector"])
        edges = find_spanning_edges(
            *sketch_batches, labels.indices.to_numpy(), threshold
        )
        return pa.table(
            {
                "label": labels.dictionary.take(edges[:, 0]),
                "other": labels.dictionary.take(edges[:, 1]),
            }
        )

    tiles = _join_vectors(unresolved_edges, sketches, "text_id").select(
        "hub", "label", "vector", inline(tile_assignments)
    )
    return tiles.groupBy("hub", "row", "column").applyInArrow(
        find_tile_edges, "label binary, other binary"
    )


def _assign_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return (``doc_id``, ``text_id``, ``component``) for each input row."""
    row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES
    doc_index = settle(docs.select("doc_id", _text_id(), row_bytes.alias("size")))
    sketches = settle(
        _compute_text_sketches(
            docs, doc_index, threshold, shingle_words, bands, band_rows
        )
    )
    hub_edges = settle(_build_hub_edges(sketches, threshold))
    # Label each text with its highest-ranked linked hub. Texts with the same label are already in the same cluster,
    # which leaves few edges for connected components.
    labels = hub_edges.filter("linked").groupBy("text_id").agg(max_by("hub", "rank"))
    hub_edges = settle(_join_labels(hub_edges, labels, "text_id", "label"))
    label_edges = (
        _join_labels(hub_edges.filter("linked"), labels, "hub", "other")
        .select("label", "other")
        .unionByName(
            _find_cross_label_edges(hub_edges, sketches, threshold, tile_shingles)
        )
        .filter("label != other")
        .distinct()
    )
    components = connected_components(settle(label_edges))
    labelled_docs = _join_labels(
        _join_labels(doc_index, labels, "text_id", "label"),
        components,
        "label",
        "component",
    )
    return settle(labelled_docs.select("doc_id", "text_id", "component"))


def cluster_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return (``doc_id``, ``class_id``) for each (``doc_id``, ``text``) row.

    ``class_id`` is the smallest ``doc_id`` in the row's cluster. Two texts are linked if the weighted Jaccard
    similarity of their shingles of ``shingle_words`` (default 5) words is at least ``threshold`` (default 0.8),
    ignoring case and punctuation. With the default ``bands`` (25) and ``band_rows`` (5), the false negative rate at
    a similarity of exactly 0.8 is 1 in 20,000. Document frequencies count each distinct text once.

    Null text is treated as empty, and a text without words is linked only to its exact duplicates. Duplicate rows
    are all returned. Rows with a null ``doc_id`` are included; a cluster with only null ids has a null ``class_id``.
    """
    clustered_docs = _assign_components(docs, **options)
    cluster_ids = clustered_docs.groupBy("component").agg(
        F.min("doc_id").alias("class_id")
    )
    return attach(clustered_docs, cluster_ids, ["component"]).select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_near_duplicates`` cluster, with all its columns."""
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "text_id"))
    representatives = (
        _assign_components(docs, **options)
        .groupBy("component")
        .agg(first_doc.alias("first"))
        .select("first.*")
    )
    keyed_docs = docs.select("doc_id", _text_id(), struct("*").alias("doc"))
    join_key = struct("doc_id", "text_id").alias("key")
    # Group by the join key before joining to deduplicate rows without shuffling the texts a second time.
    deduplicated_docs = keyed_docs.groupBy(join_key).agg(first("doc").alias("doc"))
    return deduplicated_docs.join(
        representatives.select(join_key), "key", "left_semi"
    ).select("doc.*")
