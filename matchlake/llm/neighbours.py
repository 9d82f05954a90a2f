"""Approximate nearest neighbour search over an inverted file (IVF) index with ADSampling (Gao and Long, 2023).

Each vector is assigned to the inverted list of its nearest centroid, and a query probes the lists of its nearest
centroids. Vectors are randomly rotated and stored in column blocks. After rotation, the leading columns give a random
sample of the distance, so a hypothesis test after each block prunes candidates that are almost certainly too far away.
The remaining candidates are reranked by exact distance on the original vectors.

The number of probes needed depends on how clustered the data is, so it is calibrated against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    lit,
    pmod,
    size,
    xxhash64,
)

from matchlake.llm.arrays import from_list_array, to_list_array
from matchlake.llm.top_k import RESULT_SCHEMA, TopKBuffer, merge_top_k, search_in_blocks
from matchlake.sources.scratch import materialize

BLOCK_COLUMNS = 32
# The probability that a test prunes a true neighbour decays as exp(-c * PRUNING_CONFIDENCE**2).
PRUNING_CONFIDENCE = 2.1
MAX_LISTS = 4096
KMEANS_ITERATIONS = 10
# A query probes additional lists until it has this many candidates per requested neighbour.
CANDIDATES_PER_NEIGHBOUR = 50
# Memory limits, in array elements, for the k-means sample, a list segment, a query block and a scan step.
SAMPLE_VALUES = 4_000_000
SEGMENT_VALUES = 2**17
QUERY_BLOCK_VALUES = 2_000_000
SCAN_VALUES = 2**22
SEGMENTS_PER_FILE = 32


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return from_list_array(column)[0].reshape(-1, dimensions)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product, biased low so that rounding never overestimates them."""
    norms = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return norms * (1 - 1e-11) - 2 * left @ right.T


def _assign_to_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, 1 + len(vectors) * len(centroids) // SCAN_VALUES)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = sample[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = _assign_to_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, sample)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


@dataclass(frozen=True)
class _CoarseQuantizer:
    centroids: np.ndarray
    list_sizes: np.ndarray
    rotation: np.ndarray

    def column_blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate the vectors and return them as an array of shape (block, vector, column)."""
        return np.ascontiguousarray(
            (vectors @ self.rotation)
            .reshape(len(vectors), -1, BLOCK_COLUMNS)
            .swapaxes(0, 1)
        )

    def list_order(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(
            _squared_distances(queries, self.centroids), axis=1, kind="stable"
        )

    def probed(
        self, queries: np.ndarray, probes: int, min_candidates: int
    ) -> np.ndarray:
        """Return a (query, list) mask of the nearest ``probes`` lists, plus any needed to reach ``min_candidates``."""
        order = self.list_order(queries)
        sizes = self.list_sizes[order]
        probe_mask = np.zeros(order.shape, bool)
        should_probe = (np.arange(order.shape[1]) < probes) | (
            sizes.cumsum(axis=1) - sizes < min_candidates
        )
        np.put_along_axis(probe_mask, order, should_probe, axis=1)
        return probe_mask


def find_candidate_pairs(
    query_blocks: np.ndarray, vector_blocks: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) index pairs not pruned as outside the query's radius. Inputs are column blocks."""
    scanned_dims = BLOCK_COLUMNS * np.arange(1, len(vector_blocks) + 1)
    threshold_ratios = np.minimum(
        scanned_dims
        / scanned_dims[-1]
        * (1 + PRUNING_CONFIDENCE / np.sqrt(scanned_dims)) ** 2,
        1,
    )
    # Add a tolerance so that rounding error from the rotation does not prune exact ties.
    squared_radii = radii**2 * (1 + 1e-9) + 1e-20 * (query_blocks**2).sum(axis=(0, 2))
    partial_distances = _squared_distances(query_blocks[0], vector_blocks[0])
    query_idx, vector_idx = np.nonzero(
        partial_distances <= threshold_ratios[0] * squared_radii[:, None]
    )
    partial_distances = partial_distances[query_idx, vector_idx]
    for block in range(1, len(vector_blocks)):
        diffs = query_blocks[block].take(query_idx, axis=0) - vector_blocks[block].take(
            vector_idx, axis=0
        )
        partial_distances += np.einsum("ij,ij->i", diffs, diffs)
        keep_mask = (
            partial_distances <= threshold_ratios[block] * squared_radii[query_idx]
        )
        query_idx = query_idx[keep_mask]
        vector_idx = vector_idx[keep_mask]
        partial_distances = partial_distances[keep_mask]
    return query_idx, vector_idx


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    vectors = df.selectExpr(
        f"bigint({id_column}) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    # Spark orders NaN above every number, so the min/max checks reject NaN as well as infinities.
    return vectors.filter(
        "id IS NOT NULL AND size(array_compact(vector)) = size(vector) "
        "AND array_max(vector) < double('inf') AND array_min(vector) > double('-inf') "
        "AND (array_max(vector) > 0 OR array_min(vector) < 0)"
    )


def _sample_vectors(
    vectors: DataFrame, max_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and values of up to ``max_rows`` distinct vectors, in a deterministic pseudorandom order."""
    sample_keys = vectors.groupBy(xxhash64(lit(seed), "vector").alias("draw")).agg(
        F.min("id").alias("id")
    )
    table = (
        vectors.withColumn("draw", xxhash64(lit(seed), "vector"))
        .join(broadcast(sample_keys.orderBy("draw").limit(max_rows)), ["draw", "id"])
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    return table["id"].to_numpy(), from_list_array(table["vector"])[0].reshape(
        len(table), -1
    )


@dataclass(frozen=True)
class VectorIndex:
    """IVF index. ``filed`` assigns each vector to a ``list``; ``segments`` stores the lists in rows of bounded size."""

    geometry: _CoarseQuantizer
    filed: DataFrame
    segments: DataFrame

    @property
    def dimensions(self) -> int:
        return len(self.geometry.rotation)

    def _scan(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        probe_mask: np.ndarray | None,
    ) -> DataFrame:
        """Return each partition's top k for a block of queries. Uses brute force if ``probe_mask`` is None."""
        quantizer = self.geometry
        dimensions = self.dimensions

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKBuffer(query_ids, k)
            query_blocks = quantizer.column_blocks(queries)
            for segment in (
                segment for batch in batches for segment in batch.to_struct_array()
            ):
                vector_ids = segment["ids"].values.to_numpy()
                originals = np.frombuffer(segment["originals"].as_py()).reshape(
                    -1, dimensions
                )
                vector_blocks = np.frombuffer(segment["blocks"].as_py()).reshape(
                    -1, len(vector_ids), BLOCK_COLUMNS
                )
                active_queries = (
                    np.arange(len(query_ids))
                    if probe_mask is None
                    else np.flatnonzero(probe_mask[:, segment["list"].as_py()])
                )
                for chunk in np.array_split(
                    active_queries,
                    1 + len(active_queries) * originals.size // SCAN_VALUES,
                ):
                    radii = top_k.worst[chunk]
                    if probe_mask is None:
                        query_idx, vector_idx = np.nonzero(
                            _squared_distances(queries[chunk], originals)
                            <= radii[:, None] ** 2
                        )
                    else:
                        query_idx, vector_idx = find_candidate_pairs(
                            query_blocks[:, chunk], vector_blocks, radii
                        )
                    query_idx = chunk[query_idx]
                    distances = np.sqrt(
                        ((queries[query_idx] - originals[vector_idx]) ** 2).sum(axis=1)
                    )
                    keep_mask = (query_ids[query_idx] != vector_ids[vector_idx]) & (
                        distances <= top_k.worst[query_idx]
                    )
                    top_k.offer(
                        query_idx[keep_mask],
                        vector_ids[vector_idx[keep_mask]],
                        distances[keep_mask],
                    )
            yield top_k.rows()

        return self.segments.mapInArrow(scan_partition, RESULT_SCHEMA)

    def recall_by_probes(self, k: int = 10, sample_rows: int = 300) -> np.ndarray:
        """Estimate recall@k for 1, 2, ... probed lists, using a sample's brute-force neighbours as ground truth."""
        query_ids, queries = _sample_vectors(self.filed, sample_rows, seed=1)
        candidates = self._scan(query_ids, queries, k, None)
        ground_truth = merge_top_k(candidates.withColumn("query_id", col("query")), k)
        neighbour_lists = (
            self.filed.join(broadcast(ground_truth), "id")
            .groupBy("query_id", "id")
            .agg(F.min("list").alias("list"))
        )
        neighbour_lists = neighbour_lists.toArrow()
        list_ranks = np.argsort(self.geometry.list_order(queries), axis=1)
        neighbour_list_ranks = list_ranks[
            neighbour_lists["query_id"].to_numpy(), neighbour_lists["list"].to_numpy()
        ]
        return np.bincount(
            neighbour_list_ranks, minlength=list_ranks.shape[1]
        ).cumsum() / max(len(neighbour_list_ranks), 1)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        target_recall: float = 0.97,
        probes: int | None = None,
        block_values: int = QUERY_BLOCK_VALUES,
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each (``query_id``, ``embedding``) row.

        Returns (``query_id``, ``rank``, ``vec_id``, ``score``). The score is the Euclidean distance in double
        precision; ties are broken by the smaller ``vec_id``. Self-matches (``vec_id`` equal to ``query_id``) are
        excluded. Queries that ``build_index`` would drop return no rows, and duplicate queries each get their own
        results. If ``probes`` is None, it is tuned to reach ``target_recall`` on a sample of the indexed vectors.
        """
        num_lists = len(self.geometry.centroids)
        if probes is None:
            probes = (
                1 + int(np.searchsorted(self.recall_by_probes(k), target_recall))
                if num_lists
                else 0
            )

        def search_block(block: list[Row]) -> DataFrame:
            query_ids = np.array([row.id for row in block])
            vectors = np.array([row.vector for row in block])
            return self._scan(
                query_ids,
                vectors,
                k,
                self.geometry.probed(vectors, probes, CANDIDATES_PER_NEIGHBOUR * k),
            )

        valid_queries = _filter_valid_vectors(queries, "query_id").filter(
            size("vector") == self.dimensions
        )
        results = search_in_blocks(
            valid_queries.withColumn("size", lit(self.dimensions + num_lists + k)),
            search_block,
            k,
            block_values,
        )
        return results.toDF("query_id", "rank", "vec_id", "score")


def build_index(
    embeddings: DataFrame, sample_values: int = SAMPLE_VALUES
) -> VectorIndex:
    """Build an IVF index over (``vec_id``, ``embedding``) rows, keeping duplicates.

    Centroids are fitted on a sample of at most ``sample_values`` array elements. Rows are dropped if the id is null,
    or if the vector is null, all zeros, not of the most common length, or contains a null or non-finite value.
    """
    spark = embeddings.sparkSession
    valid_vectors = _filter_valid_vectors(embeddings, "vec_id")
    most_common_size = (
        valid_vectors.groupBy(size("vector").alias("n"))
        .count()
        .orderBy(desc("count"), "n")
        .first()
    )
    if most_common_size is None:
        return VectorIndex(
            _CoarseQuantizer(np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0))),
            valid_vectors,
            valid_vectors,
        )
    dimensions, num_vectors = most_common_size
    vectors = valid_vectors.filter(size("vector") == dimensions)
    num_lists = min(math.isqrt(num_vectors), MAX_LISTS)
    centroids = _fit_kmeans(
        _sample_vectors(
            vectors, min(64 * num_lists, max(sample_values // dimensions, 1)), seed=0
        )[1],
        num_lists,
    )

    def assign_list(column: pa.Array) -> pa.Array:
        return pa.array(_assign_to_centroids(_to_matrix(column, dimensions), centroids))

    assignments = materialize(
        vectors.withColumn("list", arrow_udf(assign_list, "long")("vector"))
    )
    list_sizes = assignments.groupBy("list").count().toArrow()
    # The rotation matrix has orthonormal rows and is padded to a whole number of column blocks.
    padded_dims = BLOCK_COLUMNS * math.ceil(dimensions / BLOCK_COLUMNS)
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(padded_dims, dimensions))
    )[0].T
    quantizer = _CoarseQuantizer(
        centroids,
        np.bincount(list_sizes["list"], list_sizes["count"], len(centroids)),
        rotation,
    )

    def serialize_segment(rows: pa.Table) -> pa.Table:
        originals = _to_matrix(rows["vector"], dimensions)
        return pa.table(
            {
                "list": rows["list"][:1],
                "ids": to_list_array(rows["id"].to_numpy(), [0, len(rows)]),
                "blocks": [quantizer.column_blocks(originals).tobytes()],
                "originals": [originals.tobytes()],
            }
        )

    segment_id = pmod(
        xxhash64("id", "vector"), ceil(col("count") * dimensions / SEGMENT_VALUES)
    )
    segments = (
        assignments.join(broadcast(spark.createDataFrame(list_sizes)), "list")
        .groupBy("list", segment_id.alias("segment"))
        .applyInArrow(
            serialize_segment,
            "list long, ids array<long>, blocks binary, originals binary",
        )
    )
    return VectorIndex(
        quantizer,
        assignments,
        materialize(segments, maxRecordsPerFile=SEGMENTS_PER_FILE),
    )
