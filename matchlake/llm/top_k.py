"""Batched top-k search of a distributed index, for any number of queries.

Queries are split into fixed-size blocks. Each block is sent to the tasks that scan the index, each task keeps a
local top ``k`` per query, and the partial results are merged. Neither the index nor the queries are shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, row_number

from matchlake.llm.arrays import concat_ranges, find_run_offsets
from matchlake.sources.folders import get_input_files
from matchlake.sources.scratch import materialize

RESULT_SCHEMA = "query long, query_id long, id long, cost double"


class TopKBuffer:
    """Track the ``k`` lowest costs and their ids for each query. Ties are broken by the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.costs = np.full((len(query_ids), k), np.inf)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    @property
    def worst(self) -> np.ndarray:
        """The highest cost at which a candidate can still enter each query's top ``k``."""
        return self.costs[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, costs: np.ndarray
    ) -> None:
        affected = np.unique(query_indices)
        query_indices = np.concatenate([np.repeat(affected, self.k), query_indices])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        costs = np.concatenate([self.costs[affected].ravel(), costs])
        order = np.lexsort((ids, costs, query_indices))
        top_k = order[
            concat_ranges(
                find_run_offsets(query_indices[order])[:-1],
                np.full(len(affected), self.k),
            )
        ].reshape(-1, self.k)
        self.ids[affected], self.costs[affected] = ids[top_k], costs[top_k]

    def rows(self) -> pa.RecordBatch:
        filled = np.isfinite(self.costs)
        query_indices = np.nonzero(filled)[0].copy()
        return pa.record_batch(
            {
                "query": query_indices,
                "query_id": self.query_ids[query_indices],
                "id": self.ids[filled],
                "cost": self.costs[filled],
            }
        )


def merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge the per-task results into a global top ``k`` of (``query_id``, ``rank``, ``id``, ``cost``)."""
    rank = row_number().over(Window.partitionBy("query").orderBy("cost", "id"))
    return partial_results.select("query_id", rank.alias("rank"), "id", "cost").filter(
        col("rank") <= k
    )


def _iter_query_blocks(queries: DataFrame, max_values: int) -> Iterator[list[Row]]:
    block, num_values = [], 0
    for query in materialize(queries).toLocalIterator(prefetchPartitions=True):
        if block and num_values + query.size > max_values:
            yield block
            block, num_values = [], 0
        block.append(query)
        num_values += query.size
    if block:
        yield block


def search_in_blocks(
    queries: DataFrame, scan: Callable[[list[Row]], DataFrame], k: int, max_values: int
) -> DataFrame:
    """Run ``scan`` on each block of queries and return the merged results.

    A block's total ``size`` is at most ``max_values``, unless it holds a single query.
    """
    spark, files = queries.sparkSession, []
    for block in _iter_query_blocks(queries, max_values):
        files += get_input_files(materialize(merge_top_k(scan(block), k)))
    return spark.read.schema("query_id long, rank int, id long, cost double").parquet(
        *files
    )
