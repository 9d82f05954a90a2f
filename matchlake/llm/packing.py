"""Pack tokenized documents into fixed-length training sequences.

``chunk_documents`` splits only documents longer than the context window. ``pack_pieces`` plans the packing from a
histogram of piece lengths (see ``layouts``) and joins each piece to its placement; it splits pieces further only if
the windows cannot be filled otherwise. ``assemble_sequences`` builds the final sequences.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    struct,
    substring,
    when,
    xxhash64,
)

from matchlake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_binary_array,
)
from matchlake.llm.bpe import ENCODE_BLOCK_BYTES, TOKEN_DTYPE, BytePairCodec
from matchlake.llm.layouts import Layout, drop_underfilled_windows, plan_layouts
from matchlake.llm.text import rebatch_by_bytes, select_id_and_text
from matchlake.sources.scratch import materialize

CONTEXT_WINDOW = 2048
PIECES_PER_SALT_BUCKET = 10_000
MIN_SALT_BUCKETS = 256


def chunk_documents(
    docs: DataFrame, codec: BytePairCodec, eos_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the tokens into full windows plus a remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and
    ``token_ids``. Null or empty text produces only ``eos_id``. Duplicate rows are chunked independently.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, max_bytes=ENCODE_BLOCK_BYTES):
            token_ids, offsets = codec.encode(block["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // window)
            doc_idx = offsets_to_segment_ids(sizes_to_offsets(piece_counts))
            start = concat_ranges(0, piece_counts) * window
            length = np.minimum(token_counts[doc_idx] - start, window)
            columns = [
                block["doc_id"].take(doc_idx),
                start,
                length,
                token_counts[doc_idx],
                to_binary_array(token_ids, sizes_to_offsets(length)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
            )

    texts = select_id_and_text(docs)
    return texts.mapInArrow(
        chunk_partition,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )


def _plan_placements(
    layouts: list[Layout], leftover_counts: Counter, window: int
) -> pa.Table:
    """Map each range of same-length pieces to its start in the concatenated sequences and its count per sequence.

    Pieces in ``leftover_counts`` are placed contiguously after the planned windows and may cross window boundaries.
    """
    rows, placed_counts = [], Counter()

    def add_placements(
        contents: Iterable[tuple[int, int]], repeats: int, position: int
    ) -> None:
        for length, copies in contents:
            rows.append(
                (
                    length,
                    placed_counts[length],
                    placed_counts[length] + copies * repeats - 1,
                    copies,
                    position,
                )
            )
            placed_counts[length] += copies * repeats
            position += length * copies

    num_sequences = 0
    for layout in layouts:
        add_placements(layout.contents, layout.repeats, num_sequences * window)
        num_sequences += layout.repeats
    add_placements(sorted(leftover_counts.items()), 1, num_sequences * window)
    column_names = ["length", "first_number", "last_number", "copies", "first_position"]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _number_pieces_by_length(pieces: DataFrame, num_salt_buckets: int) -> DataFrame:
    """Number the pieces of each length from 0, salting by ``lane`` because the lengths may be heavily skewed.

    The salt and sort order come from the row hash (``digest``), so they do not depend on partitioning. The unique
    ``serial`` id is used instead only if a row has more than ``PIECES_PER_SALT_BUCKET`` duplicates.
    """
    has_hot_key = (
        not pieces.groupBy("digest")
        .count()
        .filter(col("count") > PIECES_PER_SALT_BUCKET)
        .isEmpty()
    )
    key_column = "serial" if has_hot_key else "digest"
    salted = pieces.withColumn(
        "lane", pmod(xxhash64(key_column), lit(num_salt_buckets))
    )
    preceding_buckets = (
        Window.partitionBy("length")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select(
            "length",
            "lane",
            coalesce(F.sum("count").over(preceding_buckets), lit(0)).alias("first"),
        )
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy(key_column)) - 1
    )
    return salted.join(bucket_offsets, ["length", "lane"]).select(
        "piece", "length", (col("first") + index_in_bucket).alias("number")
    )


def pack_pieces(
    pieces: DataFrame,
    window: int = CONTEXT_WINDOW,
    max_depth: int = 3,
    max_padding: float = 0.01,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on the output of ``chunk_documents``, keeping any extra columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row, including duplicates, gets its own
    position. ``max_depth`` limits the pieces per combination in the least-squares step; the greedy step has no limit.

    Whole pieces cannot always fill the windows, for example when many are just over half a window long. In that case,
    pieces from the least-filled windows are split in two as needed, until the padding fraction (excluding the last
    sequence) is at most ``max_padding``. Set ``max_padding=1`` to disable splitting.
    """
    row_keys = xxhash64(struct("*")).alias(
        "digest"
    ), monotonically_increasing_id().alias("serial")
    keyed_pieces = materialize(
        pieces.select(struct("*").alias("piece"), "length", *row_keys),
        compression="zstd",
    )
    # Out-of-range lengths are grouped under null, so at most window + 1 rows are collected.
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(keyed_pieces.groupBy(valid_length).count().collect())
    layouts, leftover_counts = drop_underfilled_windows(
        plan_layouts(histogram, window, max_depth), window, max_padding
    )
    placements = pieces.sparkSession.createDataFrame(
        _plan_placements(layouts, leftover_counts, window)
    )
    num_salt_buckets = max(
        MIN_SALT_BUCKETS, max(histogram.values(), default=0) // PIECES_PER_SALT_BUCKET
    )
    placed_pieces = (
        _number_pieces_by_length(keyed_pieces, num_salt_buckets)
        .join(broadcast(placements), "length")
        .filter("number BETWEEN first_number AND last_number")
        .withColumn("nth", col("number") - col("first_number"))
        .withColumn(
            "position",
            expr(f"first_position + nth DIV copies * {window} + nth % copies * length"),
        )
        .withColumn("head", least("length", window - col("position") % window))
        .selectExpr(
            "piece",
            "position",
            "stack(2, 0L, head, head, length - head) AS (skipped, length)",
        )
        .filter("length > 0")
    )
    piece = col("piece")
    skipped = col("skipped")
    bytes_per_token = np.dtype(TOKEN_DTYPE).itemsize
    columns = {name: piece[name] for name in pieces.columns} | {
        "start": piece.start + skipped,
        "length": col("length"),
        "token_ids": substring(
            piece.token_ids,
            skipped * bytes_per_token + 1,
            col("length") * bytes_per_token,
        ),
        "sequence_id": expr(f"(position + skipped) DIV {window}"),
        "offset": expr(f"(position + skipped) % {window}"),
    }
    return placed_pieces.select(
        *(column.alias(name) for name, column in columns.items())
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return each sequence's ``token_ids``, padded to ``window``, with its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    pad_bytes = np.array(pad_id, TOKEN_DTYPE).tobytes()
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            rpad(token_ids, window * len(pad_bytes), lit(pad_bytes)).alias("token_ids"),
        )
    )
