"""Vectorized word tokenization and character n-gram hashing.

Each task processes its texts in batches of a few megabytes. The words in a batch are dictionary-encoded, so
word-level features are computed once per distinct word, without a per-word Python loop.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from matchlake.llm.arrays import (
    from_binary_array,
    sizes_to_offsets,
    reduce_segments,
    concat_ranges,
    mix_hash64,
    as_contiguous_array,
)

BLOCK_BYTES = 4 * 2**20
# Added to each row's text size so that a batch of empty texts is also bounded.
ROW_OVERHEAD_BYTES = 64


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where ``column`` reaches ``max_bytes``. Texts are never split."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def as_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes in ``text`` with U+FFFD. Spark accepts invalid bytes, but Arrow does not."""
    return make_valid_utf8(text).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), as_utf8())


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = BLOCK_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that applies it to one size-limited batch of texts at a time."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], max_bytes=max_bytes
        )
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return lambda text: arrow_udf(apply_in_batches, return_type)(as_utf8(text))


def matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def normalize_strings(strings: pa.Array) -> pa.Array:
    """Lowercase the strings and remove everything except letters, combining marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(strings), r"[^\pL\pM\pN]+", "")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[index[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts on whitespace, preserving case and punctuation. A null text has no words."""
        word_lists = pc.utf8_split_whitespace(
            as_contiguous_array(texts).cast(pa.string()).fill_null("")
        )
        encoded = word_lists.flatten().dictionary_encode()
        words = Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return words._without_empty()

    def normalized(self) -> "Words":
        """Apply ``normalize_strings`` to the words and drop any that become empty."""
        encoded = normalize_strings(self.vocabulary).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.index], self.offsets
        )._without_empty()

    def only(self, vocab_mask: np.ndarray) -> "Words":
        """Keep only occurrences of the vocabulary entries selected by ``vocab_mask``."""
        word_mask = vocab_mask[self.index]
        return Words(
            self.vocabulary,
            self.index[word_mask],
            sizes_to_offsets(word_mask)[self.offsets],
        )

    def _without_empty(self) -> "Words":
        return self.only(pc.binary_length(self.vocabulary).to_numpy() > 0)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the words of each text."""
        return reduce_segments(vocab_values[..., self.index], self.offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    data, offsets = from_binary_array(strings)
    indexed_bytes = (concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.uint64)
    return mix_hash64(reduce_segments(mix_hash64(indexed_bytes), offsets))


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to ``2**bits`` buckets using multiplicative hashing."""
    return (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(
        np.int32
    )


def hash_char_ngrams(
    words: pa.Array, ngram_sizes: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of each space-padded word, and the word offsets.

    The matrix has one row per n-gram size and one column per character. N-grams that would cross a word
    boundary are assigned the sentinel bucket ``2**bits``.
    """
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        from_binary_array(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_hashes = mix_hash64(code_points.astype(np.uint64))
    remaining_chars = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
    hashes = np.zeros(len(char_hashes), np.uint64)
    bucket_rows = []
    for size in range(1, max(ngram_sizes) + 1):
        hashes = hashes * np.uint64(0x100000001B3) + np.roll(char_hashes, 1 - size)
        if size in ngram_sizes:
            bucket_rows.append(
                np.where(remaining_chars >= size, hash_to_bucket(hashes, bits), 2**bits)
            )
    return np.stack(bucket_rows), sizes_to_offsets(lengths)
