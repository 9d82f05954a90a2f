"""Byte-pair encoding and decoding that matches the output of the ``tokenizers`` library.

Each task merges all distinct words in its partition at once. A *pair occurrence index* maps each merge rank to the
positions of that adjacent symbol pair. Merges are applied in ascending rank order, each to all its positions at
once, and newly created pairs are added to the index under their own ranks.

Token ids are stored as ``binary`` values of little-endian unsigned 32-bit integers, which training code can read
with ``numpy.frombuffer(value, TOKEN_DTYPE)``.
"""

import heapq
import json
import re
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from matchlake.llm.arrays import (
    from_binary_array,
    lookup_sorted,
    sizes_to_offsets,
    find_run_offsets,
    to_binary_array,
    to_list_array,
)
from matchlake.llm.text import rebatch_by_bytes, select_id_and_text, matches_regex

TOKEN_DTYPE = "<u4"
# Partitions with more text than this are indexed in multiple batches.
ENCODE_BLOCK_BYTES = 32 * 2**20

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
# Supported (normalizer, pre-tokenizer) configs: one preserves every byte, the other only lowercased words.
_BYTE_PRESERVING_CONFIG = (None, {**_BYTE_LEVEL, "use_regex": True})
_WORD_PRESERVING_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)
# Matches chunks that pre-tokenize to exactly one word under both configs.
_SINGLE_WORD_PATTERN = r"^ ?([A-Za-zÀ-ÖØ-öø-ÿ]+|[!-/:;?]+)$"


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise a code point from U+0100 upward."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class _PairIndex:
    """Stores words as linked lists of symbols and indexes the positions of each mergeable pair by rank."""

    def __init__(
        self, codec: "BytePairCodec", symbols: np.ndarray, offsets: np.ndarray
    ):
        self.codec = codec
        self.offsets = offsets
        end = len(symbols)
        # Both ends of every word link to a sentinel position, whose symbol is not part of any merge.
        self.symbols = np.append(symbols, codec.size).astype(np.int32)
        self.after = np.arange(1, end + 2, dtype=np.int32)
        self.before = np.arange(-1, end, dtype=np.int32)
        self.after[offsets[1:] - 1] = self.before[offsets[:-1]] = end
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, end, 2**20):
            self._file(np.arange(start, min(start + 2**20, end)))

    def _file(self, positions: np.ndarray) -> None:
        pairs = self.codec.pair_keys(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        order = np.argsort(pairs)
        positions, pairs = positions[order], pairs[order]
        run_offsets = find_run_offsets(pairs)
        ranks = self.codec.ranks(pairs[run_offsets[:-1]])
        mergeable = np.flatnonzero(ranks >= 0)
        for rank, start, stop in zip(
            ranks[mergeable].tolist(),
            run_offsets[mergeable].tolist(),
            run_offsets[mergeable + 1].tolist(),
        ):
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
            self.positions.setdefault(rank, []).append(positions[start:stop])

    def _apply(self, rank: int) -> None:
        symbols = self.symbols
        after = self.after
        before = self.before
        left, right, merged = self.codec.merges[rank].tolist()
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            positions = np.unique(positions)
            indices = np.arange(len(positions))
            run_start = np.maximum.accumulate(
                np.where(before[positions] == np.roll(positions, 1), 0, indices)
            )
            positions = positions[(indices - run_start) % 2 == 0]
        right_positions = after[positions]
        symbols[positions], symbols[right_positions] = merged, self.codec.size
        after[positions] = next_positions = after[right_positions]
        before[next_positions] = positions
        prev_positions = before[positions]
        self._file(
            np.concatenate(
                [positions, prev_positions[prev_positions < len(symbols) - 1]]
            )
        )

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated token ids with per-word offsets."""
        while self.active:
            self._apply(heapq.heappop(self.active))
        is_token = self.symbols != self.codec.size
        return (
            self.symbols[is_token].astype(TOKEN_DTYPE),
            sizes_to_offsets(is_token)[self.offsets],
        )


class BytePairCodec:
    """A byte-level BPE vocabulary and its merges, loaded from a ``tokenizer.json`` file on the driver.

    The file's truncation, padding and post-processing settings are ignored. Text that matches a special token is
    encoded as that token. Normalizer and pre-tokenizer configs other than the two above raise ``ValueError``.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        preprocessing = (config["normalizer"], config["pre_tokenizer"])
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        for token in config["added_tokens"]:
            unsupported_options += [
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            ]
            unsupported_options.append(not re.fullmatch(r"<[!-~]+>", token["content"]))
        decoder_type = (config["decoder"] or _BYTE_LEVEL)["type"]
        is_supported = (
            model["type"] == "BPE"
            and preprocessing in (_BYTE_PRESERVING_CONFIG, _WORD_PRESERVING_CONFIG)
            and decoder_type == "ByteLevel"
        )
        if not is_supported or any(unsupported_options):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind"
            )

        self._keeps_bytes = preprocessing == _BYTE_PRESERVING_CONFIG
        self._decodes_bytes = config["decoder"] is not None
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_text = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"] | self._special
        alphabet = _build_byte_alphabet()
        self.size = max(vocab.values()) + 1
        self._inner = {char: vocab[char] for char in alphabet}
        self._final = {
            char: vocab[char + (model["end_of_word_suffix"] or "")] for char in alphabet
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        keys = self.pair_keys(self.merges[:, 0], self.merges[:, 1])
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * self.size
        for token, token_id in vocab.items():
            is_byte_level = self._decodes_bytes and token not in self._special
            token_bytes[token_id] = (
                token.translate(char_to_byte).encode("latin-1")
                if is_byte_level
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    def pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        return lookup_sorted(self._keys, self._ranks, keys, missing=-1)

    def _chunk_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets of guaranteed word boundaries, where splitting does not change the tokenization.

        These are the start of each text, the last whitespace before a visible character, and punctuation after a letter.
        """
        special_token_bytes = "".join(self._special).encode()
        raw = data.tobytes()

        def byte_mask(byte_values: bytes) -> np.ndarray:
            return np.frombuffer(
                raw.translate(bytes(byte in byte_values for byte in range(256))), bool
            )

        # UTF-8 lead bytes, excluding those that can start whitespace or a special token.
        visible_lead_bytes = bytes(
            [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
        ).replace(b"<", b"")
        punctuation = string.punctuation.encode().translate(None, special_token_bytes)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            byte_mask(b" \t\r\n")[:-1] & byte_mask(visible_lead_bytes)[1:]
        )
        is_boundary[1:-1] |= (
            byte_mask(string.ascii_letters.encode())[:-1] & byte_mask(punctuation)[1:]
        )
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _spell_words(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged symbol ids and word lengths for single-word chunks."""
        data, offsets = from_binary_array(
            chunks if self._keeps_bytes else pc.utf8_lower(pc.ascii_ltrim(chunks, " "))
        )
        symbols = np.fromiter(self._inner.values(), np.int32)[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = np.fromiter(self._final.values(), np.int32)[
            data[last_positions]
        ]
        return symbols, np.diff(offsets)

    def _spell_any(self, chunk: str) -> list[list[int]]:
        """Return unmerged symbol ids per word for any chunk. Uses ``tokenizers`` itself to match its Unicode tables."""
        words = []
        for part in self._special_text.split(chunk):
            if part in self._special:
                words.append([self._special[part]])
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                words.append([*map(self._inner.get, word[:-1]), self._final[word[-1]]])
        return words

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_single_word = matches_regex(chunks, _SINGLE_WORD_PATTERN)
        symbols, sizes = self._spell_words(chunks.filter(is_single_word))
        symbols, sizes, word_counts = (
            [symbols],
            [sizes],
            [np.ones(len(sizes), np.int64)],
        )
        for batch in rebatch_by_bytes(
            [pa.record_batch({"text": chunks.filter(~is_single_word)})]
        ):
            words_per_chunk = [
                self._spell_any(chunk) for chunk in batch["text"].to_pylist()
            ]
            words = list(chain.from_iterable(words_per_chunk))
            symbols.append(np.fromiter(chain.from_iterable(words), np.int32))
            sizes.append(np.fromiter(map(len, words), np.int64))
            word_counts.append(np.fromiter(map(len, words_per_chunk), np.int64))
        ids, offsets = _PairIndex(
            self, np.concatenate(symbols), sizes_to_offsets(np.concatenate(sizes))
        ).merge()
        encoded = to_binary_array(
            ids, offsets[sizes_to_offsets(np.concatenate(word_counts))]
        )
        return encoded.take(
            np.where(
                is_single_word,
                np.cumsum(is_single_word),
                is_single_word.sum() + np.cumsum(~is_single_word),
            )
            - 1
        )

    def _distinct_chunks(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the texts into dictionary-encoded chunks and return them with per-text offsets."""
        data, offsets = from_binary_array(texts)
        boundaries = self._chunk_bounds(data, offsets)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids with per-text offsets. Null text is treated as empty."""
        chunks, text_offsets = self._distinct_chunks(texts)
        encoded = self._encode_chunks(chunks.dictionary.cast(pa.string()))
        ids, offsets = from_binary_array(encoded.take(chunks.indices), TOKEN_DTYPE)
        return ids, offsets[text_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids into texts. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.

        If the tokenizer file has no decoder, the raw token strings are joined with spaces.
        """
        in_vocab = ids < self.size
        tokens = to_list_array(
            self._spellings.take(ids[in_vocab]), sizes_to_offsets(in_vocab)[offsets]
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, max_bytes=ENCODE_BLOCK_BYTES):
        ids, offsets = codec.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "token_ids": to_binary_array(ids, offsets),
        }
        yield pa.record_batch(columns)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "token_ids"):
        yield batch.append_column(
            "text", codec.decode(*from_binary_array(batch["token_ids"], TOKEN_DTYPE))
        )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows into (``doc_id``, ``n_tokens``, ``token_ids``). Null text has no tokens."""
    texts = select_id_and_text(docs)
    return texts.mapInArrow(
        lambda batches: _encode_batches(batches, codec),
        "doc_id long, n_tokens long, token_ids binary",
    )


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode (``doc_id``, ``token_ids``) rows into (``doc_id``, ``text``). Null token ids decode to an empty string."""
    return encoded.selectExpr("bigint(doc_id) AS doc_id", "token_ids").mapInArrow(
        lambda batches: (
            batch.drop_columns("token_ids") for batch in _decode_batches(batches, codec)
        ),
        "doc_id long, text string",
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return the output of ``encode`` plus the decoded ``text``, which is the text as a model will see it."""
    return select_id_and_text(docs).mapInArrow(
        lambda batches: _decode_batches(_encode_batches(batches, codec), codec),
        "doc_id long, n_tokens long, token_ids binary, text string",
    )
