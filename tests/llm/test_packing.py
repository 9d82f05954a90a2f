from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlake.llm.bpe import TOKEN_DTYPE, BytePairCodec
from matchlake.llm.layouts import (
    enumerate_size_combinations,
    plan_layouts,
    solve_repeat_counts,
)
from matchlake.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from matchlake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def check_sequence_lengths(pieces, window):
    """Assert that sequences are numbered from 0, have no gaps and fit the window, then return their lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return sequence_lengths


def test_enumerates_all_size_combinations_that_fill_a_window():
    expected = [
        sizes
        for sizes in combinations_with_replacement(range(13), 3)
        if sum(sizes) == 12
    ]
    assert list(map(tuple, enumerate_size_combinations(12, 3))) == expected


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_kkt_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 1000, 32)) * 1.0
    candidates = enumerate_size_combinations(32, 3)
    matrix = (candidates[:, :, None] == np.arange(1, 33)).sum(axis=1)
    repeats = solve_repeat_counts(candidates, histogram)
    gradient = matrix @ (repeats @ matrix - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_least_squares_finds_perfect_packing_that_greedy_misses():
    histogram = {7: 300, 5: 300, 4: 300}
    window_counts = [
        sum(layout.repeats for layout in plan_layouts(histogram, 16, depth))
        for depth in (3, 1)
    ]
    assert window_counts[0] == 300 < window_counts[1]


@settings(max_examples=60, deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 7, 300, 2048]))
def test_planned_layouts_preserve_length_histogram(data, window):
    histogram = data.draw(
        st.dictionaries(
            st.integers(1, window), st.integers(1, 5) | st.integers(1, 10**12)
        )
    )
    planned_counts = Counter()
    for layout in plan_layouts(histogram, window, depth=3):
        assert 0 < layout.used <= window and layout.repeats > 0
        for length, count in layout.contents:
            planned_counts[length] += count * layout.repeats
    assert planned_counts == histogram


def make_pieces_df(spark, count, length_expr):
    base_df = spark.range(count).selectExpr(
        "id", "0L AS start", f"{length_expr} AS length"
    )
    return base_df.selectExpr("*", "binary(repeat('abcd', length)) AS token_ids")


def test_packs_tightly_with_skewed_lengths_duplicate_rows_and_column_name_collisions(
    spark,
):
    pieces_df = make_pieces_df(
        spark, 6000, "IF(id % 3 = 0, 700, 1 + pmod(hash(id), 1500))"
    ).drop("id")
    pieces_df = pieces_df.selectExpr(
        "*", "'mine' AS lane", "'mine' AS piece", "'old' AS offset"
    )
    packed = pack_pieces(pieces_df).collect()
    assert sum(row.start == 0 for row in packed) == 6000
    assert {(row.lane, row.piece) for row in packed} == {("mine", "mine")}
    sequence_lengths = check_sequence_lengths(packed, 2048)
    assert sequence_lengths.total() >= 0.98 * 2048 * len(sequence_lengths)
    assert pack_pieces(pieces_df.limit(0)).isEmpty()


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, 500, "100 * (1 + id % 20)")
    assert sorted(pack_pieces(pieces_df).collect()) == sorted(
        pack_pieces(pieces_df.repartition(3)).collect()
    )


def test_packs_heavily_duplicated_row(spark):
    packed = pack_pieces(make_pieces_df(spark, 20_480, "1").drop("id")).collect()
    assert list(check_sequence_lengths(packed, 2048).values()) == [2048] * 10


@pytest.mark.parametrize(
    "max_padding, rows, sequences", [(0.01, 100 + 53, 54), (1, 100, 100)]
)
def test_splits_pieces_only_when_padding_exceeds_limit(
    spark, max_padding, rows, sequences
):
    packed = pack_pieces(
        make_pieces_df(spark, 100, 1100), max_padding=max_padding
    ).collect()
    assert (len(packed), len(check_sequence_lengths(packed, 2048))) == (rows, sequences)
    assert all(
        row.token_ids == b"abcd" * row.length and row.start in (0, 1100 - row.length)
        for row in packed
    )


@pytest.mark.parametrize("length", ["0", "2049", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 2048"):
        pack_pieces(make_pieces_df(spark, 1, length))


@pytest.mark.parametrize("max_padding", [0, 1])
def test_documents_can_be_reconstructed_from_sequences(
    spark, tokenizer_dir, max_padding
):
    path = tokenizer_dir / "byte_bpe_50k.json"
    window = 128
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * (window - 1),
        " a" * window,
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    pieces_df = chunk_documents(documents(spark, texts), BytePairCodec(path), 1, window)
    packed_df = materialize(pack_pieces(pieces_df, window, max_padding=max_padding))
    pieces = packed_df.orderBy("start").collect()
    sequences = {}
    sequence_lengths = check_sequence_lengths(pieces, window)
    for row in assemble_sequences(packed_df, pad_id=258, window=window).collect():
        sequences[row.sequence_id] = ids = np.frombuffer(
            row.token_ids, TOKEN_DTYPE
        ).tolist()
        assert row.n_tokens == sequence_lengths[row.sequence_id] and ids[
            row.n_tokens :
        ] == [258] * (window - row.n_tokens)
    reconstructed = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert reconstructed == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
