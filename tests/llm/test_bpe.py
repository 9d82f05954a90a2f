import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from matchlake.llm.bpe import TOKEN_DTYPE, BytePairCodec, decode, encode, round_trip
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Fragments that exercise normalization and token boundary edge cases when concatenated.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
    ),
    *(
        "a",
        "aaaaa",
        "Z",
        "the",
        "é",
        "e\u0301",
        "Σ",
        "İ",
        "ß",
        "日本",
        "😀",
        "1",
        "23",
        "×",
        "=\u0338",
    ),
    *("'s", "'LL", "'", ".", "!!", "<", "|", "<|endoftext|>", "<|startoftext|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    path = tokenizer_dir / request.param
    return BytePairCodec(path), Tokenizer.from_file(str(path))


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_encode_matches_reference_tokenizer(both, texts):
    codec, reference = both
    ids, offsets = codec.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(49_400, 50_300), max_size=8))
def test_decode_matches_reference_tokenizer(both, ids):
    codec, reference = both
    decoded = codec.decode(np.array(ids, TOKEN_DTYPE), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


def test_round_trip_matches_reference_on_edge_cases_and_duplicate_rows(spark, both):
    (codec, reference), texts = both, [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, lang="cc") for seed in range(20)),
    ]
    docs_df = documents(spark, texts).withColumns(
        {"token_ids": lit(1), "n_tokens": lit("other")}
    )
    results = collect_tuples(round_trip(docs_df.union(docs_df), codec))
    assert len(results) == 2 * len(texts)
    for doc_id, n_tokens, ids, decoded in results:
        expected = reference.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, TOKEN_DTYPE).tolist() == expected and n_tokens == len(
            expected
        )
        assert decoded == reference.decode(expected, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(spark, tokenizer_dir):
    codec = BytePairCodec(tokenizer_dir / "byte_bpe_50k.json")
    docs_df = documents(spark, EDGE_CASE_TEXTS + FRAGMENTS)
    assert collect_tuples(decode(encode(docs_df, codec), codec)) == collect_tuples(
        docs_df.fillna("")
    )
    assert collect_tuples(
        decode(spark.sql("SELECT NULL AS doc_id, binary(NULL) AS token_ids"), codec)
    ) == [(None, "")]
    assert encode(docs_df.limit(0), codec).isEmpty()


def test_rejects_unsupported_tokenizer(tokenizer_dir, tmp_path):
    config = json.loads(
        (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="supported kind"):
        BytePairCodec(tmp_path / "other.json")
