"""End-to-end tests of the queries on the sample tables, with expected results computed independently of matchlake."""

import hashlib
import html
import re
import runpy
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from matchlake.llm import queries
from matchlake.llm.main_text import extract_main_text
from matchlake.sources.scratch import materialize
from tests.compare import collect_dicts, collect_tuples
from tests.llm.test_bm25 import brute_force_bm25
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_packing import check_sequence_lengths
from tests.test_recovery import losing_shuffles

TABLES = ("documents", "labels", "pages", "embeddings")


def table(data_dir, name):
    pdf = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
    return pdf.set_index(pdf.columns[0]).sort_index()


def copy_dataset(source_dir, target_dir, transform):
    for name in TABLES:
        pq.write_table(
            transform(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


@pytest.mark.parametrize(
    "query, label, fold, folds, least_recall",
    [
        (queries.toxicity_scores, "toxic", 2, 4, 0.9),
        (queries.quality_scores, "quality", 0, 5, 0.97),
    ],
)
def test_classifier_recall_on_held_out_labels(
    spark, large_dir, query, label, fold, folds, least_recall
):
    result_pdf = query(spark, large_dir).toPandas().set_index("doc_id")
    assert (
        sorted(result_pdf.index) == list(table(large_dir, "documents").index)
        and result_pdf.score.between(0, 1).all()
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in result_pdf.index
    ]
    held_out_pdf = result_pdf[result_pdf.held_out].join(
        table(large_dir, "labels"), how="inner"
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() >= least_recall


@pytest.mark.parametrize(
    "query, name, column, fold, folds",
    [
        (queries.toxicity_scores, "labels", "toxic", 2, 4),
        (queries.quality_scores, "labels", "quality", 0, 5),
        (queries.document_languages, "documents", "lang", 1, 3),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tiny_dir, tmp_path, query, name, column, fold, folds
):
    def corrupt_labels(table_name, arrow_table):
        if table_name != name:
            return arrow_table
        values = np.array(arrow_table[column].to_pylist())
        is_held_out = [
            zlib.crc32(b"%d" % doc_id) % folds == fold
            for doc_id in arrow_table["doc_id"].to_pylist()
        ]
        wrong_labels = "xx" if column == "lang" else 1 - values
        return arrow_table.set_column(
            arrow_table.column_names.index(column),
            column,
            pa.array(np.where(is_held_out, wrong_labels, values)),
        )

    assert collect_tuples(
        query(spark, copy_dataset(tiny_dir, tmp_path, corrupt_labels))
    ) == collect_tuples(query(spark, tiny_dir))


def test_language_accuracy_on_held_out_documents(spark, small_dir):
    result_pdf = (
        queries.document_languages(spark, small_dir)
        .toPandas()
        .join(table(small_dir, "documents"), on="doc_id")
    )
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.99


def test_near_duplicate_classes(spark, small_dir):
    expected = brute_force_clusters(list(table(small_dir, "documents").text))
    assert collect_tuples(queries.near_duplicate_classes(spark, small_dir)) == expected


def test_token_digests(spark, small_dir, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    expected = []
    for doc_id, text in table(small_dir, "documents").text.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_tuples(queries.token_digests(spark, small_dir)) == expected


def test_packed_pieces(spark, small_dir, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    texts = table(small_dir, "documents").text
    token_ids_by_doc = {
        doc_id: np.array([*reference.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = collect_dicts(queries.packed_pieces(spark, small_dir))
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
    sequence_lengths = check_sequence_lengths(pieces, 2048)
    assert (
        sum(map(len, token_ids_by_doc.values()))
        == sequence_lengths.total()
        >= 0.99 * 2048 * len(sequence_lengths)
    )


def test_url_verdicts_block_unwanted_hosts_without_python_udfs(
    spark, large_dir, monkeypatch
):
    captured_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: captured_dfs.append(self._df) or original_write(self, path),
    )
    captured_dfs.append(queries.url_verdicts(spark, large_dir))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not re.search("Python|Pandas|Arrow", plans)
    unmatched_pdf = captured_dfs[-1].where("rule IS NULL").toPandas()
    is_unwanted = unmatched_pdf.host.str.contains("-")
    is_blocked = unmatched_pdf.verdict == "block"
    assert is_blocked[is_unwanted].all() and is_blocked[~is_unwanted].mean() < 0.01


def test_similar_documents(spark, small_dir):
    docs = list(table(small_dir, "documents").text.items())
    assert collect_tuples(queries.similar_documents(spark, small_dir)) == list(
        brute_force_bm25(docs, docs[::100])
    )


def test_page_texts(spark, large_dir):
    expected = []
    for page_id, url, page_html in table(large_dir, "pages").itertuples():
        blocks = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(queries.page_texts(spark, large_dir)) == expected
    diff_only_results = collect_tuples(
        extract_main_text(
            queries.read_table(spark, large_dir, "pages"), use_markup=False
        )
    )
    assert (
        np.mean(
            [
                actual_row == expected_row[:3]
                for actual_row, expected_row in zip(diff_only_results, expected)
            ]
        )
        >= 0.9
    )


def test_nearest_embeddings(spark, large_dir):
    vectors = np.stack(table(large_dir, "embeddings").embedding).astype(float)
    assert (
        compute_recall(
            collect_tuples(queries.nearest_embeddings(spark, large_dir)),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_each_pipeline_stage_takes_effect(spark, large_dir, tokenizer_dir):
    docs_df = queries.read_documents(spark, large_dir)
    labels_pdf = table(large_dir, "labels")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, large_dir))
        outputs[name] = docs_df.toPandas()
        assert name == "packing" or docs_df.columns == input_columns
    passed_quality = labels_pdf[labels_pdf.index.isin(outputs["quality"].doc_id)]
    passed_toxicity = labels_pdf[labels_pdf.index.isin(outputs["toxicity"].doc_id)]
    assert passed_quality.quality.mean() > 0.99 and passed_toxicity.toxic.mean() < 0.01
    assert len(passed_toxicity.query("quality == 1 and toxic == 0")) > 0.99 * len(
        labels_pdf.query("quality == 1 and toxic == 0")
    )
    assert (
        outputs["near_duplicates"].text.is_unique
        and len(outputs["near_duplicates"]) < outputs["toxicity"].text.nunique()
    )
    assert (
        set(outputs["packing"].doc_id)
        == set(outputs["near_duplicates"].doc_id)
        < set(outputs["toxicity"].doc_id)
    )


@pytest.mark.parametrize("query", [*queries.COMMANDS, corpus_pipeline.run])
@pytest.mark.parametrize("count", [0, 3])
def test_handles_empty_and_all_null_tables(
    spark, tiny_dir, tmp_path, tokenizer_dir, query, count
):
    data_dir = copy_dataset(
        tiny_dir,
        tmp_path,
        lambda _, arrow_table: pa.Table.from_pylist([{}] * count, arrow_table.schema),
    )
    assert len(query(spark, data_dir).collect()) <= count


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.similar_documents,
        queries.token_digests,
        corpus_pipeline.run,
    ],
)
def test_handles_invalid_utf8(spark, tiny_dir, tmp_path, tokenizer_dir, query):
    def corrupt_texts(name, arrow_table):
        """Append a truncated UTF-8 sequence to each document's text."""
        if name != "documents":
            return arrow_table
        texts = pa.array(
            [text.encode() + b" caf\xc3" for text in arrow_table["text"].to_pylist()]
        ).view(pa.string())
        return arrow_table.set_column(1, "text", texts)

    assert query(spark, copy_dataset(tiny_dir, tmp_path, corrupt_texts)).collect()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.packed_pieces, queries.page_texts]
)
def test_lost_shuffle_output_does_not_change_the_result(
    spark, small_dir, tokenizer_dir, settings, query
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = collect_tuples(query(spark, small_dir))
    with losing_shuffles(spark, every_seconds=1.5):
        assert collect_tuples(query(spark, small_dir)) == expected


def test_cli_saves_result(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        [
            "matchlake.llm",
            "document_languages",
            tiny_dir,
            "--save",
            f"{tmp_path}/saved",
        ],
    )
    runpy.run_module("matchlake.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/saved").count() == len(
        table(tiny_dir, "documents")
    )
