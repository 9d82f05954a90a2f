"""Entry points that run each operator on a directory of tables, configured for a full run.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, expr, length, lit, regexp_extract

from matchlake.llm import bm25, bpe, neighbours, packing, urls
from matchlake.llm.labels import in_fold
from matchlake.llm.language import fit_language_model
from matchlake.llm.main_text import extract_main_text
from matchlake.llm.near_duplicates import cluster_near_duplicates
from matchlake.llm.quality import QualityModel, fit_quality_model
from matchlake.llm.toxicity import ConstantModel, ToxicityModel, fit_toxicity_model
from matchlake.session import repartition_if_needed

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
# The (fold, number of folds) held out from each model's training data to evaluate its accuracy.
QUALITY_HELD_OUT = (0, 5)
TOXICITY_HELD_OUT = (2, 4)
LANGUAGE_HELD_OUT = (1, 3)
# Rows whose id is a multiple of this value are used as search queries.
QUERY_ID_MODULUS = 100
END_OF_DOCUMENT_ID = 1

CURATED_URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)
# Keywords that indicate gambling, adult, pharmacy and advertising hosts.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def _load_codec(filename: str, tokenizer_dir: str | None) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
    )


def _read_training_labels(
    spark: SparkSession,
    data_dir: str,
    label_column: str,
    held_out_fold: tuple[int, int],
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~in_fold(*held_out_fold)).select(
        "doc_id", col(label_column).alias("label")
    )


def _scores_to_predictions(
    scores: DataFrame, held_out_fold: tuple[int, int]
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        in_fold(*held_out_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _is_query(id_column: str) -> Column:
    return col(id_column) % QUERY_ID_MODULUS == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality_model(
        read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT),
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str
) -> ToxicityModel | ConstantModel:
    return fit_toxicity_model(
        read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, and whether its label was held out."""
    score = train_quality_model(spark, data_dir).score()
    return _scores_to_predictions(
        read_documents(spark, data_dir).select("doc_id", score.alias("score")),
        QUALITY_HELD_OUT,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether its label was held out."""
    score = train_toxicity_model(spark, data_dir).score()
    return _scores_to_predictions(
        read_documents(spark, data_dir).select("doc_id", score.alias("score")),
        TOXICITY_HELD_OUT,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and all detected languages, in descending order of proportion."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_HELD_OUT)
    prediction = fit_language_model(docs.filter(~is_held_out)).identify()
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "array_join(found.mixture.lang, ' ') AS mixture",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    tokens = bpe.round_trip(
        read_documents(spark, data_dir), _load_codec("word_bpe_49k.json", tokenizer_dir)
    )
    return tokens.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = packing.chunk_documents(
        docs, _load_codec("byte_bpe_50k.json", tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(pieces).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing manifest for all documents."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (``url``, ``blocked``) for the pages that can be labelled.

    A page is labelled as blocked if its host contains an unwanted keyword, or if its document is labelled toxic
    or low quality. The last number in the URL path is that document's ``doc_id``.
    """
    doc_id = regexp_extract(
        urls.extract_path("url"), r"(?<!\d)(\d++)\D*+$", 1
    ).try_cast("long")
    has_unwanted_host = arrays_overlap(
        urls.tokenize_url("url"), lit([f"host:{word}" for word in UNWANTED_HOST_WORDS])
    )
    doc_labels = labels.groupBy("doc_id").agg(
        expr("bool_or(toxic = 1 OR quality = 0) AS rejected")
    )
    labelled_pages = pages.select("url", doc_id.alias("doc_id")).join(
        doc_labels, "doc_id", "left"
    )
    return labelled_pages.select(
        "url", (has_unwanted_host | col("rejected")).alias("blocked")
    ).dropna()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching curated or mined rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = urls.mine_rules(
        label_urls(pages, read_table(spark, data_dir, "labels"))
    )
    return urls.classify_urls(
        pages, urls.create_curated_rules(spark, CURATED_URL_RULES), mined_rules
    ).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = repartition_if_needed(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of every 100th document, including self-matches."""
    docs = read_documents(spark, data_dir)
    return bm25.search(
        bm25.build_index(docs),
        docs.filter(_is_query("doc_id")).selectExpr("doc_id AS query_id", "text"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th vector, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(_is_query("vec_id")).selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return neighbours.build_index(embeddings).search(queries)


COMMANDS = (
    page_texts,
    url_verdicts,
    document_languages,
    quality_scores,
    toxicity_scores,
    near_duplicate_classes,
    similar_documents,
    nearest_embeddings,
    token_digests,
    packed_pieces,
)
