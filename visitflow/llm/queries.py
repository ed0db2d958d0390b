"""One function per corpus job: ``(spark, data_dir) -> DataFrame``, over the
whole tables of a folder."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import (
    collocations, language, line_dedup, mixing, packing, secrets, similar_texts, toxicity, url_filter, vector_codes, vector_dedup, vector_search,
)
from visitflow.operators.sizing import broadcast_if_small, materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int):
    """Fold of a document by its id, so that every run holds out the same ones."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_texts.group_similar_texts(_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SparseWeights:
    """Learn from the labelled documents outside the held-out fold."""
    docs = _table(spark, data_dir, "documents").where(_fold(4) != 2).select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where("toxic is not null").select("doc_id", "toxic")
    return toxicity.fit_toxicity(docs, labels)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold in four is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fold in five is held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(_fold(5) != 0))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each without the runs of lines that stand elsewhere before."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are nearly the same."""
    return vector_dedup.link_near_vectors(_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens from all documents."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, as counts and places."""
    return secrets.span_digest(secrets.scan_secrets(_table(spark, data_dir, "documents")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every web page is allowed, by rule or by its look."""
    weights = url_filter.fit_url_filter(url_filter.labelled_urls(spark))
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, weights).select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four bytes for every embedding, with the error that they leave, summed by
    label too, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"), label="label")
    digest = sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    coded = materialize(coded)
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    joined = coded.join(broadcast_if_small(sums, persist=False), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two and three words that stand together by more than chance."""
    return collocations.find_collocations(_table(spark, data_dir, "documents"))
