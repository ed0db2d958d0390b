"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept and is written
before the next one starts, so a run that breaks off loses one stage at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import line_dedup, mixing, packing, queries, similar_texts, toxicity
from visitflow.session import fresh_folder


def _whole_row(docs: DataFrame) -> Column:
    """All columns but the text in one, so that none clashes with a stage's own."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")


def remove_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.remove_toxic(docs, queries.toxicity_model(spark, data_dir))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that stand in an earlier document, and documents of
    which nothing is left."""
    kept = line_dedup.remove_repeated_lines(docs.select("doc_id", "text", _whole_row(docs)))
    return kept.where("lines_removed = 0 or text <> ''").select(*["text" if c == "text" else f"_row.`{c}`" for c in docs.columns])


def remove_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar_texts.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source towards its share."""
    mixed = mixing.mix_sources(docs.select("doc_id", "text", "source", _whole_row(docs)))
    return mixing.repeat_rows(mixed).select(*["text" if c == "text" else f"_row.`{c}`" for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_similar_documents),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_folder(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
