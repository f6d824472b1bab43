"""Turn raw documents into training data: clean, deduplicated, free of benchmark items, and encoded.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs. All stages but the
last return the columns of their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm import decontamination, id_joins, line_dedup, ngram_join, quality, sentencepiece_codec
from shipflow.llm.queries import tokenizer_path
from shipflow.session import materialize
from shipflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts are judged like texts without words; repeats stay."""
    return quality.keep_good(docs, quality.train_quality(docs, read_table(spark, data_dir, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share. A document that loses all its lines stays, with an empty text, as does one without a text."""
    kept = line_dedup.drop_shared_lines(docs, counts=False)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, repeated rows among them. Documents without words stay."""
    return ngram_join.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Documents without a text hold none."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return id_joins.without(docs, leaks.select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as vocabulary ids; without a text it has none. Repeated rows are encoded alike."""
    return sentencepiece_codec.encode_documents(docs, tokenizer_path())


STAGES = [
    ("keep good texts", keep_good_texts),
    ("drop shared lines", drop_shared_lines),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
