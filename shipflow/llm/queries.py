"""Corpus jobs over the tables of a data folder; each returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm import (
    decontamination,
    html_text,
    line_dedup,
    ngram_join,
    quality,
    secret_scan,
    sentencepiece_codec,
    sharding,
    toxicity,
    url_filter,
    vector_search,
)
from shipflow.session import new_run_path
from shipflow.sources.tables import read_table

SHARDS = 40
NEIGHBOURS = 10
VECTOR_SCALE = 1024
TOKENIZER_FILE = "piece_bpe_32k.model"

# Sections of sites, by host and path: English sections of example.com only by exception.
SITE_RULES = [
    url_filter.UrlRule("com/", "allow"),
    url_filter.UrlRule("example.com/en/", "block"),
    url_filter.UrlRule("www.example.com/en/", "allow"),
    url_filter.UrlRule("net/es/", "block"),
    url_filter.UrlRule("net/fr/", "block"),
]
# Names of gambling and advertising hosts, for pages that no section rule covers.
SPAM_RULES = [
    url_filter.UrlRule("casino-win.", "block", anchored=False),
    url_filter.UrlRule("free-bets.", "block", anchored=False),
    url_filter.UrlRule("ads-track.", "block", anchored=False),
]


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by host and path rules."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES + SPAM_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar vectors of every hundredth one, by exact inner product."""
    rows = vector_search.whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", VECTOR_SCALE)
    return vector_search.top_k(rows.filter(F.col("vec_id") % 100 == 0), rows, NEIGHBOURS)


def score_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text."""
    docs = read_table(spark, data_dir, "documents")
    weights = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, weights).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    none = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none)


def score_text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document insults."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = toxicity.train_lexicon(docs, read_table(spark, data_dir, "labels"))
    scores = toxicity.score_toxicity(docs, lexicon)
    return scores.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as vocabulary ids, and whether decoding them gives the text back."""
    return sentencepiece_codec.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), checked=True)


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when lines that many documents share are dropped."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of texts that share most of their five-word runs."""
    return ngram_join.link_similar(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article on each web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets. The ledger is new, so every text is read."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = f"{new_run_path(spark, 'secrets')}/ledger"
    found = secret_scan.scan(docs, secret_scan.BASE_RULES + secret_scan.FURTHER_RULES, ledger)
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda span: span["kind"].isin(kinds))
    found_kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans")
    )
