"""The text operations applied to the tables of one folder, with production settings.

Each function takes (spark, source) and returns a DataFrame over the whole table. Tokenizer
files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareflow.llm import (byte_codec, jaccard_join, length_histogram, line_dedup, packing, piece_codec,
                          quality_rules, rule_ensemble, url_filter, vector_dedup)
from rareflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_filter.judge(read_table(spark, source, "pages"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, source, "documents"))


def token_length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Documents and tokens by encoded length, with totals for every context limit."""
    return length_histogram.length_histogram(
        read_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json"))


def _digests(coded: DataFrame) -> DataFrame:
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return _digests(piece_codec.encode_decode(
        read_table(spark, source, "documents"), tokenizer_file("piece_bpe_32k.model")))


def byte_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the text they decode to."""
    return _digests(byte_codec.encode_decode(
        read_table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json")))


def document_classes(spark: SparkSession, source: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return jaccard_join.similar_documents(read_table(spark, source, "documents"))


def unique_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document with only the first of similar lines left, and how many were taken out."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, dropped="n_dropped")


def vector_classes(spark: SparkSession, source: str) -> DataFrame:
    """Every vector's links and component among all vectors, whatever their labels."""
    return vector_dedup.similar_vectors(read_table(spark, source, "embeddings"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality score from the rule ensemble."""
    return rule_ensemble.score_documents(read_table(spark, source, "documents"), read_table(spark, source, "labels"))
