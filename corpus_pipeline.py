"""From raw documents to packed training sequences, one operation after another.

Each stage takes (spark, docs, folder) and works on all that the stage before it has kept.
Its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareflow.llm import jaccard_join, line_dedup, packing, passages, quality_rules
from rareflow.llm.queries import tokenizer_file
from rareflow.sources.lake import lake_root
from rareflow.sources.tables import read_table


def _as_documents(docs: DataFrame) -> DataFrame:
    """Texts that an operation has shortened, without those that it left no word of."""
    return docs.where(F.col("text").rlike(quality_rules.WORD)).withColumn("n_chars", F.length("text").cast("bigint"))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with only the first of similar lines left."""
    return _as_documents(line_dedup.drop_repeated_lines(docs))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.keep_one(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that an earlier document has too."""
    return _as_documents(passages.drop_repeated_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 4,096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality_rules", quality), ("line_dedup", lines), ("jaccard_join", near_copies),
          ("passage_dedup", repeated_passages), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each stage returned stays in a new
    folder of the lake."""
    out = f"{lake_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, folder, "documents")
    for k, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}-{name}")
        docs = spark.read.parquet(f"{out}/{k}-{name}")
    return docs
