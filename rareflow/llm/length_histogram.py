"""Token counts of a corpus as an exact histogram of encoded lengths.

Documents are aggregated by their number of tokens. Running sums over the histogram, which
has a row per length that occurs, then answer totals, quantiles and truncated totals for
every context limit without touching a document again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareflow.llm.batches import map_slices
from rareflow.llm.token_ids import word_tokenizer


def encoded_lengths(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """(length) per row; a null text has none of its own and counts as 0 tokens."""

    def make():
        tokenizer = word_tokenizer(tokenizer_path)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = tokenizer.encode(batch.column(0))
            return pa.RecordBatch.from_arrays([pa.array([len(x) // 4 for x in ids], pa.int64())], names=["length"])

        return step

    return map_slices(docs.select(F.col(text_col).cast("string")), make, "length bigint")


def length_histogram(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """One row per length that occurs, read as a context limit of so many tokens:
    length; documents, documents_longer (beyond the limit), quantile (share of documents
    within it), tokens (of documents of this length), tokens_truncated (of all documents
    when cut at the limit), tokens_total.

    For a limit between two lengths a < limit < b that occur, the truncated total is that
    at a plus (limit - a) * documents_longer at a. Null and empty texts count as length 0,
    repeated rows as often as they occur; an empty table gives no rows.
    """
    histogram = encoded_lengths(docs, tokenizer_path, text_col).groupBy("length").agg(
        F.count("*").alias("documents"))
    # One row per length: the window never sees documents.
    upto = Window.orderBy("length")
    every = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("documents")
    # What follows a row is the total without the running sum, which is kept from row to row.
    longer = F.sum("documents").over(every) - F.sum("documents").over(upto)
    return histogram.select(
        "length", "documents", longer.alias("documents_longer"),
        (F.sum("documents").over(upto) / F.sum("documents").over(every)).alias("quantile"),
        tokens.alias("tokens"), (F.sum(tokens).over(upto) + F.col("length") * longer).alias("tokens_truncated"),
        F.sum(tokens).over(every).alias("tokens_total"))
