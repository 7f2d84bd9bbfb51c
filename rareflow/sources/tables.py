"""Readers of the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rareflow.config import CARD_TXN_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))


def read_card_txns(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions: txn_id, Time, V1..V28, Amount, Class."""
    return read_table(spark, root, "card_txns")


def read_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores given by deployed classifiers: txn_id, model, Class, raw_score, probability,
    prediction, scored_at."""
    return read_table(spark, root, "model_scores")


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines of CSV delivery files: file_name, line_no, line."""
    return read_table(spark, root, "txn_csv_lines")


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = False) -> DataFrame:
    """Read a transaction CSV with a header.

    By default the transaction schema is declared; with ``infer=True`` Spark infers the
    types from the data, which depends on the values present (one ``1e+05`` makes a
    column double).
    """
    reader = spark.read.option("header", True)
    if infer:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema or CARD_TXN_SCHEMA).csv(path)


def query(spark: SparkSession, df: DataFrame, sql: str, view: str = "transactions") -> DataFrame:
    """Expose a DataFrame to SQL under a session view name and run a statement over it
    (CTEs included); Catalyst plans it like the equivalent DataFrame calls."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql)
