"""The bronze, silver and gold layers: Parquet folders under a lake root.

Every write replaces the previous contents of its table, so a rerun never adds to it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def layer_path(root: str, layer: str, name: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{layer}"
    return f"{base}/{name}" if name else base


def with_ingestion_timestamp(df: DataFrame, at=None, column: str = "ingestion_timestamp") -> DataFrame:
    """Add an audit timestamp: the query's start time (one constant per query) or `at`."""
    stamp: Column = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, stamp)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bronze(df: DataFrame, root: str, at=None, name: str = "transactions") -> str:
    """Stamp rows with the ingestion time and overwrite the bronze table; returns its path."""
    path = layer_path(root, "bronze", name)
    write_table(with_ingestion_timestamp(df, at), path)
    return path


def write_silver(df: DataFrame, root: str, by: str = "Class", name: str = "transactions",
                 compact: bool = False) -> str:
    """Overwrite the silver table, one folder per label value.

    By default rows are not moved before the write: labels are heavily skewed, so
    partitioning by the label would give one task nearly everything. Each task writes the
    labels it holds, which leaves one small file per task in the rare label's folder. With
    ``compact=True`` a rebalance by label lets adaptive execution split the large label into
    advisory-size pieces and merge the small ones, at the cost of one shuffle.
    """
    path = layer_path(root, "silver", name)
    write_table(df.hint("rebalance", by) if compact else df, path, partition_by=(by,))
    return path


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer, name))


def read_silver(spark: SparkSession, root: str, label: int | None = None, name: str = "transactions",
                columns: tuple[str, ...] | None = None) -> DataFrame:
    """Scan silver; the label comes back from the folder names. A label filter prunes the
    scan to that label's folder. With `columns`, they are returned in that order."""
    df = read_layer(spark, root, "silver", name)
    if label is not None:
        df = df.where(F.col("Class") == F.lit(label))
    if columns:
        df = df.select(*columns)
    return df


def write_gold(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Overwrite one gold folder per named table; returns the paths."""
    paths = {}
    for name, df in tables.items():
        paths[name] = layer_path(root, "gold", name)
        write_table(df, paths[name])
    return paths


def read_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_layer(spark, root, "gold", name)


def export_csv(tables: Mapping[str, tuple[DataFrame, list]], root: str) -> dict[str, str]:
    """Write each small report table as one CSV file with a header, rows sorted by the given
    keys (a leading "-" sorts descending). Reports are aggregates of a few dozen rows, so
    one writer task each is enough."""
    paths = {}
    for name, (df, keys) in tables.items():
        paths[name] = layer_path(root, "exports", name)
        order = [F.desc(k[1:]) if k.startswith("-") else F.asc_nulls_first(k) for k in keys]
        (df.coalesce(1).sortWithinPartitions(*order).write.mode("overwrite")
         .option("header", True).csv(paths[name]))
    return paths


def count_by(df: DataFrame, label: str, **constants) -> DataFrame:
    """Rows per value of `label`, NULL its own group, with constant columns in front."""
    out = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    return out.select(*[F.lit(v).alias(k) for k, v in constants.items()], label, "row_count")


def verify_layers(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Read each written table back and count its rows: (table_name, row_count)."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, path in tables.items()]
    return reduce(DataFrame.unionByName, parts)
