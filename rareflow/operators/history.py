"""Version chains: every state that a delivered transaction has been in.

A transaction's lines are ordered by file and line number. Its first line opens version 1, and
each line whose values differ from those of the line before it opens the next.

Lines are compared within their file first. What goes on from file to file is one row per
transaction and file, so that a transaction that is sent again and again is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareflow.config import TXN_COLUMNS
from rareflow.sources import versions

HISTORY_COLUMNS = ("txn_id", "version", *TXN_COLUMNS, "from_file", "from_line", "to_file", "to_line", "is_current")


def version_chains(lines: DataFrame) -> DataFrame:
    """One row per version (HISTORY_COLUMNS) from typed lines with file_name and line_no.

    NULL equals NULL and NaN equals NaN. A line given twice counts once.
    """
    rows = lines.select("txn_id", "file_name", "line_no", F.struct(*TXN_COLUMNS).alias("now"))
    rows = rows.groupBy("txn_id", "file_name", "line_no").agg(F.first("now").alias("now"))
    in_file = Window.partitionBy("txn_id", "file_name").orderBy("line_no")
    changes = (rows.withColumn("before", F.lag("now").over(in_file))
               .where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before"))).drop("before")
               .withColumn("place", F.row_number().over(in_file)))
    # A file's first line of a transaction opens a version unless the file before ended alike.
    files = changes.groupBy("txn_id", "file_name").agg(
        F.count("*").alias("n"), F.min_by("now", "line_no").alias("first"), F.max_by("now", "line_no").alias("last"))
    by_file = Window.partitionBy("txn_id").orderBy("file_name")
    files = files.withColumn("same", F.col("first").eqNullSafe(F.lag("last").over(by_file)).cast("int"))
    earlier = F.sum(F.col("n") - F.col("same")).over(by_file.rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("txn_id", "file_name", "same", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    opened = (changes.join(files, ["txn_id", "file_name"]).where("place > same")
              .select("txn_id", (F.col("earlier") + F.col("place") - F.col("same")).cast("int").alias("version"), "now.*",
                      F.col("file_name").alias("from_file"), F.col("line_no").alias("from_line")))
    closing = opened.select("txn_id", (F.col("version") - 1).alias("version"), F.col("from_file").alias("to_file"),
                            F.col("from_line").alias("to_line"))
    return (opened.join(closing, ["txn_id", "version"], "left")
            .withColumn("is_current", F.col("to_file").isNull().cast("int")).select(*HISTORY_COLUMNS))


def add_deliveries(spark: SparkSession, lines: DataFrame, table: str, buckets: int = 64) -> int:
    """Add the valid lines of delivery files to a history table, closing the versions that they
    replace; returns the table's new version.

    Files are added in the order of their names, one by one or several at once. Adding a file
    again changes nothing.
    """
    columns = ["txn_id", *TXN_COLUMNS, "file_name", "line_no"]

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        new = new.select(*columns)
        if stored is None:
            return version_chains(new)
        opened = stored.withColumnsRenamed({"from_file": "file_name", "from_line": "line_no"}).select(*columns)
        return version_chains(opened.union(new))

    return versions.update_keyed(spark, table, lines, "txn_id", merge, buckets)


def as_of(history: DataFrame, file_name: str) -> DataFrame:
    """The versions that were current once the files up to `file_name` had been delivered."""
    return history.where((F.col("from_file") <= file_name) & (F.col("to_file").isNull() | (F.col("to_file") > file_name)))
