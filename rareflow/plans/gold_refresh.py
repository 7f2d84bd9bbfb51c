"""Gold KPIs kept up to date delivery by delivery, each refresh published as a version.

A delivery adds transactions and corrects earlier ones. A refresh finds the rows that each file
adds and the rows they replace, and changes the stored counts (`kpis.amount_counts`) by the
difference; the KPI tables are computed from the counts. Files that arrive together are taken in
together, so the number of Spark jobs doesn't depend on the number of files; each has its version.

Nothing is current before a version's record is written. A refresh that was cut off leaves
folders that no record names. If it took in several files, the next one finishes its versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareflow.operators import kpis, merge
from rareflow.operators.silver import with_features
from rareflow.sources import csv_lines, versions

#: Keys of the KPI tables that report a fraud rate.
RATE_TABLES = {"hourly_fraud": "hour_of_day", "daily_fraud": "day_number", "amount_buckets": "amount_bucket",
               "night_vs_day": "time_of_day"}
DELIVERIES = "version int, file_name string, transactions int"


def _features(txns: DataFrame) -> DataFrame:
    return with_features(txns.withColumn("Time", F.nanvl("Time", F.lit(None).cast("double"))))


def changes(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The transactions that are current in some version: `version` is the one that a row came with
    (0 if it was stored) and `replaced` the one that another row took its place in, if any. `rows`
    have their version. A row older than the current one changes nothing."""
    both = merge.latest_per_key(rows.withColumn("_of", F.struct("txn_id", "version")), "_of").drop("_of")
    if stored is not None:
        both = both.unionByName(stored.join(both.select("txn_id"), "txn_id", "left_semi").withColumn("version", F.lit(0)))
    upto, place = Window.partitionBy("txn_id").orderBy("version"), F.struct("file_name", "line_no")
    current = both.withColumn("_latest", F.max(place).over(upto)).where(place == F.col("_latest")).drop("_latest")
    return current.withColumn("replaced", F.lead("version").over(upto))


def _every_version(spans: DataFrame) -> DataFrame:
    """Rows that hold from `version` to `until`, once per version."""
    return spans.withColumn("version", F.explode(F.sequence("version", "until"))).drop("until")


def count_spans(before: DataFrame | None, changed: DataFrame, first: int, last: int) -> DataFrame:
    """Amount counts, each with the versions `version` to `until` that it holds for."""
    came = changed.where("version > 0").withColumn("txns", F.lit(1))
    left = changed.where("replaced is not null").withColumns({"version": F.col("replaced"), "txns": F.lit(-1)})
    steps = kpis.amount_counts(_features(came.unionByName(left)), "txns", ["version"])
    if before is not None:
        steps = kpis.amount_counts(steps.unionByName(before.withColumn("version", F.lit(first))), "txns", ["version"])
    upto = Window.partitionBy(*kpis.AMOUNT_COUNT_KEYS).orderBy("version")
    return steps.withColumns({"txns": F.sum("txns").over(upto), "until": F.coalesce(
        F.lead("version").over(upto) - 1, F.lit(last))}).where("txns <> 0")


def top_frauds(stored: DataFrame | None, changed: DataFrame, first: int, last: int) -> DataFrame:
    """The highest frauds of every version."""
    until = F.coalesce(F.col("replaced") - 1, F.lit(last))
    frauds = changed.where("Class = 1").withColumns({"version": F.greatest("version", F.lit(first)), "until": until})
    if stored is not None:
        same = stored.where("Class = 1").join(changed.select("txn_id"), "txn_id", "left_anti")
        frauds = frauds.drop("replaced").unionByName(same.withColumns({"version": F.lit(first), "until": F.lit(last)}))
    return kpis.top_frauds(_every_version(_features(frauds.where("version <= until"))), by=["version"])


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The delivered files in the order of their versions."""
    known = versions.versions(spark, root)
    if not known:
        return spark.createDataFrame([], DELIVERIES)
    return spark.read.parquet(versions.read_version(spark, root)["deliveries"]).where(F.col("version") <= known[-1])


def _taken_in(spark: SparkSession, root: str) -> tuple[list, list[str]]:
    """The delivered files whose transactions and counts are stored, and the names of those that
    have a version but belong to a refresh that was cut off."""
    done = deliveries(spark, root).orderBy("version").collect()  # a row per delivered file
    ready = max((v for v, record in versions.read_versions(spark, root).items() if "amount_counts" in record), default=0)
    return done[:ready], [r.file_name for r in done[ready:]]


def refresh_files(spark: SparkSession, rows: DataFrame, names: list[str], root: str, buckets: int = 64) -> None:
    """Take in the valid rows of new delivery files, in the order of `names`, and publish the KPI
    tables after each file as a version. Transactions are kept in as many buckets as the first
    refresh says."""
    done, begun = _taken_in(spark, root)
    if names[:len(begun)] != begun:
        raise RuntimeError(f"a refresh of {root} was cut off: take in {begun} first")
    first, last = len(done) + 1, len(done) + len(names)
    now = versions.read_version(spark, root, len(done)) if done else {}
    base, table, out = (done[-1].transactions if done else 0), f"{root}/transactions", f"{root}/data/{uuid.uuid4().hex}"

    def write(name: str, df: DataFrame, *by: str) -> DataFrame:
        df.write.partitionBy(*by).parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    numbers = spark.createDataFrame(list(zip(names, range(first, last + 1))), "file_name string, version int")
    stored = versions.read_keyed(spark, table, base).select(*merge.MERGED_COLUMNS) if base else None
    numbered = rows.select(*merge.MERGED_COLUMNS).join(F.broadcast(numbers), "file_name")
    changed = write("changes", changes(stored, numbered))
    merged = merge.upsert(spark, changed.where("version > 0"), table, buckets=buckets, base=base)
    spans = write("count_spans", count_spans(spark.read.parquet(now["amount_counts"]) if now else None, changed, first, last))
    write("amount_counts", spans.where(F.col("until") == last).select(*kpis.AMOUNT_COUNT_KEYS, "txns"))
    counts = _every_version(spans)
    tables = {**kpis.counted_tables(counts, ["version"]), "top_frauds": top_frauds(stored, changed, first, last)}
    for name, df in tables.items():
        write(name, df, "version")
    held = {r.version: r.frauds for r in counts.groupBy("version").agg(F.count_if(F.col("Class") == 1).alias("frauds")).collect()}
    if len(held) < len(names) or not all(held.values()):  # versions without rows have no folder
        for name, df in tables.items():
            write(f"none/{name}", df.drop("version").limit(0))
    files = [*map(tuple, done), *((first + k, name, merged) for k, name in enumerate(names))]
    write("deliveries", spark.createDataFrame(files, DELIVERIES).coalesce(1))
    for version in range(first + len(begun), last + 1):
        folders = {name: f"{out}/{name}/version={version}" if held.get(version, 0) or (
            version in held and name != "top_frauds") else f"{out}/none/{name}" for name in tables}
        folders["deliveries"] = f"{out}/deliveries"
        if version == last:  # what the next refresh starts from
            folders["amount_counts"] = f"{out}/amount_counts"
        versions.publish(spark, root, folders, after=version - 1)


def refresh(spark: SparkSession, rows: DataFrame, file_name: str, root: str, buckets: int = 64) -> int:
    """Take in one delivery file and return its version. A file that was taken in before changes
    nothing."""
    done = {r.file_name: r.version for r in deliveries(spark, root).collect()}
    if file_name not in done:
        refresh_files(spark, rows, [file_name], root, buckets)
    return done.get(file_name, len(done) + 1)


def refresh_all(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Take in the new ones of delivery files given as lines (file_name, line_no, line), in the
    order of their names. Lines are parsed once."""
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]  # a row per file
    done, begun = _taken_in(spark, root)
    known = {r.file_name for r in done}.union(begun)
    names = [*begun, *(n for n in names if n not in known)]
    if not names:
        return
    new = lines.join(F.broadcast(spark.createDataFrame([(n,) for n in names], "file_name string")), "file_name", "left_semi")
    valid = csv_lines.valid_rows(csv_lines.judge_lines(new))
    landed = f"{root}/landing/{uuid.uuid4().hex}"
    valid.write.parquet(landed)
    refresh_files(spark, spark.read.schema(valid.schema).parquet(landed), names, root)


def rates_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, frauds and fraud rate of every group of the rate tables in every version."""
    out = None
    done, records = deliveries(spark, root).collect(), versions.read_versions(spark, root)
    for name, key in RATE_TABLES.items():
        folders = {row.version: records[row.version][name] for row in done}
        if not folders:
            continue
        known = spark.createDataFrame([("/".join(folders[r.version].split("/")[-3:]), r.version, r.file_name) for r in done],
                                      "_run string, version int, file_name string")
        run = F.array_join(F.slice(F.split("_metadata.file_path", "/"), -4, 3), "/")
        rows = (spark.read.parquet(*sorted(set(folders.values()))).withColumn("_run", run).join(F.broadcast(known), "_run")
                .select("version", "file_name", F.lit(name).alias("table_name"), F.col(key).cast("string").alias("group_key"),
                        "total_txns", "fraud_count", "fraud_rate_pct"))
        out = rows if out is None else out.unionByName(rows)
    return out if out is not None else spark.createDataFrame([], (
        "version int, file_name string, table_name string, group_key string, total_txns bigint, fraud_count bigint, "
        "fraud_rate_pct double"))
