"""The layered job: raw rows -> bronze -> silver -> gold KPIs -> models -> exports.

Every stage overwrites its own tables, so rerunning a stage, or the whole job, replaces
what the previous run wrote. Stages read their input back from the layer below, which cuts
the lineage between stages.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareflow.config import CARD_TXN_COLUMNS, SILVER_COLUMNS
from rareflow.operators import kpis
from rareflow.operators.silver import build_silver
from rareflow.sources import csv_lines, layers, versions
from rareflow.sources.tables import read_card_txns

log = logging.getLogger(__name__)

GOLD_KPIS = ("fraud_summary", "hourly_fraud", "daily_fraud", "amount_buckets", "night_vs_day",
             "cumulative_fraud", "top_frauds")

#: The gold table that compares both trained models.
COMPARISON = "model_comparison"

# Report tables exported as CSV, with the key their rows are sorted by ("-" for descending).
CSV_REPORTS = {
    "fraud_summary": ["Class"],
    "hourly_fraud": ["hour_of_day"],
    "daily_fraud": ["day_number"],
    "amount_buckets": ["amount_bucket"],
    "night_vs_day": ["time_of_day"],
}


def bronze_stamp(spark: SparkSession, txns: DataFrame, lake: str, at=None) -> DataFrame:
    """Write typed transactions to bronze unchanged plus an ingestion timestamp; read back."""
    path = layers.write_bronze(txns, lake, at)
    out = spark.read.parquet(path)
    log.info("bronze rows: %d", out.count())
    return out


def silver_build(spark: SparkSession, bronze: DataFrame, lake: str) -> DataFrame:
    """Derive silver from bronze rows, write it partitioned by label, and read it back."""
    silver = build_silver(bronze.drop("ingestion_timestamp") if "ingestion_timestamp" in bronze.columns else bronze)
    path = layers.write_silver(silver, lake)
    out = spark.read.parquet(path)
    counts = {r["Class"]: r["row_count"] for r in layers.count_by(out, "Class").collect()}
    log.info("silver rows per label: %s", counts)
    return out


def read_back_silver(spark: SparkSession, lake: str, label: int | None = None) -> DataFrame:
    """Silver read back from the layer, in silver column order (one label's folder only
    when `label` is given)."""
    return layers.read_silver(spark, lake, label, columns=SILVER_COLUMNS)


def gold_kpis(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """The seven gold KPI tables, computed from the silver layer. Silver is scanned once, for
    counts that are stored beside it; top_frauds reads only the label-1 silver folder."""
    counts = layers.layer_path(lake, "silver", "amount_counts")
    layers.write_table(kpis.amount_counts(read_back_silver(spark, lake)), counts)
    return {**kpis.counted_tables(spark.read.parquet(counts)),
            "top_frauds": kpis.top_frauds(read_back_silver(spark, lake, label=1))}


def write_gold_table(spark: SparkSession, df: DataFrame, lake: str, name: str) -> DataFrame:
    """Overwrite one gold table and read it back."""
    path = layers.write_gold({name: df}, lake)[name]
    return spark.read.parquet(path)


def gold_kpi_refresh(spark: SparkSession, lake: str) -> DataFrame:
    """Rebuild the seven gold KPI tables from silver and report their row counts."""
    paths = layers.write_gold(gold_kpis(spark, lake), lake)
    return layers.verify_layers(spark, paths)


def layer_row_counts(spark: SparkSession, txns: DataFrame, lake: str) -> DataFrame:
    """Write bronze and silver, read both back and count rows per label in each."""
    bronze = bronze_stamp(spark, txns, lake)
    silver = silver_build(spark, bronze, lake)
    return (layers.count_by(bronze, "Class", layer="bronze")
            .unionByName(layers.count_by(silver, "Class", layer="silver")))


def export_csv_reports(spark: SparkSession, lake: str, importance: DataFrame) -> DataFrame:
    """Export five gold KPI tables and the forest's importances as CSV with a header;
    one row per file with its row count, read back from the CSV."""
    gold = kpis.counted_tables(kpis.amount_counts(read_back_silver(spark, lake)))
    tables = {name: (gold[name], keys) for name, keys in CSV_REPORTS.items()}
    tables["feature_importance"] = (importance, ["-importance", "feature"])
    paths = layers.export_csv(tables, lake)
    parts = [spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("report"), "row_count") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def land_csv(spark: SparkSession, lines: DataFrame, lake: str) -> dict[str, str]:
    """Write the valid lines of delivery files to bronze, typed and stamped, and the invalid
    ones to the quarantine; returns both paths. Lines are parsed once, and stored as judged."""
    judged = layers.layer_path(lake, "landing", "csv_lines")
    layers.write_table(csv_lines.judge_lines(lines).where(F.col("_kind") == "data"), judged)
    stored = spark.read.parquet(judged)
    quarantine = layers.layer_path(lake, "quarantine", "csv_lines")
    layers.write_table(csv_lines.quarantine_rows(stored), quarantine)
    return {"bronze": layers.write_bronze(csv_lines.valid_rows(stored), lake, name="csv_transactions"),
            "quarantine": quarantine}


def _from_bronze(spark: SparkSession, bronze: DataFrame, lake: str) -> dict[str, str]:
    """Every stage after bronze; returns the paths of the tables written. Without both labels
    on the train side no model is trained, and the models' tables are empty."""
    from rareflow.plans import modelling
    silver_build(spark, bronze, lake)
    paths = layers.write_gold(gold_kpis(spark, lake), lake)
    trained = modelling.train_models(spark, read_back_silver(spark, lake), lake)
    if trained.train.select("Class").distinct().count() == 2:
        predictions = modelling.write_predictions(spark, trained, lake)
        importance = trained.importances(spark)
        comparison = modelling.compare_trained(trained)
    else:
        log.warning("no model trained: the train side lacks a label")
        none = trained.test.select(*modelling.PREDICTION_COLUMNS).limit(0)
        predictions = layers.write_gold({"predictions": none}, lake)["predictions"]
        importance = spark.createDataFrame([], "feature string, importance double")
        comparison = spark.createDataFrame([], "model string, auc_roc double, f1 double, precision double, recall double")
    importance = write_gold_table(spark, importance, lake, "feature_importance")
    write_gold_table(spark, comparison, lake, COMPARISON)
    export_csv_reports(spark, lake, importance)
    return {"silver": layers.layer_path(lake, "silver", "transactions"), **paths, "predictions": predictions,
            "feature_importance": layers.layer_path(lake, "gold", "feature_importance")}


def _publish(spark: SparkSession, tables: dict[str, str], lake: str, published: str | None) -> None:
    """Make a finished run's tables, with the report that compares both models, the current ones."""
    if published:
        versions.publish(spark, published, {**tables, COMPARISON: layers.layer_path(lake, "gold", COMPARISON)})


def run_all(spark: SparkSession, source: str, lake: str, published: str | None = None) -> DataFrame:
    """The whole job over a source folder: bronze, silver, gold KPIs, both models and their
    comparison, gold predictions of the forest on the test side, importances and CSV exports.
    One row per data table with its row count.

    With `published`, a folder of versions (see `rareflow.sources.versions`), the run's tables
    become the current ones there once all are written.
    """
    bronze = bronze_stamp(spark, read_card_txns(spark, source), lake)
    tables = {"bronze": layers.layer_path(lake, "bronze", "transactions"), **_from_bronze(spark, bronze, lake)}
    _publish(spark, tables, lake, published)
    return layers.verify_layers(spark, tables)


# Where a KPI table reports frauds; other tables are counted by label.
FRAUD_COUNTS = {"fraud_summary": "if(Class = 1, total_transactions, 0)", "cumulative_fraud": "hourly_frauds",
                "top_frauds": "1"}


def csv_to_gold(spark: SparkSession, lines: DataFrame, lake: str, published: str | None = None) -> DataFrame:
    """The whole job from the lines of CSV delivery files. One row per data table with its row
    count and the frauds that it holds or reports (NULL where it has none to report). Tables are
    published as by `run_all`."""
    landed = land_csv(spark, lines, lake)
    tables = {**landed, **_from_bronze(spark, spark.read.parquet(landed["bronze"]).select(*CARD_TXN_COLUMNS), lake)}
    _publish(spark, tables, lake, published)

    def frauds(name: str, columns: list[str]):
        if name in ("quarantine", "feature_importance"):
            return F.lit(None).cast("bigint")
        count = FRAUD_COUNTS.get(name, "fraud_count" if "fraud_count" in columns else "if(Class = 1, 1, 0)")
        return F.coalesce(F.sum(F.expr(count)), F.lit(0)).cast("bigint")

    parts = []
    for name, path in tables.items():
        table = spark.read.parquet(path)
        parts.append(table.agg(F.count("*").alias("row_count"), frauds(name, table.columns).alias("frauds"))
                     .select(F.lit(name).alias("table_name"), "row_count", "frauds"))
    return reduce(DataFrame.unionByName, parts)
