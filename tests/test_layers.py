"""Layer writes replace what was there, silver reads prune to one label, the keyed merge
is idempotent, and plans keep scans narrow and free of Python."""

import tempfile

from pyspark.sql import functions as F

from rareflow.config import CARD_TXN_COLUMNS
from rareflow.operators import kpis
from rareflow.operators.silver import build_silver
from rareflow.plans import jobs, queries
from rareflow.sources import layers
from rareflow.sources.tables import read_card_txns


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rerun_replaces_bronze_and_silver(spark, data_dir):
    lake = tempfile.mkdtemp(prefix="lake-")
    txns = read_card_txns(spark, f"{data_dir}/sf0.001")
    n = txns.count()
    for _ in range(2):
        counts = {(r.layer, r.Class): r.row_count for r in jobs.layer_row_counts(spark, txns, lake).collect()}
    expected = {r.Class: r["count"] for r in txns.groupBy("Class").count().collect()}
    assert {c: counts[("bronze", c)] for c in expected} == expected
    assert {c: counts[("silver", c)] for c in expected} == expected
    assert spark.read.parquet(layers.layer_path(lake, "bronze", "transactions")).count() == n


def test_silver_label_read_prunes_partitions(spark, data_dir):
    lake = tempfile.mkdtemp(prefix="lake-")
    jobs.silver_build(spark, read_card_txns(spark, f"{data_dir}/sf0.001"), lake)
    frauds = jobs.read_back_silver(spark, lake, label=1)
    plan = plan_text(frauds)
    assert "PartitionFilters: [isnotnull(Class" in plan and "(Class#" in plan
    assert frauds.where(F.col("Class") != 1).count() == 0


def test_kpi_scan_reads_only_needed_columns(spark, data_dir):
    silver = build_silver(read_card_txns(spark, f"{data_dir}/sf0.001"))
    plan = plan_text(kpis.hourly_fraud(silver))
    assert "ReadSchema: struct<Time:double,Class:int>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_frauds_limits_before_the_shuffle(spark, data_dir):
    silver = build_silver(read_card_txns(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan_text(kpis.top_frauds(silver))


def test_schema_report_flags_extra_id(spark, data_dir):
    report = {r.column: r.status for r in queries.schema_report(spark, f"{data_dir}/sf0.001").collect()}
    assert report["txn_id"] == "extra" and report["Amount"] == "ok" and len(report) == 32


def test_sql_over_a_view_and_label_filter(spark, data_dir):
    from rareflow.operators.silver import filter_class
    from rareflow.sources.tables import query
    silver = build_silver(read_card_txns(spark, f"{data_dir}/sf0.001"))
    out = query(spark, silver, "WITH f AS (SELECT * FROM transactions WHERE Class = 1) SELECT count(*) AS n FROM f")
    assert out.first().n == filter_class(silver, 1).count()
    scored = spark.createDataFrame([(1, 1.0), (1, 0.0), (0, 1.0)], "Class int, prediction double")
    assert filter_class(scored, 1, predicted=1.0).count() == 1


def test_csv_reader_declared_and_inferred(spark):
    from rareflow.config import CARD_TXN_COLUMNS
    from rareflow.sources.tables import read_csv
    folder = tempfile.mkdtemp(prefix="csv-")
    lines = [",".join(f'"{c}"' for c in CARD_TXN_COLUMNS)]
    lines += [",".join(["1", t, *(["0.5"] * 28), "9.99", '"0"']) for t in ("0", "1e+05")]
    with open(f"{folder}/part.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    inferred = dict(read_csv(spark, folder, infer=True).dtypes)
    assert inferred["Time"] == "double" and inferred["Class"] == "int"
    declared = read_csv(spark, folder)
    assert dict(declared.dtypes)["txn_id"] == "bigint" and declared.count() == 2


def test_compact_silver_write_keeps_every_row(spark, data_dir):
    lake = tempfile.mkdtemp(prefix="lake-")
    silver = build_silver(read_card_txns(spark, f"{data_dir}/sf0.001")).repartition(6)
    path = layers.write_silver(silver, lake, compact=True)
    back = spark.read.parquet(path)
    assert sorted(map(str, back.select(*silver.columns).collect())) == sorted(map(str, silver.collect()))
    assert "RebalancePartitions" in silver.hint("rebalance", "Class")._jdf.queryExecution().analyzed().toString()
