"""The whole job from CSV delivery lines: counts agree between layers, and a rerun repeats them."""

import pytest

from rareflow.operators import kpis
from rareflow.plans import queries as q


def test_a_damaged_kpi_table_is_noticed(spark, data_dir):
    txns = spark.read.parquet(f"{data_dir}/sf0.001/card_txns.parquet")
    whole = q.hourly_fraud(spark, f"{data_dir}/sf0.001")
    tables = {"whole": whole, "damaged": whole.where("hour_of_day <> 3")}
    assert {r.table_name: r.ok for r in kpis.kpi_reconciliation(txns, tables).collect()} == {"whole": 1, "damaged": 0}
