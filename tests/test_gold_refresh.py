"""KPIs refreshed by what each delivery changes against full rebuilds."""

import pytest
from rareflow.plans import gold_refresh, queries


def test_no_files(spark, scratch_dir):
    lines = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    gold_refresh.refresh_all(spark, lines, f"{scratch_dir}/no-gold")
    assert gold_refresh.rates_by_version(spark, f"{scratch_dir}/no-gold").count() == 0
