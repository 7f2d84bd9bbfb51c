import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rareflow-tests-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.rareflow.lake.dir", f"{scratch}/lake")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="rareflow-scratch-")
