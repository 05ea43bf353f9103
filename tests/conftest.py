import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01 and sf0.1 (and optionally odd).
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def oracle_dirs() -> list[str]:
    """Scales the result tests compare on: sf0.01 and, when present, the odd copy."""
    dirs = [data_dir("sf0.01")]
    odd = data_dir("odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .appName("fieldledger-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Outputs of this test run go to a private folder of its own.
    session.conf.set("spark.fieldledger.workspace", tempfile.mkdtemp(prefix="fl-test-"))
    yield session
