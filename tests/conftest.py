import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("ledgerflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               # Results must not depend on the session zone; LEDGERFLOW_TEST_TZ checks that.
               .config("spark.sql.session.timeZone", os.environ.get("LEDGERFLOW_TEST_TZ", "UTC"))
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerflow-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
