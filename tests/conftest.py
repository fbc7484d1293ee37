import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("logtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="logtally-ck-"))
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="logtally-test-")


def records_df(spark, rows):
    """Build record-table rows from (topic, value[, ingest seconds]) tuples."""
    import datetime as dt

    out = []
    for i, r in enumerate(rows):
        topic, value = r[0], r[1]
        ts = r[2] if len(r) > 2 else 1_700_000_000 + i
        out.append((topic, 0, i, None, value, dt.datetime.fromtimestamp(ts, dt.timezone.utc)))
    return spark.createDataFrame(
        out, "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, ingest_ts timestamp"
    )
