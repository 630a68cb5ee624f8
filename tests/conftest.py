import pytest
from pyspark.sql import SparkSession

from starfit.operators.lookup import BROADCAST_BYTES_KEY
from starfit.session import build_session
from tests import odd_tables

VIEWFS_MOUNT_KEY = "fs.viewfs.mounttable.lake.link./files"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone far from UTC to expose time zone dependencies."""
    # Hadoop settings only take effect in a new SparkContext.
    if active_session := SparkSession.getActiveSession():
        active_session.stop()
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            f"spark.hadoop.{VIEWFS_MOUNT_KEY}": tmp_path_factory.getbasetemp().as_uri(),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def no_broadcast(spark):
    """Provide a session with broadcast joins disabled to simulate very large inputs."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write(folder, odd_tables.make_edge_case_tables())
    return str(folder)


@pytest.fixture(params=["disk", "mount"])
def address(request, tmp_path_factory):
    """Return a formatter for local paths, or ViewFS URIs that need the session's Hadoop config."""
    if request.param == "disk":
        return str
    return (
        lambda path: f"viewfs://lake/files/{path.relative_to(tmp_path_factory.getbasetemp())}"
    )
