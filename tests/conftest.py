import os

import pytest
from pyspark.sql import SparkSession

from tests import fleet
from wellcycle.operators.ordering import BLOCK_ROWS_CONF_KEY
from wellcycle.operators.sequences import SEGMENT_STEPS_CONF_KEY
from wellcycle.session import configure_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Tests run thousands of tiny plans, which finish before the optimizing JIT compiler would pay off.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # A time zone with daylight saving time exposes any step that treats timezone-naive timestamps as local time.
        .config("spark.sql.session.timeZone", "America/Denver")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return configure_session(session, small_data=True)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-input code paths: split wells into blocks and segments, and disable automatic broadcast joins."""
    configure(
        {
            BLOCK_ROWS_CONF_KEY: 40,
            SEGMENT_STEPS_CONF_KEY: 64,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def odd_tables():
    return fleet.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory, odd_tables):
    return fleet.write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return fleet.write_tables(tmp_path_factory.mktemp("empty"), {})
