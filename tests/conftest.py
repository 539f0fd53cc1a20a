import os
from contextlib import ExitStack

import pytest

from clickloom import settings
from clickloom.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.brute_force", "tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session. Its time zone is far from UTC and observes DST, which must never affect results."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting until the end of the test."""

    def set_conf(key: str, value) -> None:
        previous = spark.conf.get(key, None)
        cleanup.callback(
            lambda: (
                spark.conf.unset(key)
                if previous is None
                else spark.conf.set(key, previous)
            )
        )
        spark.conf.set(key, str(value))

    with ExitStack() as cleanup:
        yield set_conf


@pytest.fixture
def shuffled_joins(configure):
    """Force the large-table code paths on small tables: shuffle joins, salted keys and wide features."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.HOT_KEY_ROWS, 36)
    configure(settings.LOOKUP_BYTES, 12_000)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("shuffled_joins")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.001.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))
