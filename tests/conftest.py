import pytest

from tests import awkward_data
from tests.support import LARGE_SCALE_CONF, sample_dir, settings, write_data_dir
from tickloom.session import build_session

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward_data.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def paths(tmp_path):
    return lambda *names: [str(tmp_path / name) for name in names]


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark, awkward_dir):
    """Yield sample data with the default config, or edge cases with a large-scale, non-UTC one."""
    if request.param == "sample":
        yield sample_dir("sf0.01")
    else:
        with settings(
            spark,
            {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "America/New_York"},
        ):
            yield awkward_dir
