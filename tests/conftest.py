import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from grantmill.session import build_session
from tests.awkward_extracts import write_fuzzed_copy

# The tests run thousands of tiny query plans once each, so the JVM's optimising JIT compiler never pays off.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -Xms3g"
    " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=500m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session configs for the duration of the test."""
    with ExitStack() as exit_stack:

        def override_conf(settings: dict[str, str]) -> None:
            for key, value in settings.items():
                exit_stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield override_conf


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs use all shuffle partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(data_dir, tmp_path_factory) -> str:
    """Return a fuzzed source directory with every kind of data quality issue the jobs must handle."""
    return write_fuzzed_copy(
        data_dir / "sf0.001", tmp_path_factory.mktemp("awkward"), seed=1
    )
