from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from citygrain.operators.graphs import EDGES_PER_TASK
from citygrain.operators.joins import BROADCAST_BYTES, ROWS_PER_SALT
from citygrain.operators.medians import MEDIAN_BUCKETS
from citygrain.session import get_session
from tests.support import session_conf

# Low thresholds so that a few rows exercise the code paths meant for terabyte-scale inputs.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: -1,
    ROWS_PER_SALT.key: 5,
    MEDIAN_BUCKETS.key: 16,
    EDGES_PER_TASK.key: 200,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        # Each task gets two attempts, so that retries can be tested.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Thousands of tiny queries run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Results must not depend on the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test once with the default size thresholds and once with ones every table exceeds."""
    with session_conf(spark, LARGE_SCALE_CONF if request.param == "huge" else {}):
        yield request.param


@pytest.fixture(scope="session")
def database(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the JDBC URL of an embedded in-memory Derby database, which opens no port."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    return "jdbc:derby:memory:serving;create=true"
