from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.shops import make_arrow_table
from tests.streams import MicroBatchSource
from tillbook.operators.skew import MIN_SLICE_ROWS_SETTING
from tillbook.schemas import CHANGE_DDL, MESSAGE_DDL
from tillbook.session import SHARED_FOLDER_SETTING, build_session
from tillbook.sinks.warehouse import Warehouse
from tillbook.streaming.runtime import RunSettings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a DST time zone and a skew threshold low enough that a few dozen rows make a hot key."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            MIN_SLICE_ROWS_SETTING: "10",
        },
    )
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def _started_cases():
    with ThreadPoolExecutor(6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def all_cases_at_once(request, spark, tmp_path_factory, _started_cases):
    """Run `case_fn(session, folder, **params)` concurrently for all of a test's cases and return this case's result.

    Jobs on small tables spend most of their time in query planning, so running them concurrently is much faster.
    """
    pool, futures = _started_cases

    def run_cases(case_fn):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                session = spark.newSession()
                session.conf.set("spark.sql.shuffle.partitions", 4)
                futures[case] = pool.submit(
                    case_fn,
                    session,
                    tmp_path_factory.mktemp("case"),
                    **case.callspec.params
                )
        return futures[request.node].result()

    return run_cases


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from dicts, or from tuples in DDL column order."""

    def create_df(rows, ddl=CHANGE_DDL):
        return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)

    return create_df


@pytest.fixture
def setting(spark):
    """Override session config values for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def run(tmp_path):
    return RunSettings(str(tmp_path / "progress"))


@pytest.fixture
def topic(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "topic", MESSAGE_DDL)
