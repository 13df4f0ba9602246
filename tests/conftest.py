import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from termgrid.session import build_session
from tests.made_up_tables import make_edge_case_rows, write_tables
from tests.support import stoppable_commits, tiny_limits


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Jobs on tiny tables finish before the optimising JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn600m",
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with stoppable_commits():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


@pytest.fixture
def tiny_tasks(spark):
    with tiny_limits(spark):
        yield


@pytest.fixture(params=["ordinary tasks", "tiny tasks"])
def any_task_size(request):
    if request.param == "tiny tasks":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture(scope="session")
def outcomes_by_test():
    return {}


@pytest.fixture
def side_by_side(request, outcomes_by_test, tmp_path_factory):
    """Run a check concurrently for all selected cases of a parametrized test, since a small job uses only one core.

    The check receives a fresh temporary directory and the case's parameters. Each case passes or fails independently.
    """

    def run_concurrently(check):
        if request.node.nodeid not in outcomes_by_test:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        case_dir = tmp_path_factory.mktemp("case")
                        outcomes_by_test[item.nodeid] = pool.submit(
                            check, case_dir, **item.callspec.params
                        )
        outcomes_by_test[request.node.nodeid].result()

    return run_concurrently
