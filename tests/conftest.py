import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from dryspell.operators.series import MIN_SLICE_ROWS_SETTING
from dryspell.queries import Query
from dryspell.session import build_session
from dryspell.sources.dataset import DELIVERIES_SETTING
from tests import made_up

pytest.register_assert_rewrite("tests.support")

# Exercise the large-scale code paths on the synthetic station network: series are sliced and streams restart twice.
DATASET_SETTINGS = {
    "made_up": {MIN_SLICE_ROWS_SETTING: "20", DELIVERIES_SETTING: "3"},
    "made_up in 7 batches": {DELIVERIES_SETTING: "7"},
}


class DatasetFolders(dict):
    """Maps dataset names to input directories. Only the sample datasets require TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # The suite runs many small jobs, which finish faster with only the JVM's C1 compiler enabled.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
    settings = {
        "spark.driver.memory": "5g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("dryspell-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    synthetic_dir = made_up.write_tables(
        tmp_path_factory.mktemp("made up"), made_up.generate_input_tables()
    )
    return DatasetFolders(
        dict.fromkeys(
            ("made_up", "made_up in 1 batch", "made_up in 7 batches"), synthetic_dir
        ),
        empty=made_up.write_tables(
            tmp_path_factory.mktemp("empty"),
            {"model_versions": [made_up.make_model_record(1)]},
        ),
    )


@pytest.fixture(scope="session", autouse=True)
def results(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[dict]:
    """Run the selected tests' queries in background threads, since small Spark jobs spend most of their time waiting."""

    def run_query(query: Query, dataset: str) -> pa.Table:
        session = spark.newSession()
        for name, value in DATASET_SETTINGS.get(dataset, {}).items():
            session.conf.set(name, value)
        return query(session, folders[dataset]).toArrow()

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    cases = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["dataset"])
        for test in tests
    )
    pool = ThreadPoolExecutor(max_workers=3)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results: dict, query: Query, dataset: str) -> pa.Table:
    """Return the output of `query` on `dataset`, for tests marked with `support.runs`."""
    return results[query, dataset].result()


@pytest.fixture
def folder(folders: dict[str, str], dataset: str) -> str:
    return folders[dataset]


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
