"""Crash recovery tests: jobs must produce correct output despite a failure after writing each table."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from dryspell.plans import gold, submissions
from dryspell.plans.silver import ConstraintViolation
from dryspell.queries import workspace
from dryspell.sources.dataset import Dataset
from dryspell.sources.tables import Table
from dryspell.sources.topics import FolderTopic
from dryspell.streaming import monitoring, scoring
from tests.support import assert_same_rows, stated_in_sql


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def data(spark, folders) -> Dataset:
    return Dataset(spark, folders["made_up"])


@pytest.fixture
def with_stops(spark, monkeypatch) -> Callable[[Callable[[], object]], None]:
    """Return a runner that crashes an action after its first write to each table and retries until it succeeds."""

    def run_with_crashes(action: Callable[[], object]) -> None:
        original_write = Table._write
        crashed_paths = set()

        def write_and_crash(table: Table, *args):
            write_result = original_write(table, *args)
            if table.spark is spark and table.path not in crashed_paths:
                crashed_paths.add(table.path)
                raise SimulatedCrash("stopped on purpose")
            return write_result

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_and_crash)
            while True:
                try:
                    action()
                    break
                except Exception as error:
                    if "stopped on purpose" not in str(error):
                        raise
        assert crashed_paths

    return run_with_crashes


def run_in_two_batches(make_job, streams, with_stops):
    """Process the first batch normally and the second with injected crashes, recreating the job on each retry."""
    make_job().catch_up(next(streams))
    stream = next(streams)
    with_stops(lambda: make_job().catch_up(stream))
    return make_job()


def assert_matches_reference(df, name: str, data: Dataset) -> None:
    expected = stated_in_sql(name, data.folder)
    shared_columns = [column for column in expected.column_names if column != "outcome"]
    assert_same_rows(df.select(*shared_columns), expected.select(shared_columns))


def feed_out_of_order(job, df, arrival_column: str, with_stops) -> None:
    """Process the later half of the rows first, then the earlier half with injected crashes."""
    median = df.selectExpr(f"percentile_approx(bigint({arrival_column}), 0.5)").first()[
        0
    ]
    job.process(df.where(f"bigint({arrival_column}) > {median}"), 0)
    with_stops(
        lambda: job.process(df.where(f"bigint({arrival_column}) <= {median}"), 1)
    )


def test_forecast_verification_handles_out_of_order_batches(
    spark, data, with_stops, tmp_path
):
    job = monitoring.VerificationStream(spark, str(tmp_path))
    feed_out_of_order(job, data.table("forecast_replies"), "reply_id", with_stops)
    assert_matches_reference(job.verdicts(), "forecast_verdicts", data)


def test_replayed_batch_publishes_predictions_once_per_job(spark, data, tmp_path):
    predictions_topic = FolderTopic(f"{tmp_path}/topic")
    batch_df = data.table("feature_messages")
    for job_name, expected_copies in (
        ("one job", 1),
        ("one job", 1),
        ("another job", 2),
    ):
        job = scoring.TopicScorer(
            spark,
            f"{tmp_path}/{job_name}",
            lambda: workspace.newest_model(data),
            predictions_topic,
        )
        job.process(batch_df, 0)
        assert (
            predictions_topic.read(spark).count() == expected_copies * batch_df.count()
        )


def test_submission_is_idempotent(data, tmp_path):
    warehouse = workspace.import_warehouse(data)
    requests_df = data.table("reading_requests")
    outcomes = submissions.submit(warehouse, requests_df, str(tmp_path)).toArrow()
    version = warehouse.facts.version()
    assert_same_rows(
        submissions.submit(warehouse, requests_df, str(tmp_path)), outcomes
    )
    assert warehouse.facts.version() == version


def test_missing_time_dimension_row_fails_foreign_key_check(data):
    warehouse = workspace.build_gold_warehouse(data)
    warehouse.dim_time.replace(
        warehouse.dim_time.read().where("obs_hour != '05:00:00'")
    )
    with pytest.raises(ConstraintViolation):
        gold.verify_keys(warehouse)
