"""Scenario tests for the streaming pipeline, using a simple threshold model with predictable output."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from dryspell.forecasting import registry
from dryspell.forecasting.network import Model
from dryspell.forecasting.registry import ModelRegistry
from dryspell.operators.features import FEATURES
from dryspell.schemas import MESSAGES
from dryspell.sources.topics import FolderTopic
from dryspell.streaming.scoring import RolloverScorer
from tests import made_up


def make_threshold_model(feature: str, threshold: float) -> Model:
    """Build a model that predicts `Grande` at every horizon if the feature exceeds the threshold, else `Fraco`."""
    hidden_weights = np.zeros((128, 40))
    head_weights = np.zeros((3, 5, 128))
    hidden_weights[0, FEATURES.index(feature)] = head_weights[:, 1, 0] = 1
    return Model.from_record(
        {
            "model_version": 1,
            "scaler_mean": np.full(40, threshold, float),
            "scaler_scale": np.ones(40),
            "hidden_weights": hidden_weights.ravel(),
            "hidden_bias": np.zeros(128),
            "head_weights": head_weights.ravel(),
            "head_bias": np.zeros(15),
        }
    )


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(f"{tmp_path}/topic")


@pytest.fixture
def send(spark, topic):
    offsets = iter(range(1000))

    def publish(payloads: list[str], arrived_at: datetime = made_up.START) -> None:
        rows = [
            {"msg_offset": next(offsets), "arrived_at": arrived_at, "payload": payload}
            for payload in payloads
        ]
        topic.publish(made_up.create_df(spark, rows, f"{MESSAGES}, message_key string"))

    return publish


def test_running_scorer_loads_new_model_versions(
    spark, topic, send, tmp_path, monkeypatch
):
    monkeypatch.setattr(registry, "MODELS_PER_PASS", 1)
    model_registry = ModelRegistry(spark, f"{tmp_path}/models")
    job = RolloverScorer(spark, f"{tmp_path}/scorer", model_registry.versions.read)
    payload = "{" + ", ".join(f'"{name}": 30' for name in FEATURES) + "}"
    query = job.start(topic.stream(spark))
    try:
        for threshold in (20, 40):
            model_registry.register(make_threshold_model("temp_max", threshold), {}, [])
            send([payload], arrived_at=datetime.now(UTC))
            query.processAllAvailable()
        send([payload], arrived_at=datetime.now(UTC) - timedelta(days=1))
        query.processAllAvailable()
    finally:
        query.stop()

    replay_job = RolloverScorer(
        spark, f"{tmp_path}/replay", model_registry.versions.read
    )
    replay_job.catch_up(topic.stream(spark))
    for scorer in (job, replay_job):
        predictions = (
            scorer.predictions.read()
            .sort("msg_offset")
            .select("model_version", "risk_1h")
            .collect()
        )
        assert predictions == [(1, "Grande"), (2, "Fraco"), (None, None)]
