"""Model registry that stores each version with its training parameters, losses and metrics."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dryspell.forecasting.network import Model
from dryspell.functions.risk import CLASSES_BY_CODE
from dryspell.operators.features import FEATURES
from dryspell.schemas import HORIZONS, MODEL_VERSIONS, build_ddl
from dryspell.sources.tables import Table

# Each model is about 60 KB, so one pass over the data sends at most 2 MB of models to its tasks.
MODELS_PER_PASS = 32

HEAD_LOSS_COLUMNS = tuple(f"loss_{horizon}h" for horizon in HORIZONS)

_VERSIONS_SCHEMA = build_ddl(
    MODEL_VERSIONS,
    "feature_names array<string>",
    "class_names array<string>",
    "parameters map<string,string>",
    "losses array<array<double>>",
)
_METRICS_SCHEMA = build_ddl(
    "model_version bigint",
    "horizon int",
    "examples bigint",
    "validation_examples bigint",
    "accuracy double",
    "majority_accuracy double",
    "weighted_precision double",
    "weighted_recall double",
    "weighted_f1 double",
)


def load_latest_model(versions_df: DataFrame) -> Model:
    """Load the model with the highest version number in `versions_df`."""
    record = versions_df.orderBy(desc("model_version")).first()
    if record is None:
        raise LookupError("No model is registered.")
    return Model.from_record(record)


def iter_model_batches(versions_df: DataFrame) -> Iterator[list[Model]]:
    """Yield all models in `versions_df` in batches small enough for one pass over the data."""
    for records in batched(versions_df.toLocalIterator(), MODELS_PER_PASS):
        yield [Model.from_record(record) for record in records]


class ModelRegistry:
    """Directory-backed store of model versions. Registering a model never modifies an existing version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = Table(
            spark, f"{folder}/model_versions", _VERSIONS_SCHEMA, key=["model_version"]
        )
        self.metrics = Table(
            spark,
            f"{folder}/validation_metrics",
            _METRICS_SCHEMA,
            key=["model_version", "horizon"],
        )

    def newest(self) -> Model:
        return load_latest_model(self.versions.read())

    def adopt(self, versions_df: DataFrame) -> None:
        """Import externally trained models, preserving their version numbers."""
        enriched_df = versions_df.withColumns(
            {
                "feature_names": split(lit(",".join(FEATURES)), ","),
                "class_names": lit(list(CLASSES_BY_CODE)),
                "parameters": lit(None),
                "losses": lit(None),
            }
        )
        self.versions.insert_new(enriched_df)

    def register(
        self,
        model: Model,
        parameters: Mapping[str, Any],
        losses: Sequence[Sequence[float]],
    ) -> int:
        """Save the scaler, class codes, weights and training metadata as the next version, and return its number."""
        version = (self.versions.read().agg(F.max("model_version")).first()[0] or 0) + 1
        record = {
            "model_version": version,
            "registered_at": datetime.now(UTC),
            **model.to_record(),
            "feature_names": FEATURES,
            "class_names": CLASSES_BY_CODE,
            "parameters": [(name, str(value)) for name, value in parameters.items()],
            "losses": losses,
        }
        arrow_table = pa.Table.from_pylist(
            [record], to_arrow_schema(StructType.fromDDL(_VERSIONS_SCHEMA))
        )
        self.versions.append(self.spark.createDataFrame(arrow_table))
        return version

    def loss_history(self, version: int) -> DataFrame:
        """Return the per-head and total loss by `epoch`, the number of completed training steps."""
        return (
            self.versions.read()
            .where(f"model_version = {version}")
            .selectExpr("posexplode(losses) AS (epoch, heads)")
            .selectExpr(
                "epoch",
                *(
                    f"heads[{head}] AS {name}"
                    for head, name in enumerate(HEAD_LOSS_COLUMNS)
                ),
            )
            .selectExpr("*", f"{' + '.join(HEAD_LOSS_COLUMNS)} AS total_loss")
        )
