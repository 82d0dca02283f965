"""Model registry backed by a shared directory. Scoring loads the version promoted to champion."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from courtform.models.boosting import OUTPUT_TYPES, BoostedModel, BoostingParams
from courtform.storage.files import CommitLog


class ModelRegistry:
    """Store of immutable model versions. A version becomes visible only once it is fully written."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._versions = CommitLog(spark, f"{path}/versions")
        self._champions = CommitLog(spark, f"{path}/champion")

    @property
    def champion_version(self) -> int | None:
        return self._champions.latest and self._champions.latest["version"]

    def save(
        self, model: BoostedModel, metrics: Mapping[str, float] | None = None
    ) -> int:
        """Save the model with its signature, parameters and metrics, and return its new version number."""
        pipeline_dir = f"pipelines/{uuid.uuid4().hex}"
        model.pipeline.save(f"{self.path}/{pipeline_dir}")
        signature = {"inputs": dict(model.inputs), "outputs": dict(model.outputs)}
        metadata = {
            "pipeline": pipeline_dir,
            **signature,
            "params": asdict(model.params),
            "metrics": dict(metrics or {}),
        }
        return self._versions.append(metadata)

    def card(self, version: int) -> dict:
        """Return the metadata saved with a version."""
        return self._versions.entry(version)

    def promote(self, version: int) -> None:
        """Promote a version to champion. Promote an earlier version to roll back."""
        if not 1 <= version <= self._versions.length:
            raise LookupError(f"There is no model version {version} in {self.path}")
        self._champions.append({"version": version})

    def load(self, version: int) -> BoostedModel:
        metadata = self.card(version)
        pipeline = PipelineModel.load(f"{self.path}/{metadata['pipeline']}")
        return BoostedModel(
            pipeline,
            metadata["inputs"],
            metadata.get("outputs", OUTPUT_TYPES),
            BoostingParams(**metadata["params"]),
        )

    def champion(self) -> BoostedModel:
        if self.champion_version is None:
            raise LookupError(f"No model has been promoted in {self.path}")
        return self.load(self.champion_version)
