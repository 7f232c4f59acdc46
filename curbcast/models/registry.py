"""Model persistence and versioning. Models are saved with their fitted encoding to avoid training-serving skew."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from curbcast.sources import files


def model_path(models_dir: str, name: str) -> str:
    """Return the path of the named model under `models_dir`."""
    return f"{models_dir}/pipeline_{name}"


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, overwriting any existing one at `path`."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline of any model family."""
    return PipelineModel.load(path)


@dataclass(frozen=True)
class ModelVersion:
    """Metadata for a registered model. `trained_until` is the exclusive training cutoff in Unix epoch microseconds."""

    version: int
    model: str
    trained_until: int
    train_rows: int
    reason: str


@dataclass(frozen=True)
class ModelRegistry:
    """A file-based registry of numbered demand model versions, with at most one deployed at a time.

    Registering a model never changes the deployed version; promotion is a manual step.
    """

    spark: SparkSession
    folder: str

    def path_of(self, version: int) -> str:
        """Return the path of a version's saved pipeline."""
        return f"{self.folder}/v{version}/pipeline"

    def versions(self) -> list[ModelVersion]:
        """List all registered versions, oldest first."""
        entries: list[ModelVersion] = []
        while files.exists(self.spark, metadata_path := self._card(len(entries) + 1)):
            entries.append(
                ModelVersion(**json.loads(files.read_text(self.spark, metadata_path)))
            )
        return entries

    def register(
        self,
        model: PipelineModel,
        name: str,
        trained_until: int,
        train_rows: int,
        reason: str,
    ) -> ModelVersion:
        """Save a model as the next version. Metadata is written last so a partially saved version is never listed."""
        entry = ModelVersion(
            len(self.versions()) + 1, name, trained_until, train_rows, reason
        )
        save_model(model, self.path_of(entry.version))
        files.write_text(
            self.spark, self._card(entry.version), json.dumps(asdict(entry), indent=2)
        )
        return entry

    def promote(self, version: int) -> None:
        """Mark a registered version as deployed."""
        if not files.exists(self.spark, self._card(version)):
            raise LookupError(f"There is no version {version} in {self.folder}")
        files.write_text(self.spark, self._pointer, str(version))

    def has_deployed(self) -> bool:
        """Return whether any version has been promoted."""
        return files.exists(self.spark, self._pointer)

    def deployed(self) -> ModelVersion:
        """Return the most recently promoted version."""
        if not self.has_deployed():
            raise LookupError(f"No model is deployed in {self.folder}")
        return self.versions()[int(files.read_text(self.spark, self._pointer)) - 1]

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/deployed.txt"

    def _card(self, version: int) -> str:
        return f"{self.folder}/v{version}/version.json"
