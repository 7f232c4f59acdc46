"""Model families and their default hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)

from curbcast.functions.keys import SEED
from curbcast.models.encoding import KNOWN_IN_ADVANCE, NUMERIC_INPUTS, Encoding
from curbcast.models.kernel_svr import KernelSVR
from curbcast.models.neural import NeuralRegressor


@dataclass(frozen=True)
class ModelSpec:
    """A candidate model: any `pyspark.ml` regressor class, its hyperparameters, and its input columns."""

    name: str
    regressor: type[Estimator]
    encoding: Encoding
    settings: Mapping[str, Any]
    inputs: tuple[str, ...] = NUMERIC_INPUTS

    @property
    def grows_trees(self) -> bool:
        """Whether the regressor is a decision tree or a tree ensemble."""
        return hasattr(self.regressor, "maxBins")

    @property
    def is_seeded(self) -> bool:
        """Whether the regressor takes a random seed."""
        return hasattr(self.regressor, "seed")

    def with_settings(self, **overrides: Any) -> ModelSpec:
        """Return a copy of this spec with the given hyperparameters overridden."""
        return replace(self, settings={**self.settings, **overrides})


# Default hyperparameters for each family. The kernel and neural models define theirs as class defaults.
_TREE_PARAMS = {"maxBins": 256, "seed": SEED}

RIDGE = ModelSpec(
    "linear_regression",
    LinearRegression,
    Encoding.LINEAR,
    {"regParam": 0.1, "maxIter": 50},
)
DECISION_TREE = ModelSpec(
    "decision_tree",
    DecisionTreeRegressor,
    Encoding.TREE,
    {"maxDepth": 10, **_TREE_PARAMS},
)
FOREST = ModelSpec(
    "random_forest",
    RandomForestRegressor,
    Encoding.TREE,
    {"numTrees": 60, "maxDepth": 10, "cacheNodeIds": True, **_TREE_PARAMS},
)
BOOSTED_TREES = ModelSpec(
    "gbt",
    GBTRegressor,
    Encoding.TREE,
    {"maxIter": 60, "maxDepth": 6, "stepSize": 0.1, **_TREE_PARAMS},
)
KERNEL_SVR = ModelSpec("svr_rbf", KernelSVR, Encoding.DENSE, {})
NEURAL_NETWORK = ModelSpec("mlp_regressor", NeuralRegressor, Encoding.DENSE, {})

ALL_MODELS = (RIDGE, DECISION_TREE, FOREST, BOOSTED_TREES, KERNEL_SVR, NEURAL_NETWORK)
CORE_MODELS = (RIDGE, FOREST, BOOSTED_TREES)
CORE_MODELS_ONE_HOT = tuple(
    replace(spec, encoding=Encoding.LINEAR) for spec in CORE_MODELS
)

# Random forest that excludes the target hour's mean features, so it can predict before that hour starts.
NEXT_HOUR_FOREST = replace(FOREST, name="next_hour_forest", inputs=KNOWN_IN_ADVANCE)
