"""Linear, random forest and gradient boosting models with a common fit, predict, explain, save and load interface.

Each model stores its ordered feature list and selects input columns by name, so column order does not affect
scoring and a DataFrame with a missing feature is rejected. Categorical columns are index-encoded rather than
expanded into one column per value, so their cardinality is not limited.
"""

from __future__ import annotations

import json
import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.errors import DataCheckError
from wattshed.models.ensembles import (
    TrainingData,
    bin_examples,
    fit_boosted,
    fit_forest,
)
from wattshed.models.kernels import LinearScorer, RankScorer, TreeScorer, as_matrix
from wattshed.models.least_squares import LeastSquaresModel, fit_least_squares
from wattshed.operators.features import (
    CATEGORIES,
    SAME_DAY_ENERGY,
    SCALAR_FEATURES,
    get_feature_groups,
    model_input_exprs,
)
from wattshed.sources.folders import Folder
from wattshed.sources.parquet_tables import read_table, write_table
from wattshed.sources.schemas import BUILDING_DAY
from wattshed.sources.warehouse import Warehouse

LINEAR = "linear"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"

METADATA_FILE = "model.json"

# Breiman's minimum leaf size for regression forests, which prevents a single spike from getting its own leaf.
FOREST_MIN_INSTANCES_PER_NODE = 5

# Shallow trees have few nodes, so they can afford eight times MLlib's default number of candidate splits.
BOOSTING_MAX_BINS = 256


@dataclass(frozen=True)
class ModelSpec:
    """Model type and hyperparameters. Hyperparameters that do not apply to the type are left at 0."""

    kind: str
    trees: int = 0
    depth: int = 0
    learning_rate: float = 0.0
    seed: int = 42


@dataclass(frozen=True)
class ModelInputs:
    """Ordered model inputs: scalar features, then one indicator per known value of each categorical column."""

    scalars: list[str]
    categories: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        indicators = (
            f"{CATEGORIES[column]}_{value}"
            for column, values in self.categories.items()
            for value in values
        )
        return [*self.scalars, *indicators]

    @property
    def codes(self) -> list[str]:
        return [f"{column}_code" for column in self.categories]

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add an index column for each categorical column. Unseen values map to the index after the last known one."""
        model_input_exprs(df, list(self.categories))
        for (column, values), code_col in zip(self.categories.items(), self.codes):
            df = StringIndexerModel.from_labels(
                values, column, code_col, handleInvalid="keep"
            ).transform(df)
        return df


class Regressor(ABC):
    """Base class for fitted single-target models. Fitting sets ``fit_seconds``, including work shared across models."""

    fit_seconds: float | None = None

    def __init__(
        self, spec: ModelSpec, target: str, inputs: ModelInputs, train_rows: int
    ):
        self.spec = spec
        self.target = target
        self.inputs = inputs
        self.train_rows = train_rows

    @property
    def features(self) -> list[str]:
        return self.inputs.names

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a feature DataFrame."""

    @abstractmethod
    def importances(self) -> dict[str, float]:
        """Return feature importances: share of total gain for tree models, absolute coefficient for linear models."""

    @abstractmethod
    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a callable that scores a matrix of scalars and category codes, for tasks that predict repeatedly."""

    @abstractmethod
    def _store(self, path: str) -> dict[str, Any]:
        """Write any model-specific artifacts under ``path`` and return extra fields for the metadata file."""

    def save(self, warehouse: Warehouse, name: str) -> None:
        with warehouse.publishing(name) as path:
            metadata = {
                "spec": asdict(self.spec),
                "target": self.target,
                "inputs": asdict(self.inputs),
            }
            metadata |= {"features": self.features, "train_rows": self.train_rows}
            metadata_json = json.dumps(metadata | self._store(path), indent=2)
            Folder(warehouse.spark, path).create_text(METADATA_FILE, metadata_json)


class LinearModel(Regressor):
    def __init__(
        self,
        target: str,
        inputs: ModelInputs,
        train_rows: int,
        intercept: float,
        coefficients: list[float],
    ):
        super().__init__(ModelSpec(LINEAR), target, inputs, train_rows)
        self.intercept = intercept
        self.coefficients = coefficients

    @classmethod
    def of(
        cls, fit: LeastSquaresModel, target: str, scalar_cols: list[str]
    ) -> LinearModel:
        inputs = ModelInputs(
            scalar_cols,
            {column: list(effects) for column, effects in fit.effects.items()},
        )
        effects = [
            effect
            for effects_by_value in fit.effects.values()
            for effect in effects_by_value.values()
        ]
        return cls(target, inputs, fit.rows, fit.intercept, fit.coefficients + effects)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        intercept, slopes, effects = self.scorer()
        terms = zip(slopes.tolist(), model_input_exprs(df, self.inputs.scalars))
        prediction = F.expr(
            " + ".join(
                [
                    f"{intercept!r}D",
                    *(f"{weight!r}D * {expr}" for weight, expr in terms),
                ]
            )
        )
        for code_col, weights in zip(self.inputs.codes, effects):
            prediction += F.from_json(
                F.lit(json.dumps(weights.tolist())), "array<double>"
            )[F.col(code_col).cast("int")]
        return self.inputs.with_codes(df).select(
            *df.columns, prediction.alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        return {
            name: abs(weight) for name, weight in zip(self.features, self.coefficients)
        }

    def scorer(self) -> LinearScorer:
        end_offsets = np.cumsum(
            [len(self.inputs.scalars), *map(len, self.inputs.categories.values())]
        )
        slopes, *effects = np.split(np.array(self.coefficients), end_offsets[:-1])
        return LinearScorer(
            self.intercept, slopes, [np.append(weights, 0.0) for weights in effects]
        )

    def _store(self, path: str) -> dict[str, Any]:
        return {"intercept": self.intercept, "coefficients": self.coefficients}


class TreeModel(Regressor):
    """A tree ensemble stored as a node table, whose size is bounded by the number of trees and their depth."""

    def __init__(
        self,
        spec: ModelSpec,
        target: str,
        inputs: ModelInputs,
        train_rows: int,
        nodes: DataFrame,
    ):
        super().__init__(spec, target, inputs, train_rows)
        self.nodes = nodes

    def first_trees(self, num_trees: int) -> TreeModel:
        """Return a boosted model truncated to its first ``num_trees`` trees."""
        nodes = self.nodes.filter(F.col("tree") < num_trees)
        return TreeModel(
            replace(self.spec, trees=num_trees),
            self.target,
            self.inputs,
            self.train_rows,
            nodes,
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return with_predictions([self], df, [output_col])

    def importances(self) -> dict[str, float]:
        num_scalars = len(self.inputs.scalars)
        offsets = np.cumsum(
            [0]
            + [1] * num_scalars
            + [len(values) for values in self.inputs.categories.values()]
        )
        splits = self.nodes.filter("input >= 0").groupBy(
            "input", F.expr(f"if(input < {num_scalars}, 0, int(value))")
        )
        gains = np.zeros(len(self.features))
        for input_idx, code, gain in splits.sum("gain").collect():
            gains[offsets[input_idx] + code] = gain
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        return partial(self._trees, codes_from=len(self.inputs.scalars))

    def rank_scorer(self) -> RankScorer:
        """Return a scorer that matches ``scorer`` on NaN-free input and is faster on large batches."""
        return RankScorer.of(
            self._trees,
            len(self.inputs.scalars),
            len(self.inputs.codes),
            self.spec.depth,
        )

    @cached_property
    def _trees(self) -> TreeScorer:
        """Collect the nodes into a ``TreeScorer``. Thresholds and leaf values share an array, as no node has both."""
        nodes = self.nodes.selectExpr(
            "shiftleft(bigint(tree), 32) + number AS key", "tinyint(input)", "value"
        )
        key, input_idx, value = (
            column.to_numpy() for column in nodes.toArrow().sort_by("key").columns
        )
        node_id = key.astype(np.uint32)
        left = np.where(
            input_idx < 0, np.arange(len(key)), np.searchsorted(key, key + node_id)
        ).astype(np.int32)
        children = np.column_stack([left, left + (input_idx >= 0)]).ravel()
        return TreeScorer(
            np.flatnonzero(node_id == 1), input_idx.clip(0), value, children, value
        )

    def _store(self, path: str) -> dict[str, Any]:
        write_table(self.nodes, f"{path}/nodes")
        return {}


def fit_model(spec: ModelSpec, df: DataFrame, target: str) -> Regressor | None:
    """Fit a model on all rows of a null-free feature DataFrame. Return ``None`` if it is empty."""
    if spec.kind == LINEAR:
        start_time, (scalar_cols, category_cols) = (
            time.perf_counter(),
            _get_feature_columns(df),
        )
        fit = fit_least_squares(
            df, model_input_exprs(df, scalar_cols), target, category_cols
        )
        return fit and _record_fit_time(
            LinearModel.of(fit, target, scalar_cols), start_time
        )
    return next(iter(fit_tree_models([spec], df, target)), None)


def fit_tree_models(
    specs: Sequence[ModelSpec], df: DataFrame, target: str
) -> list[TreeModel]:
    """Fit several tree models, sharing work between them. Return an empty list if ``df`` is empty.

    The results match calling ``fit_model`` once per spec. Forests and boosted models are trained sequentially:
    if run concurrently, each of boosting's many short passes would wait behind a forest's long tasks, and its rows
    would be skewed towards whichever executor became free first.
    """
    start_time = time.perf_counter()
    estimators, (scalar_cols, category_cols) = {
        spec: build_estimator(spec) for spec in specs
    }, _get_feature_columns(df)
    exprs = model_input_exprs(df, scalar_cols)
    label = f"double({target})"
    aggs = [
        "count(*) AS n",
        f"sum({label} * {label}) AS s",
        f"bool_or(isnan({' + '.join(['0D', *exprs])})) AS nan",
    ]
    # Pre-aggregate by category because collect_set is slow over many rows.
    stats = df.groupBy(*category_cols).agg(*map(F.expr, aggs))
    set_aggs = map("collect_set({})".format, category_cols)
    train_rows, sum_squares, has_nan, *levels = stats.selectExpr(
        "sum(n)", "sum(s)", "bool_or(nan)", *set_aggs
    ).first()
    if not train_rows:
        return []
    if has_nan or not math.isfinite(sum_squares):
        raise DataCheckError("trees cannot be fitted on values that are not finite")
    inputs = ModelInputs(scalar_cols, dict(zip(category_cols, map(sorted, levels))))
    aliased_exprs = [f"{expr} AS {name}" for name, expr in zip(scalar_cols, exprs)]
    labelled_df = df.selectExpr(
        *BUILDING_DAY, f"{label} AS label", *aliased_exprs, *category_cols
    )

    def encode(input_df: DataFrame) -> DataFrame:
        return inputs.with_codes(input_df).drop(*category_cols)

    train_data = TrainingData(
        labelled_df,
        encode,
        train_rows,
        sum_squares,
        list(map(len, levels)),
        get_feature_groups(inputs.codes),
    )
    binnings, spec_batches, models = {}, [], {}
    for seed in {spec.seed for spec in specs}:
        seed_specs = [spec for spec in estimators if spec.seed == seed]
        binnings.update(
            zip(
                seed_specs,
                bin_examples([estimators[spec] for spec in seed_specs], train_data),
            )
        )
        spec_batches += [[spec] for spec in seed_specs if spec.kind == RANDOM_FOREST]
        spec_batches.append(
            [spec for spec in seed_specs if spec.kind == GRADIENT_BOOSTING]
        )
    shared_seconds = time.perf_counter() - start_time
    for batch in filter(None, spec_batches):
        start_time = time.perf_counter() - shared_seconds
        first_spec = batch[0]
        if first_spec.kind == RANDOM_FOREST:
            node_tables = [
                fit_forest(estimators[first_spec], train_data, binnings[first_spec])
            ]
        else:
            node_tables = fit_boosted(
                [estimators[spec] for spec in batch], train_data, binnings[first_spec]
            )
        for spec, nodes in zip(batch, node_tables):
            models[spec] = _record_fit_time(
                TreeModel(spec, target, inputs, train_rows, nodes), start_time
            )
    return [models[spec] for spec in specs]


def with_predictions(
    models: Sequence[TreeModel], df: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Add one prediction column per model in a single pass. All models must have the same inputs."""
    inputs = models[0].inputs
    scorers = [model.rank_scorer() for model in models]
    if any(model.inputs != inputs for model in models):
        raise ValueError("models that predict together need the same inputs")

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in map(as_matrix, batches):
            if np.isnan(features).any():
                raise ValueError("a model input is null or not a number")
            scores = np.column_stack([scorer(features) for scorer in scorers]).ravel()
            yield pa.ListArray.from_arrays(
                np.arange(0, len(scores) + 1, len(scorers), dtype=np.int32), scores
            )

    predictions = score(
        F.array(*map(F.expr, [*model_input_exprs(df, inputs.scalars), *inputs.codes]))
    )
    return inputs.with_codes(df).select(
        *df.columns, *(predictions[i].alias(name) for i, name in enumerate(output_cols))
    )


def load_model(warehouse: Warehouse, name: str) -> Regressor:
    path = warehouse.path(name)
    metadata = json.loads(Folder(warehouse.spark, path).read_text(METADATA_FILE))
    spec = ModelSpec(**metadata["spec"])
    args = (
        metadata["target"],
        ModelInputs(**metadata["inputs"]),
        metadata["train_rows"],
    )
    if spec.kind == LINEAR:
        return LinearModel(*args, metadata["intercept"], metadata["coefficients"])
    if not Folder(warehouse.spark, path).has("nodes"):
        raise DataCheckError(f"{name} was saved in an earlier format; train it again")
    return TreeModel(spec, *args, read_table(warehouse.spark, f"{path}/nodes"))


def build_estimator(spec: ModelSpec) -> RandomForestRegressor | GBTRegressor:
    """Build the MLlib estimator that holds a tree model's hyperparameters, which apply regardless of row count."""
    if spec.kind == GRADIENT_BOOSTING:
        gbt = GBTRegressor(
            maxIter=spec.trees,
            maxDepth=spec.depth,
            stepSize=spec.learning_rate,
            seed=spec.seed,
        )
        return gbt.setMaxBins(BOOSTING_MAX_BINS)
    if spec.kind == RANDOM_FOREST:
        forest = RandomForestRegressor(
            numTrees=spec.trees, maxDepth=spec.depth, seed=spec.seed
        )
        return forest.setMinInstancesPerNode(FOREST_MIN_INSTANCES_PER_NODE)
    raise ValueError(f"unknown kind of model: {spec.kind}")


def _record_fit_time(model: Regressor, start_time: float) -> Regressor:
    model.fit_seconds = time.perf_counter() - start_time
    return model


def _get_feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the scalar and categorical feature columns in ``df``, raising on target leakage."""
    scalar_cols = [name for name in SCALAR_FEATURES if name in df.columns]
    leakage_cols = SAME_DAY_ENERGY.intersection(scalar_cols)
    if leakage_cols:
        raise DataCheckError(
            f"same-day energy values cannot be features: {sorted(leakage_cols)}"
        )
    return scalar_cols, [name for name in CATEGORIES if name in df.columns]
