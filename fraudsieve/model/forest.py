"""The fraud model: a class-weighted random forest, together with its preprocessing.

Spark ML trains it on small datasets. On large ones, it is trained level-wise from binned rows by the same rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from fraudsieve import policy
from fraudsieve.functions.barrier import with_pushdown_barrier
from fraudsieve.model.levels import finalize_forest, grow_partial_trees
from fraudsieve.model.preprocessing import INPUTS, Preprocessing, TrainingSet
from fraudsieve.model.trees import TreeEnsemble
from fraudsieve.session import run_concurrently
from fraudsieve.sources import storage
from fraudsieve.sources.commits import VersionedOutput

TREES_PER_SUBFOREST = 100


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``bins`` is the number of candidate split points per input.

    Training uses every labelled row, unless ``max_training_rows`` is set. Then it uses every fraud up to half of
    that limit, and a seeded sample of the rest. Preprocessing, scoring and all metrics always use every row.
    """

    trees: int = 400
    max_depth: int = 10
    min_leaf_rows: int = 2
    bins: int = 32
    seed: int = policy.SEED
    max_training_rows: int | None = None


DEFAULT_FOREST_SETTINGS = ForestSettings()


class _SubforestModel(RandomForestClassificationModel):
    """A forest model that creates Python wrappers for its trees lazily. PySpark creates them all on fitting."""

    @property
    def trees(self) -> list:
        return super().trees


class _SubforestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _SubforestModel:
        return _SubforestModel(java_model)


def grow_groves(
    examples: DataFrame, settings: ForestSettings
) -> list[RandomForestClassificationModel]:
    """Train the forest as several subforests, each on all the examples.

    Trees are independent, so this is statistically equivalent to training a single forest. The subforests
    are trained concurrently to keep the cores busy.
    """
    num_subforests = math.ceil(settings.trees / TREES_PER_SUBFOREST)
    # Spark ML adds the partition index to a seed, so consecutive seeds would share random streams.
    seeds = (
        np.random.default_rng(settings.seed)
        .integers(2**62, size=num_subforests)
        .tolist()
    )

    def fit_subforest(index: int) -> RandomForestClassificationModel:
        classifier = _SubforestClassifier(
            numTrees=(settings.trees + index) // num_subforests,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.bins,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            seed=seeds[index],
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
        return classifier.fit(examples)

    return run_concurrently(examples.sparkSession, fit_subforest, range(num_subforests))


def _normalize_importances(
    inputs: Sequence[str], gains: np.ndarray
) -> dict[str, float]:
    return dict(zip(inputs, (gains / (gains.sum() or 1.0)).tolist()))


@dataclass(frozen=True)
class FraudModel:
    """The fitted preprocessing and forest needed to score a raw payment.

    ``importances`` maps the forest's inputs, in order, to their normalized mean decrease in
    Gini impurity. All importances are 0 if no tree splits.
    """

    preprocessing: Preprocessing
    settings: ForestSettings
    importances: dict[str, float]
    trees: TreeEnsemble

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
        further_inputs: Sequence[str] = (),
    ) -> FraudModel:
        """Fit the preprocessing and the forest on labelled raw payments, including any extra numeric columns."""
        training = TrainingSet.prepare(
            train,
            settings.max_training_rows,
            settings.seed,
            further_inputs,
            settings.bins,
        )
        return cls.grow(training, settings)

    @classmethod
    def grow(
        cls,
        training: TrainingSet,
        settings: ForestSettings,
        inputs: Sequence[str] | None = None,
    ) -> FraudModel:
        """Train a forest on a prepared training set, using the named inputs or, by default, all of them."""
        if not training.class_sizes:
            raise ValueError("There are no training rows to fit a forest on")
        inputs = inputs or training.preprocessing.inputs
        if training.binned:
            return next(
                cls.grow_family(
                    training,
                    settings,
                    [settings.max_depth],
                    [settings.min_leaf_rows],
                    inputs,
                )
            )
        subforests = grow_groves(training.examples(inputs), settings)
        gains = sum(
            subforest.featureImportances.toArray() * subforest.getNumTrees
            for subforest in subforests
        )
        trees = TreeEnsemble.from_groves(training.rows.sparkSession, subforests)
        return cls(
            training.preprocessing,
            settings,
            _normalize_importances(inputs, gains),
            trees,
        )

    @classmethod
    def grow_family(
        cls,
        training: TrainingSet,
        base: ForestSettings,
        depths: Sequence[int],
        leaf_sizes: Sequence[int],
        inputs: Sequence[str] | None = None,
    ) -> Iterator[FraudModel]:
        """Yield a forest per depth and leaf size from binned rows, for little more than the cost of the deepest."""
        preprocessing = training.preprocessing
        class_sizes = training.class_sizes
        inputs = inputs or preprocessing.inputs
        input_indices = [preprocessing.inputs.index(name) for name in inputs]
        edges = [training.binned.edges[input_index] for input_index in input_indices]
        weights = sum(class_sizes.values()) / (
            len(class_sizes) * np.array([class_sizes.get(0, 1), class_sizes.get(1, 1)])
        )
        partial_trees = grow_partial_trees(
            training.binned,
            input_indices,
            weights,
            base.trees,
            max(depths),
            leaf_sizes,
            base.seed,
        )
        for depth, (leaf_size_index, leaf_size) in product(
            depths, enumerate(leaf_sizes)
        ):
            nodes, gains = finalize_forest(
                partial_trees, edges, weights, depth, leaf_size_index
            )
            settings = replace(base, max_depth=depth, min_leaf_rows=leaf_size)
            yield cls(
                preprocessing,
                settings,
                _normalize_importances(inputs, gains),
                TreeEnsemble(training.rows.sparkSession, nodes),
            )

    @property
    def inputs(self) -> list[str]:
        """Names of the forest's inputs, in order."""
        return list(self.importances)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add features and ``fraud_probability`` to a batch or streaming DataFrame of raw payments."""
        return self.score_prepared(self.preprocessing.apply(payments)).drop(INPUTS)

    def score_prepared(self, prepared: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` to rows that have their standardized ``INPUTS``."""
        probability = self.trees.probability(self.preprocessing.pick(self.inputs))
        return prepared.withColumn(
            "fraud_probability", with_pushdown_barrier(probability)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Replace the model in a folder. The previous version stays in use until this one is fully written."""
        with VersionedOutput(spark, folder).replacing() as version_dir:
            self.preprocessing.write(spark, version_dir)
            self.trees.write(f"{version_dir}/trees")
            metadata = {
                "settings": asdict(self.settings),
                "importances": self.importances,
            }
            storage.write_json(spark, f"{version_dir}/forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FraudModel:
        """Load the latest model saved in a folder."""
        version_dir = VersionedOutput(spark, folder).current()
        metadata = storage.read_json(spark, f"{version_dir}/forest.json")
        trees = TreeEnsemble.read(spark, f"{version_dir}/trees")
        return cls(
            Preprocessing.read(spark, version_dir),
            ForestSettings(**metadata["settings"]),
            metadata["importances"],
            trees,
        )
