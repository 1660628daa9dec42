"""A global random forest for all store-product pairs, trained on the full set of examples."""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.forecasting.bagged_trees import BaggedTrees, fit_bagged_trees
from shelfline.forecasting.features import FEATURES
from shelfline.functions.numbers import clamp
from shelfline.model import STORE_PRODUCT_KEY
from shelfline.sources.paths import StoragePath

SMALL_FOREST_CONFIG_KEY = "spark.shelfline.smallForestExamples"

_DEFAULT_SMALL_EXAMPLES = 1_000_000
_TREES_FILE = "trees.json"
# Every task returns split statistics for all nodes of a tree level, regardless of its row count.
# Use a few tasks for small inputs, and for large ones just enough to fit each partition in memory.
_FEW_TASKS = 8
_MIN_TASK_ROWS = 5_000
_MAX_TASK_ROWS = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each level of depth costs another pass over the examples. Demand is long-tailed, so finer bins,
    which separate the best sellers, improve accuracy more than deeper trees do.
    """

    trees: int = 100
    max_depth: int = 6
    max_bins: int = 128
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """A ``model`` fitted on demand centred on ``typical``, with the training demand range."""

    model: RandomForestRegressionModel | BaggedTrees
    typical: int
    lowest: int
    highest: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, clamped to the training range. Rows must have complete features."""
        demand = clamp(F.col("prediction") + self.typical, self.lowest, self.highest)
        predictions = self.model.transform(_assemble_features(df))
        return predictions.select(*df.columns, demand.alias("prediction"))


def fit_forest(examples: DataFrame, settings: ForestSettings) -> Forest | None:
    """Fit a forest, or return None if ``examples`` is empty. The input is scanned several times.

    Spark's bootstrap sampling depends on partition and row position. Both are derived from the
    example keys, so the model is independent of file layout, row order and cluster size.

    Spark ML also stores a bootstrap weight per tree and example. Above the row count configured by
    ``SMALL_FOREST_CONFIG_KEY``, ``fit_bagged_trees`` is therefore used instead. It follows the
    same algorithm but draws its own bootstrap samples.
    """
    aggregates = (agg_func("units_sold") for agg_func in (F.count, F.sum, F.min, F.max))
    row_count, total_units, min_units, max_units = examples.agg(*aggregates).first()
    if not row_count:
        return None

    # Centre the label because a tree with an empty sample predicts 0, which should map to the mean.
    # An integer offset keeps all sums exact, so task completion order cannot affect a split.
    mean_units = total_units // row_count
    label = F.col("units_sold") - mean_units
    key = (*STORE_PRODUCT_KEY, "date")
    threshold = examples.sparkSession.conf.get(
        SMALL_FOREST_CONFIG_KEY, str(_DEFAULT_SMALL_EXAMPLES)
    )
    if row_count > int(threshold):
        model = fit_bagged_trees(examples, FEATURES, label, key, **asdict(settings))
        return Forest(model, mean_units, min_units, max_units)

    min_partitions = min(_FEW_TASKS, math.ceil(row_count / _MIN_TASK_ROWS))
    num_partitions = max(min_partitions, math.ceil(row_count / _MAX_TASK_ROWS))
    partitioned = examples.repartition(num_partitions, *key).sortWithinPartitions(*key)
    estimator = RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        featureSubsetStrategy="all",
    )
    train_df = _assemble_features(partitioned).withColumn("label", label)
    return Forest(estimator.fit(train_df), mean_units, min_units, max_units)


def save_model(spark: SparkSession, forest: Forest, model_dir: str) -> None:
    """Save the forest's ``model`` to a new directory."""
    if isinstance(forest.model, BaggedTrees):
        (StoragePath(spark, model_dir) / _TREES_FILE).create_text(
            json.dumps(asdict(forest.model))
        )
    else:
        forest.model.write().session(spark).save(model_dir)


def load_model(
    spark: SparkSession, model_dir: str
) -> RandomForestRegressionModel | BaggedTrees:
    """Load a model written by ``save_model``."""
    trees_path = StoragePath(spark, model_dir) / _TREES_FILE
    if trees_path.exists():
        return BaggedTrees(**json.loads(trees_path.read_text()))
    return RandomForestRegressionModel.read().session(spark).load(model_dir)


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
