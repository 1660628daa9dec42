"""Tests for the large-dataset forest: parity with Spark ML trees and bootstrap sampling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from shelfline.forecasting import bagged_trees, features
from shelfline.forecasting.bagged_trees import (
    BaggedTrees,
    bootstrap_draws,
    fit_bagged_trees,
)
from shelfline.forecasting.forest import (
    SMALL_FOREST_CONFIG_KEY,
    ForestSettings,
    fit_forest,
)
from shelfline.plans.saved_forest import load_forest, train_and_save
from shelfline.sources.publishing import Output
from tests.support import record, make_tables

FEATURE_COLUMNS = ["fine", "mostly_zero", "coarse"]


@pytest.fixture(scope="module")
def examples(spark):
    rng, num_rows = np.random.default_rng(3), 3001
    pdf = pd.DataFrame(
        {
            "id": range(num_rows),
            "fine": rng.integers(0, 900, num_rows) / 7,
            "mostly_zero": rng.integers(0, 200, num_rows)
            * (rng.random(num_rows) < 0.4),
            "coarse": rng.integers(1, 13, num_rows),
        }
    )
    signal = (
        3 * pdf.fine
        + 2 * pdf.mostly_zero
        + 20 * pdf.coarse
        + rng.normal(0, 30, num_rows)
    )
    pdf["label"] = signal.round().where(pdf.coarse > 2, -400)
    return spark.createDataFrame(pdf)


def predictions(model, df) -> np.ndarray:
    return (
        model.transform(df)
        .select("id", "prediction")
        .toPandas()
        .sort_values("id")
        .values
    )


def test_trees_match_spark_ml_on_the_same_bootstrap_samples(spark, examples):
    train_df = examples.withColumns(
        {name: F.floor(F.col(name) / 10) for name in FEATURE_COLUMNS[:2]}
    )
    params = {"trees": 3, "max_depth": 3, "max_bins": 32, "seed": 42}
    actual = predictions(
        fit_bagged_trees(train_df, FEATURE_COLUMNS, F.col("label"), ["id"], **params),
        train_df,
    )

    pdf = train_df.withColumn("key_hash", F.xxhash64(F.lit(42), "id")).toPandas()
    assemble = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform
    expected = []
    for tree_index in range(3):
        bootstrap_sample = pdf.loc[
            pdf.index.repeat(bootstrap_draws(pdf.key_hash.values, tree_index))
        ]
        model = DecisionTreeRegressor(maxDepth=3).fit(
            assemble(spark.createDataFrame(bootstrap_sample))
        )
        expected.append(predictions(model, assemble(train_df)))
    assert actual == pytest.approx(np.mean(expected, axis=0), abs=1e-9)


def test_high_cardinality_feature_binning_matches_spark_ml(examples, monkeypatch):
    monkeypatch.setattr(
        bagged_trees, "bootstrap_draws", lambda keys, _: np.ones(len(keys))
    )
    monkeypatch.setattr(bagged_trees, "_CHUNK_ROWS", 100)
    params = {"trees": 1, "max_depth": 6, "max_bins": 16, "seed": 42}
    model = fit_bagged_trees(
        examples, FEATURE_COLUMNS, F.col("label"), ["id"], **params
    )
    assembled_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(examples)
    expected = predictions(
        DecisionTreeRegressor(maxDepth=6, maxBins=16).fit(assembled_df), assembled_df
    )
    assert list(map(len, model.edges)) == [15, 15, 11]
    assert predictions(model, examples) == pytest.approx(expected, abs=1e-9)


def test_each_example_is_binned_once_regardless_of_tree_depth(
    spark, examples, monkeypatch
):
    binned_count = spark.sparkContext.accumulator(0)
    original_bins = bagged_trees._bins

    def count_and_bin(edges, columns):
        binned_count.add(len(columns[0]))
        return original_bins(edges, columns)

    monkeypatch.setattr(bagged_trees, "_bins", count_and_bin)
    fit_bagged_trees(
        examples,
        FEATURE_COLUMNS,
        F.col("label"),
        ["id"],
        trees=2,
        max_depth=3,
        max_bins=8,
        seed=1,
    )
    assert binned_count.value == examples.count()


def test_bootstrap_draws_are_poisson_and_uncorrelated_across_trees():
    key_hashes = np.random.default_rng(5).integers(-(2**63), 2**63, 100_000)
    draws = np.array(
        [bootstrap_draws(key_hashes, tree_index) for tree_index in range(100)]
    )
    frequencies = np.bincount(draws.ravel())[:5] / draws.size
    assert frequencies == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6, 24]), abs=0.001
    )
    assert np.abs(np.corrcoef(draws) - np.eye(100)).max() < 0.02


def test_large_forest_round_trips_and_is_independent_of_row_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SMALL_FOREST_CONFIG_KEY, 5)
    records = [
        record(week_number, units_sold=week_number * 7 % 10)
        for week_number in range(42)
    ]
    inventory = make_tables(session, tmp_path / "in", inventory=records).inventory
    output = Output(session, str(tmp_path), "training")
    settings = ForestSettings(max_depth=2)
    train_and_save(inventory, output, settings)

    train_df = features.examples(inventory)
    loaded = load_forest(output.current())
    refitted = fit_forest(train_df.repartition(5), settings)
    assert isinstance(loaded.model, BaggedTrees) and len(loaded.model.trees) == 100
    assert max(map(len, loaded.model.trees)) == 7
    assert sorted(loaded.predict(train_df).collect()) == sorted(
        refitted.predict(train_df).collect()
    )
