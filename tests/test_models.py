"""Tests that compare the models with row-level reference fits and evaluate them on held-out cases."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from caseloom.care import POSITIVELY_SCORED_ITEMS
from caseloom.models import kmeans, queries
from caseloom.models.additive import AdditiveModel, fit_logistic
from caseloom.models.profiles import cluster_symptom_profiles
from caseloom.models.prognosis import (
    FEATURE_LEVELS,
    train_consultation_need_model,
    train_improvement_model,
)
from caseloom.sources.store import open_tracker
from caseloom.specs import specification
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.records import CLOSURE, CONSULTATION, Records

FEATURES = f"programinstanceid, {', '.join(FEATURE_LEVELS)}"
RATED_CASES_SQL = f"""SELECT {FEATURES}, split, improved FROM ({specification("case_features")})
                  WHERE closed AND consultations >= 2 AND improved IS NOT NULL"""


@pytest.fixture(scope="module")
def large_export(data_root) -> str:
    return str(data_root / "sf0.1")


def one_hot_encode_features(cases: pd.DataFrame) -> np.ndarray:
    return pd.get_dummies(cases[list(FEATURE_LEVELS)].astype(str)).to_numpy(float)


def log_loss(labels, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def test_improvement_model(spark, large_export, output):
    fit = train_improvement_model(open_tracker(spark, large_export), output)
    assert_matches_sql(fit.scored.drop("probability"), RATED_CASES_SQL, large_export)
    cases = fit.scored.toArrow().to_pandas()
    train = cases[cases.split == "train"]
    test = cases[cases.split == "test"]

    features = one_hot_encode_features(train)
    weights = np.zeros(one_hot_encode_features(train).shape[1])
    for _ in range(3000):
        weights -= (
            features.T
            @ (1 / (1 + np.exp(-features @ weights)) - train.improved.to_numpy())
            / len(train)
        )
    reference_probability = 1 / (1 + np.exp(-features @ weights))
    assert (
        log_loss(train.improved, train.probability)
        <= log_loss(train.improved, reference_probability) + 1e-4
    )

    test_loss = log_loss(test.improved, test.probability)
    assert test_loss < log_loss(test.improved, train.improved.mean())
    assert fit.metrics.where("split = 'test'").first().log_loss == pytest.approx(
        test_loss
    )


def test_invalid_values_fall_back_to_default_features(spark, messy_export):
    assert_matches_sql(
        queries.improvement_model(spark, messy_export).drop("probability"),
        RATED_CASES_SQL,
        messy_export,
    )


def test_perfect_separation_yields_finite_model(spark, output):
    df = spark.range(1000).selectExpr(
        "id % 4 AS level", "id % 4 = 0 OR (id % 4 = 1 AND id < 500) AS label"
    )
    model = fit_logistic(df, {"level": ["0", "1", "2", "3", "unseen"]}, "label")
    model.save(spark, output)
    assert AdditiveModel.load(spark, output) == model
    odds = np.exp(
        [model.intercept + effect for effect in model.effects["level"].values()]
    )
    assert (odds / (1 + odds))[:4] == pytest.approx([1, 0.5, 0, 0], abs=1e-3)


@pytest.mark.parametrize("data", ["large_export", "messy_export"])
def test_consultation_need_model(spark, request, data, output):
    export = request.getfixturevalue(data)
    scored_df = train_consultation_need_model(open_tracker(spark, export), output)
    expected = f"SELECT {FEATURES}, closed, consultations FROM ({specification('case_features')})"
    assert_matches_sql(scored_df.drop("predicted"), expected, export)
    assert_same_rows(
        spark.read.parquet(f"{output}/open_cases"), scored_df.where("NOT closed")
    )

    closed = scored_df.where("closed").toArrow().to_pandas()
    weights, *_ = np.linalg.lstsq(
        one_hot_encode_features(closed), np.log(closed.consultations)
    )
    assert np.log(closed.predicted).to_numpy() == pytest.approx(
        one_hot_encode_features(closed) @ weights, abs=1e-3
    )


def test_models_return_neutral_predictions_without_training_data(spark, tmp_path):
    records = (
        Records()
        .visit(1, CONSULTATION, "01-01")
        .visit(2, CONSULTATION, "01-02", {14: "2"})
    )
    open_export = records.export(tmp_path / "open")
    assert_same_rows(
        queries.consultation_need_model(spark, open_export),
        [(1, "unknown", False, False, False, 2, 1.0)],
    )
    assert queries.child_profile_clusters(spark, open_export).isEmpty()
    closed_export = records.visit(3, CLOSURE, "02-01").export(tmp_path / "closed")
    assert_same_rows(
        queries.improvement_model(spark, closed_export),
        [(1, "unknown", False, False, "test", True, 0.5)],
    )


def test_symptom_profiles(spark, large_export, output):
    items = ", ".join(
        f"max(whole) FILTER (code = '{item}') AS {item}"
        for item in POSITIVELY_SCORED_ITEMS
    )
    answers_sql = f"""SELECT programstageinstanceid, {items} FROM ({specification("consultation_readings")})
                  WHERE regexp_full_match(value, '[0-9]') GROUP BY ALL"""
    complete_answers = run_sql(answers_sql, large_export).to_pandas().dropna()
    assignments = (
        cluster_symptom_profiles(open_tracker(spark, large_export), output)
        .toArrow()
        .to_pandas()
    )
    assert sorted(assignments.programstageinstanceid) == sorted(
        complete_answers.programstageinstanceid
    )

    merged = assignments.merge(complete_answers)
    _check_clusters(
        merged[list(POSITIVELY_SCORED_ITEMS)].to_numpy(float),
        merged.profile.to_numpy(),
        merged.distance.to_numpy(),
    )
    saved_profiles = (
        spark.read.parquet(output).toArrow().to_pandas().sort_values("profile")
    )
    assert list(saved_profiles["size"]) == list(merged.groupby("profile").size())
    centroids = merged.groupby("profile")[list(POSITIVELY_SCORED_ITEMS)].mean()
    assert saved_profiles[list(POSITIVELY_SCORED_ITEMS)].to_numpy() == pytest.approx(
        centroids.to_numpy()
    )


@pytest.fixture
def overlapping_clouds(spark):
    rng = Random(2)
    points = [
        (rng.gauss(x, 1.5), rng.gauss(y, 1.5))
        for x, y in [(0, 0), (0, 4), (5, 1), (6, 6)] * 500
    ]
    return spark.createDataFrame(points, "x double, y double")


def test_kmeans_converges_on_overlapping_clusters(overlapping_clouds):
    clustered = kmeans.cluster(overlapping_clouds, ["x", "y"], 4).toArrow().to_pandas()
    _check_clusters(
        clustered[["x", "y"]].to_numpy(),
        clustered.cluster.to_numpy(),
        clustered.distance.to_numpy(),
    )


def test_kmeans_raises_when_not_converged(overlapping_clouds, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_STEPS", 2)
    with pytest.raises(kmeans.ConvergenceError):
        kmeans.cluster(overlapping_clouds, ["x", "y"], 4)


def test_kmeans_assigns_rare_outliers_to_separate_cluster(spark):
    points = spark.range(600_000).selectExpr(
        *(
            f"IF(id % 60000 = 7, 9, id % 3) AS {item}"
            for item in POSITIVELY_SCORED_ITEMS
        )
    )
    cluster_sizes = (
        kmeans.cluster(points, POSITIVELY_SCORED_ITEMS, 4)
        .groupBy("cluster", "distance")
        .count()
    )
    assert_same_rows(
        cluster_sizes,
        [(0, 0.0, 200_000), (1, 0.0, 199_990), (2, 0.0, 200_000), (3, 0.0, 10)],
    )


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    clustered = kmeans.cluster(spark.range(6).selectExpr("id % 2 AS x"), ["x"], 4)
    assert_same_rows(clustered, [(0, 0, 0.0), (1, 1, 0.0)] * 3)


def _check_clusters(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray
) -> None:
    def compute_squared_distances(assignment: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [
                points[assignment == label].mean(axis=0)
                for label in np.unique(assignment)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert distances == pytest.approx(
        compute_squared_distances(labels)[np.arange(len(points)), labels]
    )
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.99

    reference_costs = []
    for seed in range(10):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        assignment = (
            ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(40):
            assignment = compute_squared_distances(assignment).argmin(axis=1)
        reference_costs.append(compute_squared_distances(assignment).min(axis=1).sum())
    assert distances.sum() <= 1.02 * min(reference_costs)
