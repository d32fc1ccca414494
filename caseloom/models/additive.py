"""Additive models with one effect per level of a few categorical features.

The row count and mean label of each combination of levels are sufficient statistics for these models. Spark
aggregates them in a single pass, regardless of how many iterations the fit takes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.literals import literal, is_in, translate

# Feature column -> its levels as strings. The product of the cardinalities bounds the number of combinations.
Levels = Mapping[str, Sequence[str]]

_INTERCEPT = "intercept"
# Just enough L2 regularization to keep effects finite when a level predicts the label perfectly.
_RIDGE_PENALTY = 1e-6
_NEWTON_STEPS = 200


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    effects: Mapping[str, Mapping[str, float]]

    @property
    def predictor(self) -> str:
        """SQL expression for the linear predictor: the intercept plus the row's effects."""
        terms = (
            translate(f"CAST({feature} AS STRING)", levels, "DOUBLE")
            for feature, levels in self.effects.items()
        )
        return f"({' + '.join([literal(self.intercept), *terms])})"

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory as a table of feature, level and effect."""
        rows = [(_INTERCEPT, "", self.intercept)]
        rows += [
            (feature, level, effect)
            for feature, levels in self.effects.items()
            for level, effect in levels.items()
        ]
        values_sql = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
        spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS model(feature, level, effect)"
        ).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        effects: dict[str, dict[str, float]] = {}
        effects_df = spark.read.schema(
            "feature string, level string, effect double"
        ).parquet(path)
        for feature, level, effect in sorted(effects_df.collect()):
            effects.setdefault(feature, {})[level] = effect
        return cls(effects.pop(_INTERCEPT)[""], effects)


def fit_linear(df: DataFrame, levels: Levels, label: str) -> AdditiveModel:
    """Fit a least-squares model for the numeric expression ``label``. On empty input, every effect is 0."""
    design, sample_weights, means = _aggregate_by_levels(df, levels, label)
    gram = design.T @ (design * sample_weights[:, None]) + _RIDGE_PENALTY * np.eye(
        design.shape[1]
    )
    return _build_model(
        levels, np.linalg.solve(gram, design.T @ (sample_weights * means))
    )


def fit_logistic(df: DataFrame, levels: Levels, label: str) -> AdditiveModel:
    """Fit a logistic regression for the boolean expression ``label``. Effects are on the log-odds scale."""
    design, sample_weights, positive_rates = _aggregate_by_levels(df, levels, label)
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (sample_weights * (probabilities - positive_rates))
            + _RIDGE_PENALTY * coefficients
        )
        hessian = design.T @ (
            design * (sample_weights * probabilities * (1 - probabilities))[:, None]
        ) + _RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        # Damp the Newton step so that no log odds change by more than 1, to avoid overshooting.
        coefficients -= step / np.abs(design @ step).max(initial=1)
        if np.abs(step).max() < 1e-9:
            break
    return _build_model(levels, coefficients)


def _aggregate_by_levels(
    df: DataFrame, levels: Levels, label: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the one-hot design row, fraction of rows and mean label for each observed combination of levels."""
    groups = (
        df.selectExpr(
            *(f"CAST({feature} AS STRING) AS {feature}" for feature in levels),
            f"CAST({label} AS DOUBLE) AS label",
        )
        .filter(
            " AND ".join(
                is_in(feature, feature_levels)
                for feature, feature_levels in levels.items()
            )
        )
        .groupBy(*levels)
        .agg(F.expr("count(*) AS size"), F.expr("avg(label) AS mean"))
        .take(math.prod(map(len, levels.values())))
    )
    groups.sort()
    terms = _list_terms(levels)
    design = np.array(
        [
            [1, *(group[feature] == level for feature, level in terms)]
            for group in groups
        ],
        dtype=float,
    )
    counts = np.array([group["size"] for group in groups], dtype=float)
    means = np.array([group["mean"] for group in groups], dtype=float)
    return (
        design.reshape(len(groups), 1 + len(terms)),
        counts / max(counts.sum(), 1),
        means,
    )


def _list_terms(levels: Levels) -> list[tuple[str, str]]:
    return [
        (feature, level)
        for feature, feature_levels in levels.items()
        for level in feature_levels
    ]


def _build_model(levels: Levels, coefficients: np.ndarray) -> AdditiveModel:
    effect_by_term = dict(
        zip(_list_terms(levels), coefficients[1:].tolist(), strict=True)
    )
    effects = {
        feature: {level: effect_by_term[feature, level] for level in feature_levels}
        for feature, feature_levels in levels.items()
    }
    return AdditiveModel(float(coefficients[0]), effects)
