"""Models that predict care outcomes from a patient's first consultation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE, CareProgram
from caseloom.functions.clinical import UNCHANGED_RATING
from caseloom.functions.literals import is_in
from caseloom.models.additive import AdditiveModel, fit_linear, fit_logistic
from caseloom.operators.facts import CaseFacts, Field
from caseloom.runtime.scratch import materialize
from caseloom.sources.parquet import write_table
from caseloom.sources.tracker import Tracker

# Severity and improvement are both rated from 1 to 7.
_RATINGS = [str(rating) for rating in range(1, 8)]
FEATURE_LEVELS = {
    "severity": [*_RATINGS, "unknown"],
    "medicated": ["false", "true"],
    "remote": ["false", "true"],
}


@dataclass(frozen=True)
class ImprovementFit:
    """Training results: each rated case's ``probability`` of improvement, and the ``log_loss`` per split."""

    scored: DataFrame
    metrics: DataFrame


def train_improvement_model(
    tracker: Tracker,
    output_path: str,
    first_test_year: int = 2024,
    care: CareProgram = INDIVIDUAL_CARE,
) -> ImprovementFit:
    """Fit a logistic regression that predicts whether a case is rated improved at its last consultation.

    Uses closed cases with at least two consultations. Cases closed in or after ``first_test_year`` are held out as
    the test set. Writes ``model`` and ``metrics`` under ``output_path``.
    """
    facts = CaseFacts(tracker)
    rating = facts.last(Field(care.consultation, mh.IMPROVEMENT)).text
    cases = materialize(
        facts.select(
            where=f"{facts.has(care.closure)} AND {facts.count(care.consultation)} >= 2 AND {is_in(rating, _RATINGS)}",
            **_build_feature_exprs(facts, care),
            split=f"IF(year({facts.first_event(care.closure).date}) >= {first_test_year}, 'test', 'train')",
            improved=f"{rating} < '{UNCHANGED_RATING}'",
        )
    )
    fit_logistic(cases.filter("split = 'train'"), FEATURE_LEVELS, "improved").save(
        tracker.spark, f"{output_path}/model"
    )
    log_odds = AdditiveModel.load(tracker.spark, f"{output_path}/model").predictor
    scored = cases.selectExpr("*", f"1 / (1 + exp(-{log_odds})) AS probability")
    metrics = scored.groupBy("split").agg(
        F.expr("count(*) AS cases"),
        F.expr("avg(-ln(IF(improved, probability, 1 - probability))) AS log_loss"),
    )
    return ImprovementFit(scored, write_table(metrics, f"{output_path}/metrics"))


def train_consultation_need_model(
    tracker: Tracker, output_path: str, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Fit a linear regression for total consultations on closed cases, then score every case with a consultation.

    The target is log-transformed so that one very large enrollment cannot dominate the fit. Writes ``model`` and the
    predictions for ``open_cases`` under ``output_path``.
    """
    facts = CaseFacts(tracker)
    cases = materialize(
        facts.select(
            where=facts.has(care.consultation),
            **_build_feature_exprs(facts, care),
            closed=facts.has(care.closure),
            consultations=facts.count(care.consultation),
        )
    )
    fit_linear(cases.filter("closed"), FEATURE_LEVELS, "ln(consultations)").save(
        tracker.spark, f"{output_path}/model"
    )
    log_count = AdditiveModel.load(tracker.spark, f"{output_path}/model").predictor
    scored = cases.selectExpr("*", f"exp({log_count}) AS predicted")
    write_table(scored.filter("NOT closed"), f"{output_path}/open_cases")
    return scored


def _build_feature_exprs(facts: CaseFacts, care: CareProgram) -> dict[str, str]:
    severity, medicated, face_to_face = (
        facts.first(Field(care.consultation, code)).text
        for code in (mh.SEVERITY, mh.MEDICATED, mh.FACE_TO_FACE)
    )
    return {
        "severity": f"IF({is_in(severity, _RATINGS)}, {severity}, 'unknown')",
        "medicated": f"{medicated} <=> 'true'",
        "remote": f"{face_to_face} <=> 'false'",
    }
