"""Train each model on a directory of tracker tables, save it to a new scratch path, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.models.profiles import cluster_symptom_profiles
from caseloom.models.prognosis import (
    train_consultation_need_model,
    train_improvement_model,
)
from caseloom.runtime.scratch import new_scratch_path
from caseloom.sources.store import open_tracker


def improvement_model(spark: SparkSession, input_path: str) -> DataFrame:
    """Predict each closed case's probability of being rated improved, given its first consultation."""
    return train_improvement_model(
        open_tracker(spark, input_path), new_scratch_path(spark)
    ).scored


def consultation_need_model(spark: SparkSession, input_path: str) -> DataFrame:
    """Predict the total number of consultations per case, for staff planning."""
    return train_consultation_need_model(
        open_tracker(spark, input_path), new_scratch_path(spark)
    )


def child_profile_clusters(spark: SparkSession, input_path: str) -> DataFrame:
    """Assign each complete child questionnaire to one of four symptom profiles."""
    return cluster_symptom_profiles(
        open_tracker(spark, input_path), new_scratch_path(spark)
    )
