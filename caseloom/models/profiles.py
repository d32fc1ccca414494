"""Cluster children's questionnaires into symptom profiles that the total score alone does not show."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.care import POSITIVELY_SCORED_ITEMS, INDIVIDUAL_CARE, CareProgram
from caseloom.functions.literals import is_in
from caseloom.models.kmeans import cluster
from caseloom.operators.events import stage_events
from caseloom.operators.values import pivot_values
from caseloom.runtime.scratch import materialize
from caseloom.schema import ENROLLMENT, EVENT
from caseloom.sources.parquet import write_table
from caseloom.sources.tracker import Tracker


def cluster_symptom_profiles(
    tracker: Tracker,
    output_path: str,
    num_profiles: int = 4,
    care: CareProgram = INDIVIDUAL_CARE,
) -> DataFrame:
    """Assign a ``profile`` to each non-deleted consultation with a complete questionnaire.

    A questionnaire is complete if every item is a single digit. Profiles are numbered from mildest to most severe.
    Writes each profile's size and mean item scores to ``output_path``.
    """
    score_expr = f"IF({is_in('value', '0123456789')}, try_cast(value AS INT), NULL)"
    answers = pivot_values(
        tracker, {item: (item, score_expr) for item in POSITIVELY_SCORED_ITEMS}
    ).dropna()
    points = materialize(
        stage_events(tracker, care.consultation)
        .select(ENROLLMENT, EVENT)
        .join(answers, EVENT)
    )
    assignments = cluster(
        points, POSITIVELY_SCORED_ITEMS, num_profiles
    ).withColumnRenamed("cluster", "profile")
    item_means = (F.expr(f"avg({item}) AS {item}") for item in POSITIVELY_SCORED_ITEMS)
    write_table(
        assignments.groupBy("profile").agg(F.expr("count(*) AS size"), *item_means),
        output_path,
    )
    return assignments.select(ENROLLMENT, EVENT, "profile", "distance")
