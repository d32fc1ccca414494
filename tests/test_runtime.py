"""Tests for shared scratch storage and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path


def _make_cluster_session_stub(settings: dict[str, str]) -> SimpleNamespace:
    """Build a minimal stub of a cluster SparkSession for resolving scratch paths."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=settings)


def test_scratch_path_uses_configured_checkpoint_directory():
    session = _make_cluster_session_stub({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/caseloom-")
    assert new_scratch_path(session) != new_scratch_path(session)


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(_make_cluster_session_stub({}))


def test_materialize_checkpoints_rows_to_files(spark):
    materialized_df = materialize(
        spark.range(5).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') AS token"
        )
    )
    assert list(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )
    assert materialized_df.sort("token").collect() == sorted(materialized_df.collect())


def test_all_actions_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
