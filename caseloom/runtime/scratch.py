"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return the checkpointed DataFrame."""
    _get_shared_root(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_shared_root(spark).rstrip('/')}/caseloom-{uuid.uuid4().hex}"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="caseloom-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root
