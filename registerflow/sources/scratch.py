"""Working space in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from registerflow.session import is_local, temporary_settings

# Clean up shuffle files when a step finishes, and limit the size of Arrow batches sent to Python workers.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. A checkpoint directory is required except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="registerflow-")).as_uri())
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/registerflow/{sc.applicationId}/{label}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed once and survives executor loss.

    Unlike an RDD checkpoint, the Parquet copy has size statistics and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "step")
    with temporary_settings(df.sparkSession, STEP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
