"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starstream.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starstream-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/run-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so the result can be reused and survives executor loss.

    Unlike a checkpoint, Parquet gives each reader column pruning and predicate pushdown.
    """
    spark = rows.sparkSession
    path = f"{files.make_temporary_folder(spark, get_scratch_root(spark))}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
