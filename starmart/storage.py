"""Where jobs keep intermediate and output data.

Jobs never pick a machine-local folder: they write below the shared folder that
the cluster names in ``spark.checkpoint.dir`` (or below a folder the caller
passes), so that lost executors and restarted drivers find the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is ``spark.checkpoint.dir``, or the folder set with
    ``SparkContext.setCheckpointDir``; a job never picks one itself.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared folder."""
    return shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/starmart/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Cuts the lineage: a lost executor rereads files instead of recomputing, and
    the planner sees the table's real size.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
