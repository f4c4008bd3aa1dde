"""Where intermediate data and job output go: folders that every machine of the cluster can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`; where that is unset, one inside the session's warehouse."""
    return spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path inside the shared folder that nothing has used yet."""
    return f"{shared_folder(spark).rstrip('/')}/agrilake/{name}/{uuid.uuid4().hex}"


def saved(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the shared folder, so that a lost executor costs none of it."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()
