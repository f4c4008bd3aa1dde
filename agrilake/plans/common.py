"""Shared run settings and session helpers for the end-to-end jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from agrilake.storage import new_folder, saved

# Run identity used when a job is called without one. Jobs stamp these on the
# rows they write, so a fixed default keeps reruns reproducible.
DEFAULT_RUN_ID = "run-0001"
DEFAULT_RUN_TS = _dt.datetime(2025, 1, 1, 0, 0, 0)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output in the cluster's shared folder."""
    return new_folder(spark, name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a long plan to the shared folder (survives executor loss)."""
    return saved(df)
