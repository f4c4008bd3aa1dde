"""Stored layers shared by the jobs of one session.

The pipeline is layered: bronze history, the market dimension, silver daily
tables and gold features are each built once and then read by every later
job, as stored tables would be. A layer is written to the cluster's
shared checkpoint folder (reliable storage, so it survives executor loss)
the first time a job needs it, and reused while its input tables are
unchanged: the key includes the size and modification time of every input
table, read through the Hadoop file system of the path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from agrilake.storage import new_folder

_STORED: dict[tuple, DataFrame] = {}


def _fingerprint(spark: SparkSession, root: str, tables: list[str]) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{t}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append((t, None))
            continue
        st = fs.getFileStatus(p)
        if st.isDirectory():
            it = fs.listFiles(p, True)
            size, mtime = 0, 0
            while it.hasNext():
                f = it.next()
                size += f.getLen()
                mtime = max(mtime, f.getModificationTime())
            parts.append((t, size, mtime))
        else:
            parts.append((t, st.getLen(), st.getModificationTime()))
    return tuple(parts)


def stored(spark: SparkSession, root: str, name: str, tables: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The layer `name` over `tables` under `root`, written as Parquet once per session.

    Later jobs read only the columns they need.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"), name, _fingerprint(spark, root, tables))
    df = _STORED.get(key)
    if df is None:
        path = new_folder(spark, name)
        build().write.parquet(path)
        df = _STORED[key] = spark.read.parquet(path)
    return df


_VALUES: dict[tuple, object] = {}


def remembered(spark: SparkSession, root: str, name: str, tables: list[str], build: Callable[[], object]):
    """A value (such as a saved model's folder) built once per session while its inputs are unchanged."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), name, _fingerprint(spark, root, tables))
    if key not in _VALUES:
        _VALUES[key] = build()
    return _VALUES[key]


def forget() -> None:
    """Drop all stored layers of this process (their checkpoint files stay with the session)."""
    _STORED.clear()
    _VALUES.clear()
