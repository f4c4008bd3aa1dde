"""Table constraints, acceptance gates and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "violation", "detail", "occurrences"]


def _detail(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def constraint_violations(history: DataFrame, table: str, id_col: str, key: list[str], required: list[str],
                          parents: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, version-uniqueness, latest-flag, not-null and foreign-key violations.

    Each check is one aggregate or anti join; correct tables give no rows.
    """
    kc = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in key]
    out = []
    dup_id = history.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    out.append(dup_id.select(F.lit("duplicate_row_id").alias("violation"), F.col(id_col).cast("string").alias("detail"), "n"))
    keyed = history.select(*kc, "version", "is_latest")
    dup_v = keyed.groupBy(*key, "version").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    out.append(dup_v.select(F.lit("duplicate_version"), _detail([*key, "version"]), "n"))
    lat = keyed.groupBy(*key).agg(F.count_if("is_latest").alias("latest"), F.count(F.lit(1)).alias("n")).filter("latest != 1")
    out.append(lat.select(F.lit("latest_count"), _detail(key), "n"))
    nulls = history.filter(" OR ".join(f"{c} IS NULL" for c in required))
    out.append(
        nulls.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).select(F.lit("null_required"), F.col(id_col).cast("string"), "n")
    )
    for col, parent in parents.items():
        orphan = history.select(col).join(parent.select(col).distinct(), col, "left_anti")
        out.append(orphan.groupBy(col).agg(F.count(F.lit(1)).alias("n")).select(F.lit(f"orphan_{col}"), F.col(col).cast("string"), "n"))
    res = out[0].toDF("violation", "detail", "occurrences")
    for o in out[1:]:
        res = res.unionByName(o.toDF("violation", "detail", "occurrences"))
    return res.select(F.lit(table).alias("table_name"), "violation", "detail", F.col("occurrences").cast("bigint"))


def unique_key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values occurring more than once (an empty result means the key holds)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")


def assert_unique(df: DataFrame, key: list[str], what: str) -> None:
    dup = unique_key_violations(df, key).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {key} is not unique, e.g. {dup[0].asDict()}")
