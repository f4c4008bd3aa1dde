"""Type-2 change history over business keys, in one window pass.

Incoming rows are applied in a total arrival order. Per key, a row whose hash
equals the key's current latest version is skipped; any other row becomes the
next version and supersedes the previous one. Because a skipped row always has
the hash of the last kept row, "keep a row when its hash differs from the
previous row's" over the arrival order gives exactly the sequential result, so
the whole batch is one shuffle on the key plus a window.

History rows of touched keys take part as the first rows of their key, which
makes any split of the input into successive runs give the same history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FLAG_TYPES = {
    "version": "int",
    "is_latest": "boolean",
    "superseded_by": "string",
    "superseded_at": "timestamp_ntz",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "ingest_job_id": "string",
}
HISTORY_FLAGS = list(_FLAG_TYPES)


def _key_cols(keys: list[str]):
    return [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"__k{i}") for i, k in enumerate(keys)]


def with_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the comparison key columns (__k0, __k1, ...): each key part as text, null as ''."""
    return df.select("*", *_key_cols(keys))


def key_window(keys: list[str]):
    """Window over the comparison key columns added by with_key."""
    return Window.partitionBy(*[f"__k{i}" for i in range(len(keys))])


def version_rows(
    incoming: DataFrame,
    keys: list[str],
    order: list[str],
    history: DataFrame | None = None,
    run_id: str = "run",
    run_ts: _dt.datetime | None = None,
    hash_col: str = "record_hash",
    id_col: str = "row_id",
) -> DataFrame:
    """Annotate incoming rows (and touched history rows) with version outcomes.

    Returns every row with `outcome`: 'inserted' (a new version), 'skipped'
    (equal to its key's latest), 'superseded' (a stored latest row that a new
    version replaced) or 'unchanged' (a stored latest row still latest).
    Version columns (version, is_latest, superseded_by, superseded_at,
    created_at, updated_at, ingest_job_id) are set on all but skipped rows.
    Keys compare with null equal to ''.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz") if run_ts is not None else F.lit(None).cast("timestamp_ntz")
    kcols = [f"__k{i}" for i in range(len(keys))]
    if not all(k in incoming.columns for k in kcols):
        incoming = with_key(incoming, keys)
    inc = incoming.select("*", F.lit(1).alias("__src"), F.lit(None).cast("int").alias("__v0"))
    for c in HISTORY_FLAGS:
        if c in inc.columns:
            inc = inc.drop(c)
    if history is not None:
        latest = history.filter("is_latest").select("*", *_key_cols(keys))
        touched = latest.join(inc.select(*kcols).distinct(), kcols, "left_semi")
        hist = touched.select(
            *[F.col(c) for c in inc.columns if c in touched.columns and c not in ("__src", "__v0")],
            F.lit(0).alias("__src"),
            F.col("version").cast("int").alias("__v0"),
            *[F.col(c) for c in HISTORY_FLAGS],
        )
        both = inc.unionByName(hist, allowMissingColumns=True)
    else:
        both = inc.withColumns({c: F.lit(None).cast(t) for c, t in _FLAG_TYPES.items()})
    # Without stored rows the order is that of arrival alone, so windows of the caller in that order share the sort.
    ordered = ["__src", *order] if history is not None else order
    w = Window.partitionBy(*kcols).orderBy(*ordered)
    prev = F.lag(hash_col).over(w)
    marked = both.withColumn("__keep", prev.isNull() | (F.col(hash_col) != prev) | (F.col("__src") == 0))
    # The running count of kept rows gives the version, the next kept row's id
    # gives superseded_by. LEAD finds it in the same order, so rows are sorted once;
    # a frame of all later rows would start anew at each row. A stored row is the
    # first of its key, so what has been seen so far includes it. Skipped rows stay
    # in place, so no filter-and-union copies the input plan.
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.coalesce(F.max("__v0").over(upto), F.lit(0)) if history is not None else F.lit(0)
    has_hist = F.max((F.col("__src") == 0).cast("int")).over(upto) if history is not None else F.lit(0)
    kept_so_far = F.sum(F.col("__keep").cast("int")).over(upto)
    parts, rows = (", ".join(f"`{c}`" for c in names) for names in (kcols, ordered))
    nxt = F.expr(f"lead(CASE WHEN __keep THEN `{id_col}` END) IGNORE NULLS OVER (PARTITION BY {parts} ORDER BY {rows})")
    versioned = marked.withColumns({"__version": (base + kept_so_far - has_hist).cast("int"), "__next": nxt})
    is_hist = F.col("__src") == 0
    keep = F.col("__keep")
    out = versioned.withColumns(
        {
            "outcome": F.when(~keep, "skipped")
            .when(is_hist & F.col("__next").isNotNull(), "superseded")
            .when(is_hist, "unchanged")
            .otherwise("inserted"),
            "version": F.when(keep, F.col("__version")),
            "is_latest": F.when(keep, F.col("__next").isNull()),
            "superseded_by": F.when(keep, F.col("__next")),
            "superseded_at": F.when(keep & F.col("__next").isNotNull(), ts),
            "created_at": F.when(is_hist, F.col("created_at")).when(keep, ts),
            "updated_at": F.when(is_hist & F.col("__next").isNull(), F.col("updated_at")).when(keep, ts),
            "ingest_job_id": F.when(is_hist, F.col("ingest_job_id")).when(keep, F.lit(run_id)),
        }
    )
    return out.drop("__keep", "__version", "__next", "__v0", *kcols)


def history_after(annotated: DataFrame, history: DataFrame | None, keys: list[str]) -> DataFrame:
    """The full history after a run: untouched stored rows plus this run's versions."""
    new_rows = annotated.filter(F.col("outcome") != "skipped").drop("outcome", "__src")
    if history is None:
        return new_rows
    kcols = [f"__k{i}" for i in range(len(keys))]
    touched_keys = annotated.filter(F.col("__src") == 0).select(*_key_cols(keys)).distinct()
    hist = history.select("*", *_key_cols(keys))
    untouched_latest = hist.filter("is_latest").join(touched_keys, kcols, "left_anti")
    older = hist.filter(~F.col("is_latest"))
    rest = untouched_latest.unionByName(older).drop(*kcols)
    return rest.unionByName(new_rows.select(*rest.columns))


def keep_first(
    incoming: DataFrame,
    keys: list[str],
    order: list[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """First arrival per key wins, as version 1; keys already stored are not loaded again."""
    w = Window.partitionBy(*keys).orderBy(*order)
    first = incoming.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
    if existing is not None:
        first = first.join(existing.select(*keys).distinct(), keys, "left_anti")
    return first.withColumns({"version": F.lit(1), "is_latest": F.lit(True)})


def latest_rows(history: DataFrame) -> DataFrame:
    """The current version of every key."""
    return history.filter("is_latest")


def versions_newest_first(history: DataFrame, keys: list[str]) -> DataFrame:
    """Every version with its rank (1 = newest) and the key's version count."""
    kc = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    w = Window.partitionBy(*kc).orderBy(F.col("version").desc())
    return history.withColumns(
        {"rank": F.row_number().over(w).cast("int"), "version_count": F.count(F.lit(1)).over(Window.partitionBy(*kc)).cast("int")}
    )
