"""Daily weather series: expanding provider responses and writing location-month files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilake.operators.sinks import write_named_files
from agrilake.storage import saved

LOCAL_TZ = "Asia/Kolkata"


def _epoch() -> F.Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def local_date_of_epoch(seconds, tz: str = LOCAL_TZ) -> F.Column:
    """Calendar date in `tz` of a UTC epoch second (independent of the session time zone)."""
    utc_wall = F.timestamp_add("SECOND", seconds, _epoch())
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))


def epoch_of_local_midnight(day, tz: str = LOCAL_TZ) -> F.Column:
    """UTC epoch seconds of 00:00 in `tz` on `day`."""
    d = F.col(day) if isinstance(day, str) else day
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), d.cast("timestamp_ntz"))
    local_days = F.unix_date(F.to_date(utc_wall)).cast("long")
    secs_of_day = F.hour(utc_wall) * 3600 + F.minute(utc_wall) * 60 + F.second(utc_wall)
    return local_days * 86400 + secs_of_day


def responses_from_rows(rows: DataFrame, id_cols: list[str], measures: list[str], tz: str = LOCAL_TZ) -> DataFrame:
    """Build one response per id: start/end epochs, a daily interval and a value array per measure.

    Days between the first and last date without a row, or with a null
    value, hold null. Each response spans at most one landing's days, so the
    per-id arrays stay small.
    """
    w = Window.partitionBy(*id_cols, "date").orderBy("source_row_number")
    one = rows.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    grouped = one.groupBy(*id_cols).agg(
        F.min("date").alias("range_start"),
        F.max("date").alias("range_end"),
        F.map_from_entries(F.collect_list(F.struct("date", F.struct(*measures)))).alias("__by_day"),
    )
    days = F.sequence(F.col("range_start"), F.col("range_end"))

    def values_of(m):
        return F.transform(days, lambda d: F.element_at(F.col("__by_day"), d)[m])

    arrays = {m: values_of(m) for m in measures}
    return grouped.select(
        *id_cols,
        "range_start",
        "range_end",
        epoch_of_local_midnight(F.col("range_start"), tz).alias("start_epoch"),
        epoch_of_local_midnight(F.date_add("range_end", 1), tz).alias("end_epoch"),
        F.lit(86400).alias("interval_s"),
        *[a.alias(m) for m, a in arrays.items()],
    )


def expand_daily_series(responses: DataFrame, id_cols: list[str], measures: list[str], tz: str = LOCAL_TZ) -> DataFrame:
    """One row per step start + i*interval below end (end exclusive), dated on the local calendar.

    Rows outside the inclusive requested range [range_start, range_end] are dropped.
    """
    n = F.ceil((F.col("end_epoch") - F.col("start_epoch")) / F.col("interval_s")).cast("int")
    steps = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    exploded = responses.select("*", F.explode(steps).alias("__i"))
    ts = F.col("start_epoch") + F.col("__i").cast("long") * F.col("interval_s")
    out = exploded.select(
        *id_cols,
        local_date_of_epoch(ts, tz).alias("date"),
        "range_start",
        "range_end",
        *[F.get(F.col(m), F.col("__i")).cast("double").alias(m) for m in measures],
    )
    return out.filter(F.col("date").between(F.col("range_start"), F.col("range_end"))).drop("range_start", "range_end")


def write_location_months(rows: DataFrame, out: str, measures: list[str]) -> DataFrame:
    """Write one JSON array to the file at each `path` (sorted by date, nulls kept); return path and day count.

    Writing again replaces the files that `rows` names and leaves the others.
    """
    day = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), *[F.col(m) for m in measures])
    files = rows.groupBy("path").agg(
        F.to_json(F.sort_array(F.collect_list(day)), {"ignoreNullFields": "false"}).alias("value"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).transform(saved)
    write_named_files(files.select(F.col("path").alias("target_path"), "value"), out, [])
    return files.select("path", "days")
