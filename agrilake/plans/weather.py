"""Daily weather jobs: register landings, parse daily records, version them and rebuild files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.dates import ymd
from agrilake.functions.hashing import hash32, path_content_id
from agrilake.functions.numbers import py_float_text, sorted_json_object
from agrilake.functions.paths import file_geography, last_part, month_abbr
from agrilake.operators import registration as reg
from agrilake.operators.parsing import WEATHER_MEASURES, typed_weather
from agrilake.operators.versioning import version_rows
from agrilake.plans.common import DEFAULT_RUN_ID, DEFAULT_RUN_TS, work_dir
from agrilake.plans.layers import stored
from agrilake.sources.records import weather_elements
from agrilake.sources.tables import read_table

WEATHER_KEY = ["lat", "lon", "date"]
WEATHER_ORDER = ["landed_at", "file_path", "source_row_number"]


def weather_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_files")


GEO_COLUMNS = ["country", "state", "district", "place_name_raw", "place_name_norm", "lat", "lon", "lat_tile", "lon_tile", "geo_type"]


def filename_geography(spark: SparkSession, root: str) -> DataFrame:
    """Country, state, district, place and coordinates parsed from each weather file name."""
    paths = weather_files(spark, root).select("file_path").distinct()
    geo = file_geography("file_path")
    return paths.select("file_path", *[geo[k].alias(k) for k in GEO_COLUMNS])


def register_weather_files(spark: SparkSession, root: str, table: str | None = None,
                           run_id: str = DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Append every weather landing with an unseen checksum to the bronze file table; return those rows."""
    table = table or work_dir(spark, "weather_files")
    seen = reg.register_run(reg.weather_file_rows(weather_files(spark, root)), table, run_id, run_ts, reg.WEATHER_FILE_COLUMNS)
    return reg.appended(table, seen)


PARSED_WEATHER_COLUMNS = [
    "file_id", "source_row_number", "state", "district", "place_name_norm", "lat", "lon", "lat_tile", "lon_tile",
    "date", *WEATHER_MEASURES,
]


def typed_weather_rows(landings: DataFrame) -> DataFrame:
    """Typed daily rows of every landing with the file's id and geography on each row."""
    geo = file_geography("file_path")
    files = landings.select(
        "file_path", "landed_at", "content",
        path_content_id("file_path", "content").alias("file_id"),
        *[geo[k].alias(k) for k in ("state", "district", "place_name_norm", "lat", "lon", "lat_tile", "lon_tile")],
    )
    elems = weather_elements(files.select("file_path", "landed_at", "content"))
    typed = typed_weather(elems)
    return typed.join(files.drop("content"), ["file_path", "landed_at"], "inner").filter(F.col("date").isNotNull())


def registered_landings(landings: DataFrame) -> DataFrame:
    """Landings whose path and content did not land before."""
    known = reg.first_seen(landings.select("file_path", "landed_at", path_content_id("file_path", "content").alias("file_id")))
    return landings.join(known, ["file_path", "landed_at"], "left_semi")


def parse_weather_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily weather records with date, 16 measures and file geography."""
    return typed_weather_rows(weather_files(spark, root)).select(*PARSED_WEATHER_COLUMNS)


HISTORY_COLUMNS = [
    "row_id", "file_id", "file_path", "landed_at", "source_row_number", "lat", "lon", "date", "state", "district",
    "place_name_norm", "lat_tile", "lon_tile", *WEATHER_MEASURES, "record_hash", "version", "is_latest",
    "superseded_by", "has_nulls", "is_complete", "null_field_count", "ingest_job_id", "superseded_at",
    "created_at", "updated_at",
]


def weather_history(landings: DataFrame, history: DataFrame | None = None, run_id: str = DEFAULT_RUN_ID,
                    run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Annotated versioning of every daily weather row (see versioning.version_rows)."""
    rows = typed_weather_rows(registered_landings(landings))
    if history is not None:
        rows = rows.join(history.select("file_id").distinct(), "file_id", "left_anti")
    rid = F.concat_ws(
        "|", F.col("file_id"), ymd("date"),
        F.coalesce(py_float_text("lat"), F.lit("None")), F.coalesce(py_float_text("lon"), F.lit("None")),
    )
    ided = rows.withColumns({"row_id": hash32(rid), "record_hash": hash32(sorted_json_object(WEATHER_MEASURES))})
    return version_rows(ided, WEATHER_KEY, WEATHER_ORDER, history=history, run_id=run_id, run_ts=run_ts)


def weather_versions(spark: SparkSession, root: str) -> DataFrame:
    """The full bronze weather history with all 16 measures."""

    def build():
        ann = weather_history(weather_files(spark, root))
        return ann.filter(F.col("outcome") != "skipped").select(*HISTORY_COLUMNS)

    return stored(spark, root, "bronze_weather_history", ["weather_files"], build)


def version_weather_rows(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 weather history per coordinate pair and day."""
    return weather_versions(spark, root).select(
        "row_id", "file_id", "lat", "lon", "date", "place_name_norm", "temperature_2m_mean", "rain_sum",
        "precipitation_sum", "record_hash", "version", "is_latest", "superseded_by", "has_nulls", "is_complete",
        "null_field_count",
    )


def latest_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather_versions(spark, root).filter("is_latest")


def convert_weather_units(spark: SparkSession, root: str) -> DataFrame:
    """Latest daily weather in silver units: °C, mm, % and m/s."""
    from agrilake.operators.silver import silver_units

    return silver_units(latest_weather(spark, root)).select(
        "lat", "lon", "date", "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min",
        "wind_speed_10m_max", "wind_speed_10m_mean", "wind_speed_10m_min", "relative_humidity_2m_mean",
        "wind_direction_10m_dominant", "precip_mm", "precip_alt_mm",
    )


def forecast_errors(rows: DataFrame) -> DataFrame:
    """How far forecasts were off from archived values, per measure and days ahead.

    rows: typed daily values with their file. A location is a file's name, so places that share coordinates
    stay apart. Where a day was archived twice, or forecast twice on one day, only what landed last counts.
    """
    measures = [m for m in WEATHER_MEASURES if m != "wind_direction_10m_dominant"]
    name = last_part("file_path")
    named = rows.withColumns({"location": F.regexp_replace(name, r"(_forecast)?\.json$", ""), "forecast": name.endswith("_forecast.json"), "issued": F.to_date("landed_at")})
    last = F.max_by(F.struct(*measures), F.struct(*WEATHER_ORDER))
    archive = named.filter(~F.col("forecast")).groupBy("location", "date").agg(last.alias("was"))
    ahead = F.datediff("date", "issued")
    forecasts = named.filter(F.col("forecast") & (ahead >= 0)).groupBy("location", "date", ahead.alias("lead_days")).agg(last.alias("said"))
    sums = []
    for m in measures:
        was, said = F.col(f"was.{m}"), F.col(f"said.{m}")
        both = was.isNotNull() & said.isNotNull()
        means = [F.avg(F.when(both, x)).alias(n) for x, n in ((said, "mean_forecast"), (was, "mean_archive"), (F.abs(said - was), "mae"))]
        sums.append(F.struct(F.lit(m).alias("measure"), F.count_if(both).alias("pairs"), *means))
    per_lead = forecasts.join(archive, ["location", "date"]).groupBy("lead_days").agg(F.array(*sums).alias("found"))
    return per_lead.select("lead_days", F.inline("found")).filter("pairs > 0").select("measure", "lead_days", "pairs", "mean_forecast", "mean_archive", "mae")


def verify_weather_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Errors of stored weather forecasts, once archive data for the same days has landed."""
    return forecast_errors(typed_weather_rows(weather_files(spark, root)))


def expand_weather_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows from (start, end, interval, value arrays) responses built from each landing."""
    from agrilake.operators.series import expand_daily_series, responses_from_rows

    rows = typed_weather_rows(weather_files(spark, root))
    responses = responses_from_rows(rows, ["file_path", "landed_at"], ["temperature_2m_mean", "rain_sum", "precipitation_sum"])
    return expand_daily_series(responses, ["file_path", "landed_at"], ["temperature_2m_mean", "rain_sum", "precipitation_sum"])


def write_weather_months(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write latest daily weather as one JSON array file per location stem, mode and month."""
    from agrilake.operators.series import write_location_months

    latest = latest_weather(spark, root)
    name = last_part("file_path")
    stem = F.regexp_replace(F.regexp_replace(name, r"\.json$", ""), "_forecast$", "")
    is_fc = F.regexp_replace(name, r"\.json$", "").endswith("_forecast")
    rows = latest.withColumns({"stem": stem, "mode": F.when(is_fc, "forecast").otherwise("archive")})
    target = F.concat(
        F.year("date").cast("string"), F.lit("/"), month_abbr("date"), F.lit("/"), F.col("stem"),
        F.when(F.col("mode") == "forecast", "_forecast.json").otherwise(".json"),
    )
    return write_location_months(rows.withColumn("path", target), out or work_dir(spark, "weather_months"), WEATHER_MEASURES)
