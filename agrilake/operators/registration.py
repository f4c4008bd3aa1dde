"""Bronze file registration: identities, profiles, periods, partition paths and manifests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilake.functions.hashing import sha256_hex
from agrilake.functions.paths import file_geography, last_part, name_any_date, name_iso_date, path_month, path_year
from agrilake.functions.text import place_key, utrim
from agrilake.sources.landed import FILE_KEY, MAX_PAYLOAD_BYTES, file_checksums, file_line_stats
from agrilake.sources.records import parse_array, parse_object
from agrilake.storage import new_folder, saved

BHAVCOPY_PREFIX = "BhavCopy_NCD_CO"
BHAVCOPY_SUFFIX = ".xls"


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def period_columns(path_col: str, time_col: str) -> dict:
    """Year and month from the path, each falling back to the file time."""
    return {
        "year": F.coalesce(path_year(path_col), F.year(time_col)).cast("int"),
        "month": F.coalesce(path_month(path_col), F.month(time_col)).cast("int"),
    }


def month_partition(prefix=None) -> F.Column:
    ym = F.format_string("year=%d/month=%02d", F.col("year"), F.col("month"))
    return ym if prefix is None else F.concat(prefix, F.lit("/"), ym)


def first_seen(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Keep one row per id: the earliest landing (then smallest path)."""
    w = Window.partitionBy(id_col).orderBy("landed_at", "file_path")
    return files.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def jsonl_files(lines: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES, keep_payload: bool = True) -> DataFrame:
    """One row per landed JSONL file with identity, size, counts, period and (optionally) payload."""
    files = file_checksums(lines, max_bytes=max_bytes, keep_payload=keep_payload)
    return files.withColumns(
        {
            "checksum": F.col("file_id"),
            "original_filename": last_part("file_path"),
            "reported_date": name_iso_date("file_path"),
            "data_format": F.lit("jsonl"),
            **period_columns("file_path", "landed_at"),
        }
    )


def first_record_metadata(lines: DataFrame) -> DataFrame:
    """Per file, state, APMC and commodity of the first line that is a JSON object, as written."""
    obj = parse_object(utrim(F.col("line")))
    firsts = (
        lines.select(*FILE_KEY, "line_no", obj.alias("__o"))
        .filter(F.col("__o").isNotNull())
        .groupBy(*FILE_KEY)
        .agg(F.min_by("__o", "line_no").alias("__o"))
    )
    return firsts.select(
        *FILE_KEY,
        F.col("__o")["state"].alias("state_name"),
        F.col("__o")["apmc"].alias("apmc_raw"),
        F.col("__o")["commodity"].alias("commodity_name"),
    )


def _nonempty_or(c: F.Column, default: str) -> F.Column:
    return F.when(F.coalesce(c, F.lit("")) != "", c).otherwise(F.lit(default))


def trade_partition(apmc_norm: F.Column, state_name: F.Column) -> F.Column:
    a = _nonempty_or(apmc_norm, "unknown_apmc")
    s = _nonempty_or(place_key(state_name), "unknown_state")
    return F.concat(F.lit("apmc="), a, F.lit("/state="), s, F.lit("/"), month_partition())


def weather_partition() -> F.Column:
    place = F.coalesce(F.col("place_name_norm"), F.lit(""))
    return (
        F.when(place != "", F.concat(F.lit("place_name_norm="), place, F.lit("/"), month_partition()))
        .when(
            F.col("lat_tile").isNotNull() & F.col("lon_tile").isNotNull(),
            F.concat(
                F.lit("lat_tile="), F.col("lat_tile").cast("string"),
                F.lit("/lon_tile="), F.col("lon_tile").cast("string"),
                F.lit("/"), month_partition(),
            ),
        )
        .otherwise(F.concat(F.lit("unknown_place/"), month_partition()))
    )


def new_files(files: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Files whose id is not yet registered, one per id from its earliest landing."""
    fresh = first_seen(files)
    if registry is not None:
        fresh = fresh.join(registry.select("file_id").distinct(), "file_id", "left_anti")
    return fresh


def _stamp(df: DataFrame, run_id: str, run_ts) -> DataFrame:
    return df.withColumns({"ingest_job_id": F.lit(run_id), "ingest_ts": _ts(run_ts)})


PRICE_FILE_COLUMNS = [
    "file_id", "checksum", "original_filename", "file_path", "file_size_bytes", "year", "month",
    "reported_date", "row_count", "data_format", "partition_path", "raw_payload", "ingest_job_id", "ingest_ts",
]

TRADE_FILE_COLUMNS = [
    "file_id", "checksum", "original_filename", "file_path", "file_size_bytes", "year", "month",
    "reported_date", "row_count", "data_format", "state_name", "apmc_raw", "apmc_norm", "commodity_name",
    "partition_path", "raw_payload", "ingest_job_id", "ingest_ts",
]

WEATHER_FILE_COLUMNS = [
    "file_id", "checksum", "original_filename", "file_path", "file_size_bytes", "year", "month", "row_count",
    "data_format", "country", "state", "district", "place_name_raw", "place_name_norm", "lat", "lon",
    "lat_tile", "lon_tile", "geo_type", "partition_path", "raw_payload", "ingest_job_id", "ingest_ts",
]


def price_file_rows(lines: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES, keep_payload: bool = True) -> DataFrame:
    """Candidate bronze rows for every landed price file (before the registry check)."""
    files = jsonl_files(lines, max_bytes, keep_payload)
    return files.withColumn("partition_path", month_partition())


def trade_file_rows(lines: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    files = jsonl_files(lines, max_bytes).join(first_record_metadata(lines), FILE_KEY, "left")
    files = files.withColumn("apmc_norm", place_key(F.col("apmc_raw")))
    return files.withColumn("partition_path", trade_partition(F.col("apmc_norm"), F.col("state_name")))


def weather_file_rows(landings: DataFrame) -> DataFrame:
    """Candidate bronze rows for every weather landing; a rewritten path is a new id."""
    content = F.col("content")
    arr = parse_array(utrim(content))
    size = F.octet_length(content).cast("bigint")
    geo = file_geography("file_path")
    df = landings.select(
        "file_path",
        "landed_at",
        F.sha2(F.concat(F.encode("file_path", "UTF-8"), F.unhex(F.lit("00")), F.encode(content, "UTF-8")), 256).alias("file_id"),
        size.alias("file_size_bytes"),
        F.coalesce(F.size(arr), F.lit(1)).cast("int").alias("row_count"),
        content.alias("raw_payload"),
        *[v.alias(k) for k, v in geo.items()],
    )
    df = df.withColumns(
        {
            "checksum": F.col("file_id"),
            "original_filename": last_part("file_path"),
            "data_format": F.lit("json"),
            **period_columns("file_path", "landed_at"),
        }
    )
    return df.withColumn("partition_path", weather_partition())


def outcomes(candidates: DataFrame, registry: DataFrame | None) -> DataFrame:
    """The files a run sees, each with what becomes of it.

    Ingested files are the first landing of each id that the registry lacks; every other one is skipped as a
    duplicate. Files without readable text are errored.
    """
    fresh = new_files(candidates.select("file_id", *FILE_KEY), registry).select(*FILE_KEY, F.lit(True).alias("__new"))
    unreadable = F.col("raw_payload").isNull() | ~F.is_valid_utf8(F.coalesce(F.col("raw_payload"), F.lit("")))
    outcome = F.when(unreadable, "errored").when(F.col("__new"), "ingested").otherwise("skipped")
    return candidates.join(fresh, FILE_KEY, "left").withColumn("outcome", outcome).drop("__new")


def run_summary(seen: DataFrame, run_id: str) -> DataFrame:
    """One row that sums up a registration run, from the outcomes of its files. Path lists are sorted."""

    def paths(outcome: str) -> F.Column:
        return F.sort_array(F.collect_list(F.when(F.col("outcome") == outcome, F.col("file_path"))))

    return seen.agg(
        F.count(F.lit(1)).alias("files_scanned"),
        F.count_if(F.col("outcome") == "ingested").alias("files_ingested"),
        F.count_if(F.col("outcome") == "skipped").alias("files_skipped"),
        F.count_if(F.col("outcome") == "errored").alias("files_errored"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "ingested", F.col("row_count"))), F.lit(0)).cast("bigint").alias("total_rows_ingested"),
        paths("ingested").alias("ingested_files"),
        paths("skipped").alias("skipped_files"),
    ).select(F.lit(run_id).alias("run_id"), "*")


def file_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored file table in a folder, or None before the first run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/files")
    known = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.parquet(f"{table}/files") if known else None


def register_run(candidates: DataFrame, table: str, run_id: str, run_ts, columns: list[str]) -> DataFrame:
    """Append the files that the table lacks, and the run's manifest; return every file seen with its outcome.

    The table is a folder that grows with each run and is never rewritten. A run that fails before it wrote
    its files can start again; one that fails after that finds them registered.
    """
    spark = candidates.sparkSession
    staged = new_folder(spark, "seen_files")
    candidates.write.parquet(staged)
    seen = outcomes(spark.read.parquet(staged), file_table(spark, table))
    flags = seen.select("file_id", *FILE_KEY, "row_count", "outcome").transform(saved)
    fresh = flags.filter("outcome = 'ingested'").select(*FILE_KEY)
    new = spark.read.parquet(staged).join(fresh, FILE_KEY, "left_semi")
    _stamp(new, run_id, run_ts).select(*columns).write.mode("append").parquet(f"{table}/files")
    run_summary(flags, run_id).write.mode("append").json(f"{table}/manifests")
    return flags


def appended(table: str, seen: DataFrame) -> DataFrame:
    """The rows that the run which saw these files appended to its table."""
    return file_table(seen.sparkSession, table).join(seen.filter("outcome = 'ingested'").select("file_id"), "file_id", "left_semi")


def futures_files(rows: DataFrame, run_id: str, run_ts) -> DataFrame:
    """One bronze row per daily futures archive, with its first matching sheet and row count."""
    matches = F.col("member").startswith(BHAVCOPY_PREFIX) & F.col("member").endswith(BHAVCOPY_SUFFIX)
    per_member = rows.groupBy("file_path", "member").agg(F.count(F.lit(1)).alias("__rows"))
    chosen = per_member.groupBy("file_path").agg(
        F.min(F.when(matches, F.col("member"))).alias("member"),
    )
    counted = chosen.join(per_member, ["file_path", "member"], "left")
    d = name_iso_date("file_path")
    out = counted.select(
        F.sha2(F.concat(F.encode("file_path", "UTF-8"), F.unhex(F.lit("00"))), 256).alias("file_id"),
        last_part("file_path").alias("original_filename"),
        "file_path",
        d.alias("reported_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.lit("zip").alias("data_format"),
        "member",
        F.coalesce(F.col("__rows"), F.lit(0)).cast("int").alias("row_count"),
    )
    out = out.withColumn("partition_path", month_partition())
    return _stamp(out, run_id, run_ts)


def chosen_futures_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows of each archive's first matching member."""
    matches = F.col("member").startswith(BHAVCOPY_PREFIX) & F.col("member").endswith(BHAVCOPY_SUFFIX)
    chosen = rows.filter(matches).groupBy("file_path").agg(F.min("member").alias("member"))
    return rows.join(chosen, ["file_path", "member"], "left_semi")


def profile_jsonl(lines: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    stats = file_line_stats(lines)
    fmt = F.when(F.col("file_path").endswith(".jsonl") | F.col("file_path").endswith(".jsonl.gz"), "jsonl").when(
        F.col("file_path").endswith(".json"), "json"
    )
    return stats.select(
        *FILE_KEY,
        fmt.alias("data_format"),
        "row_count",
        F.col("file_size_bytes").alias("payload_bytes"),
        F.when(F.col("file_size_bytes") > max_bytes, "too_large").otherwise("kept").alias("payload_state"),
        "blank_lines",
        "malformed_lines",
    )


def profile_json(landings: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    size = F.octet_length("content").cast("bigint")
    arr = parse_array(utrim(F.col("content")))
    return landings.select(
        *FILE_KEY,
        F.lit("json").alias("data_format"),
        F.coalesce(F.size(arr), F.lit(1)).cast("int").alias("row_count"),
        size.alias("payload_bytes"),
        F.when(size > max_bytes, "too_large").otherwise("kept").alias("payload_state"),
        F.lit(0).alias("blank_lines"),
        F.lit(0).alias("malformed_lines"),
    )


def metadata_fingerprints(inventory: DataFrame) -> DataFrame:
    """File ids from path, size and time only: SHA-256 of each, NUL-terminated; content is never read."""
    text = F.concat(
        F.col("rel_path"), F.lit("\u0000"),
        F.col("size_bytes").cast("string"), F.lit("\u0000"),
        F.date_format("modified_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("\u0000"),
    )
    return inventory.select(
        F.lit("metadata").alias("mode"),
        F.concat_ws("/", "root", "rel_path").alias("path"),
        F.col("modified_at").alias("landed_at"),
        sha256_hex(text).alias("file_id"),
    )


DEFAULT_SUFFIXES = (".json", ".jsonl", ".jsonl.gz", ".zip")


def scan_inventory(inventory: DataFrame, root: str = "primary", suffixes=DEFAULT_SUFFIXES) -> DataFrame:
    """Files of one store that a directory scan keeps: matching suffix, not hidden or a marker, not empty."""
    name = last_part("rel_path")
    longest = None
    for s in sorted(suffixes, key=len):
        cond = F.col("rel_path").endswith(s)
        longest = F.when(cond, F.lit(s)) if longest is None else F.when(cond, F.lit(s)).otherwise(longest)
    return (
        inventory.filter(F.col("root") == root)
        .select("rel_path", name.alias("name"), longest.alias("suffix"), "size_bytes", "modified_at")
        .filter(
            F.col("suffix").isNotNull()
            & ~F.col("name").startswith("_")
            & ~F.col("name").startswith(".")
            & (F.col("size_bytes") > 0)
        )
    )


def inventory_periods(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "root",
        "rel_path",
        *[v.alias(k) for k, v in period_columns("rel_path", "modified_at").items()],
        name_any_date("rel_path").alias("day"),
    )


MERGE_POLICIES = ("skip", "overwrite", "keeplarger", "rename", "backup")


def merge_plan(source: DataFrame, dest: DataFrame, policy: str = "skip", run_ts: _dt.datetime | None = None) -> DataFrame:
    """Action per source file when merging `source` into `dest` by relative path."""
    if policy not in MERGE_POLICIES:
        raise ValueError(f"unknown merge policy {policy!r}; expected one of {MERGE_POLICIES}")
    run_ts = run_ts or _dt.datetime(2025, 1, 1)
    stamp = run_ts.strftime("_%Y%m%d_%H%M%S")
    src = source.select("rel_path", F.col("size_bytes").alias("source_size"))
    dst = dest.select("rel_path", F.col("size_bytes").alias("dest_size"))
    j = src.join(dst, "rel_path", "left")
    exists = F.col("dest_size").isNotNull()
    if policy == "skip":
        conflict = F.lit("skip")
    elif policy in ("overwrite", "backup"):
        conflict = F.lit("overwrite")
    elif policy == "keeplarger":
        conflict = (
            F.when(F.col("source_size") > F.col("dest_size"), "overwrite")
            .when(F.col("source_size") == F.col("dest_size"), "skip")
            .otherwise("keep")
        )
    else:
        conflict = F.lit("rename")
    action = F.when(~exists, "copy").otherwise(conflict)
    renamed = F.when(
        F.col("rel_path").rlike(r"[^/]\.[^./]*$"),
        F.regexp_replace(F.col("rel_path"), r"(\.[^./]*)$", stamp + "$1"),
    ).otherwise(F.concat(F.col("rel_path"), F.lit(stamp)))
    new_path = (
        F.when(F.col("action").isin("skip", "keep"), F.lit(None).cast("string"))
        .when(F.col("action") == "rename", renamed)
        .otherwise(F.col("rel_path"))
    )
    return j.withColumn("action", action).withColumn("new_path", new_path).select(
        "rel_path", "action", "new_path", "source_size", "dest_size"
    )
