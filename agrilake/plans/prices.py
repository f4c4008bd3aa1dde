"""Daily market-price jobs: register landed files, parse, version and serve current prices.

Every public function here takes (spark, root), where root is the folder
holding the feed tables, and returns a DataFrame. They compose the operators
in `agrilake.operators`; the plans stay declarative so Catalyst can prune
columns and share shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilake.functions.dates import PRICE_DATE_FORMATS, matched_format, parse_date, ymd
from agrilake.functions.hashing import hash32, pipe_join
from agrilake.functions.numbers import sorted_json_object
from agrilake.functions.paths import name_iso_date
from agrilake.functions.text import filename_stem, place_key, slug
from agrilake.operators import registration as reg
from agrilake.operators.parsing import PRICE_MEASURES, PRICE_RAW_FIELDS, raw_price_fields, typed_prices
from agrilake.operators.versioning import history_after, key_window, version_rows, versions_newest_first, with_key
from agrilake.plans.common import DEFAULT_RUN_ID, DEFAULT_RUN_TS, work_dir
from agrilake.plans.layers import stored
from agrilake.sources.landed import FILE_KEY
from agrilake.sources.records import files_without_records, is_json_string, numbered, price_objects, price_records
from agrilake.sources.tables import read_table
from agrilake.storage import saved

PRICE_KEY = ["state_name", "district_name", "market_name", "commodity_name", "variety", "grade", "reported_date"]

# Reference SQL (DuckDB) for the distinct market triples written as non-empty JSON strings.
DISTINCT_MARKETS_SQL = """
WITH r AS (
    SELECT trim(line, ' \t\n\r') AS l FROM price_lines
    WHERE json_valid(trim(line, ' \t\n\r')) AND json_type(trim(line, ' \t\n\r')) = 'OBJECT'
)
SELECT DISTINCT json_extract_string(l, '$.state_name') AS state_name,
       json_extract_string(l, '$.district_name') AS district_name,
       json_extract_string(l, '$.market_name') AS market_name
FROM r
WHERE json_type(l, '$.state_name') = 'VARCHAR' AND json_type(l, '$.district_name') = 'VARCHAR'
  AND json_type(l, '$.market_name') = 'VARCHAR'
  AND json_extract_string(l, '$.state_name') <> '' AND json_extract_string(l, '$.district_name') <> ''
  AND json_extract_string(l, '$.market_name') <> ''
"""

# Reference SQL (DuckDB) for the three name styles of every market name written as a JSON string.
MARKET_NAME_STYLES_SQL = r"""
WITH r AS (
    SELECT trim(line, ' \t\n\r') AS l FROM price_lines
    WHERE json_valid(trim(line, ' \t\n\r')) AND json_type(trim(line, ' \t\n\r')) = 'OBJECT'
), n AS (
    SELECT DISTINCT json_extract_string(l, '$.market_name') AS market_name FROM r
    WHERE json_type(l, '$.market_name') = 'VARCHAR'
)
SELECT market_name,
       CASE WHEN trim(market_name) = '' THEN NULL
            ELSE trim(regexp_replace(regexp_replace(lower(trim(market_name)), '[^\p{L}\p{N}_]+', '_', 'g'), '_+', '_', 'g'), '_')
       END AS place,
       regexp_replace(regexp_replace(lower(trim(market_name)), '\s+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS slug,
       regexp_replace(regexp_replace(trim(market_name), '\s+', '_', 'g'), '[^A-Za-z0-9_.\-]', '', 'g') AS filename
FROM n
"""

_PRICE_RECORDS_SQL = """
WITH lines AS (
    SELECT file_path, landed_at, line_no, trim(line, ' \t\n\r') AS l FROM price_lines
), recs AS (
    SELECT file_path, landed_at, line_no, l,
           row_number() OVER (PARTITION BY file_path, landed_at ORDER BY line_no)::INTEGER AS source_row_number
    FROM lines WHERE json_valid(l) AND json_type(l) = 'OBJECT'
)"""

# Reference SQL (DuckDB) for the records of every price file, numbered after dropping bad lines.
PRICE_PAYLOAD_RECORDS_SQL = _PRICE_RECORDS_SQL + """
SELECT file_path, landed_at, source_row_number, l AS record, 'ok' AS status FROM recs
UNION ALL
SELECT DISTINCT file_path, landed_at, NULL::INTEGER, NULL::VARCHAR, 'no_records' FROM price_lines p
WHERE NOT EXISTS (SELECT 1 FROM recs r WHERE r.file_path = p.file_path AND r.landed_at = p.landed_at)
"""

# Reference SQL (DuckDB) for the null and completeness flags of every price record.
PRICE_QUALITY_FLAGS_SQL = _PRICE_RECORDS_SQL + """, f AS (
    SELECT file_path, landed_at, source_row_number,
           (json_type(l, '$.state_name') IS NULL OR json_type(l, '$.state_name') = 'NULL'
               OR (json_type(l, '$.state_name') = 'VARCHAR' AND json_extract_string(l, '$.state_name') = ''))::INTEGER
         + (json_type(l, '$.district_name') IS NULL OR json_type(l, '$.district_name') = 'NULL'
               OR (json_type(l, '$.district_name') = 'VARCHAR' AND json_extract_string(l, '$.district_name') = ''))::INTEGER
         + (json_type(l, '$.market_name') IS NULL OR json_type(l, '$.market_name') = 'NULL'
               OR (json_type(l, '$.market_name') = 'VARCHAR' AND json_extract_string(l, '$.market_name') = ''))::INTEGER
         + (json_type(l, '$.commodity_name') IS NULL OR json_type(l, '$.commodity_name') = 'NULL'
               OR (json_type(l, '$.commodity_name') = 'VARCHAR' AND json_extract_string(l, '$.commodity_name') = ''))::INTEGER
         + (json_type(l, '$.reported_date') IS NULL OR json_type(l, '$.reported_date') = 'NULL'
               OR (json_type(l, '$.reported_date') = 'VARCHAR' AND json_extract_string(l, '$.reported_date') = ''))::INTEGER
           AS missing,
           (coalesce(json_type(l, '$.arrivals') = 'NULL', false))::INTEGER
         + (coalesce(json_type(l, '$.min_price') = 'NULL', false))::INTEGER
         + (coalesce(json_type(l, '$.max_price') = 'NULL', false))::INTEGER
         + (coalesce(json_type(l, '$.modal_price') = 'NULL', false))::INTEGER AS nulls
    FROM recs
)
SELECT file_path, landed_at, source_row_number, nulls > 0 AS has_nulls, missing = 0 AS is_complete,
       (missing + nulls)::INTEGER AS null_field_count
FROM f
"""

# Reference SQL (DuckDB) for every reported-date spelling, read by the ordered price formats.
PRICE_DATE_SPELLINGS_SQL = _PRICE_RECORDS_SQL + """, d AS (
    SELECT DISTINCT json_extract_string(l, '$.reported_date') AS raw FROM recs
    WHERE json_type(l, '$.reported_date') = 'VARCHAR'
), t AS (
    SELECT raw, trim(raw, ' \t\n\r') AS x FROM d
)
SELECT raw,
       CAST(coalesce(try_strptime(x, '%d %b %Y'), try_strptime(x, '%d-%b-%Y'), try_strptime(x, '%Y-%m-%d'),
                     try_strptime(x, '%d/%m/%Y')) AS DATE) AS parsed,
       CASE WHEN try_strptime(x, '%d %b %Y') IS NOT NULL THEN 'd MMM yyyy'
            WHEN try_strptime(x, '%d-%b-%Y') IS NOT NULL THEN 'd-MMM-yyyy'
            WHEN try_strptime(x, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN try_strptime(x, '%d/%m/%Y') IS NOT NULL THEN 'd/M/yyyy' END AS matched_format
FROM t
"""
ARRIVAL_ORDER = ["landed_at", "file_path", "source_row_number"]

HISTORY_COLUMNS = [
    "row_id", "file_id", "source_row_number", "state_name", "district_name", "market_name", "market_name_norm",
    "commodity_name", "commodity_group", "variety", "grade", "reported_date", "arrivals", "min_price",
    "max_price", "modal_price", "record_hash", "version", "is_latest", "superseded_by", "has_nulls",
    "is_complete", "null_field_count", "ingest_job_id", "superseded_at", "created_at", "updated_at",
]


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_lines")


def registered_files(lines: DataFrame) -> DataFrame:
    """(file_path, landed_at, file_id) of every registered price file: first landing per id."""
    sums = reg.file_checksums(lines, keep_payload=False).select(*FILE_KEY, "file_id")
    return reg.first_seen(sums)


def typed_records(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Typed price records of registered files, numbered per file, with the file id.

    Records are typed before they are numbered, so their texts and maps take no part in the shuffle.
    """
    files = registered_files(lines) if files is None else files
    typed = kept_columns(typed_prices(price_objects(lines), PRICE_DATE_FORMATS))
    return numbered(typed, files.select(*FILE_KEY, "file_id")).drop("line_no")


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Registered price files of the table under root, stored once per session."""
    return stored(spark, root, "bronze_price_files", ["price_lines"], lambda: registered_files(price_lines(spark, root)))


def stored_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed price records (accepted and rejected) of the table under root, stored once per session."""
    return stored(spark, root, "bronze_price_records", ["price_lines"],
                  lambda: typed_records(price_lines(spark, root), stored_files(spark, root)))


def kept_columns(typed: DataFrame) -> DataFrame:
    """Typed columns only; the text of a record stays where it was rejected."""
    return typed.withColumn("record", F.when(F.col("reject_reason").isNotNull(), F.col("record"))).drop("fields")


def identified(valid: DataFrame) -> DataFrame:
    """Add row_id and record_hash to accepted price records (comparison key columns kept).

    row_id hashes file id, business key and day; a key that already occurred
    earlier in the same file also gets its source row number, so every
    record has its own id. The earlier-occurrence test reuses the key window
    that versioning needs, so both share one shuffle.
    """
    keyed = with_key(valid, PRICE_KEY)
    w = key_window(PRICE_KEY).orderBy(*ARRIVAL_ORDER)
    base = pipe_join("file_id", "state_name", "district_name", "market_name", "commodity_name", "variety", "grade", ymd("reported_date"))
    repeat = F.lag("file_id").over(w) == F.col("file_id")
    rid_text = F.when(repeat, F.concat(base, F.lit("|"), F.col("source_row_number").cast("string"))).otherwise(base)
    return keyed.withColumns({"row_id": hash32(rid_text), "record_hash": hash32(sorted_json_object(PRICE_MEASURES))})


def price_history(lines: DataFrame, run_id: str = DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS, history: DataFrame | None = None,
                  parsed_files: DataFrame | None = None) -> DataFrame:
    """The full price history after a run over `lines`.

    history: the stored history that the run continues. parsed_files: file_id of every file that earlier
    runs parsed, also of those that made no version; they are not applied again.
    """
    valid = typed_records(lines).filter(F.col("reject_reason").isNull())
    if parsed_files is not None:
        valid = valid.join(parsed_files.select("file_id").distinct(), "file_id", "left_anti")
    annotated = version_rows(identified(valid), PRICE_KEY, ARRIVAL_ORDER, history=with_arrival(history), run_id=run_id, run_ts=run_ts).transform(saved)
    return history_after(annotated, with_arrival(history), PRICE_KEY).select(*HISTORY_COLUMNS)


def with_arrival(history: DataFrame | None) -> DataFrame | None:
    """Stored rows come before all new ones of their key, so their own arrival no longer matters."""
    return history if history is None else history.withColumns({"landed_at": F.lit(None).cast("timestamp_ntz"), "file_path": F.lit(None).cast("string")})


# ---------------------------------------------------------------- queries


def register_price_files(spark: SparkSession, root: str, table: str | None = None,
                         run_id: str = DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Append every landed daily file whose checksum is new to the bronze file table; return those rows."""
    table = table or work_dir(spark, "price_files")
    seen = reg.register_run(reg.price_file_rows(price_lines(spark, root)), table, run_id, run_ts, reg.PRICE_FILE_COLUMNS)
    return reg.appended(table, seen)


def explode_price_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of each registered price file; files without one are 'no_records'."""
    lines = price_lines(spark, root)
    files = stored_files(spark, root)
    recs = price_records(lines, files.select(*FILE_KEY))
    ok = recs.select(*FILE_KEY, "source_row_number", "record", F.lit("ok").alias("status"))
    empty = files_without_records(lines.join(files.select(*FILE_KEY), FILE_KEY, "left_semi"), recs).select(
        *FILE_KEY,
        F.lit(None).cast("int").alias("source_row_number"),
        F.lit(None).cast("string").alias("record"),
        F.lit("no_records").alias("status"),
    )
    return ok.unionByName(empty)


PARSED_COLUMNS = [
    "file_id", "source_row_number", "state_name", "district_name", "market_name", "market_name_norm",
    "commodity_name", "commodity_group", "variety", "grade", "reported_date", "arrivals", "min_price",
    "max_price", "modal_price", "country", "year", "month", "day",
]


def parse_price_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated price records with normalised market name and date parts."""
    typed = stored_records(spark, root)
    return typed.filter(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS)


def quarantine_price_records(spark: SparkSession, root: str) -> DataFrame:
    """Rejected price records with file, position, reason and raw text."""

    def build() -> DataFrame:
        rejected = stored_records(spark, root).filter(F.col("reject_reason").isNotNull())
        return rejected.select("file_id", "source_row_number", "reject_reason", "record")

    return stored(spark, root, "price_quarantine", ["price_lines"], build)


def flag_price_quality(spark: SparkSession, root: str) -> DataFrame:
    """Null and completeness flags of every price record, judged on the raw record."""
    typed = stored_records(spark, root)
    return typed.select(*FILE_KEY, "source_row_number", "has_nulls", "is_complete", "null_field_count")


def identify_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row identity and measure hash of each accepted price record."""
    typed = stored_records(spark, root).filter(F.col("reject_reason").isNull())
    return identified(typed).select("file_id", "source_row_number", "row_id", "record_hash")


def version_price_rows(spark: SparkSession, root: str, history: DataFrame | None = None, parsed_files: DataFrame | None = None,
                       run_id: str = DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The full type-2 price history after applying every registered file once (see price_history)."""
    if history is not None or parsed_files is not None or run_id != DEFAULT_RUN_ID or run_ts != DEFAULT_RUN_TS:
        return price_history(price_lines(spark, root), run_id, run_ts, history, parsed_files)

    return stored_history(spark, root).select(*HISTORY_COLUMNS)


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The price history after one run with default settings and each row's landing time, stored once per session."""

    def build() -> DataFrame:
        valid = stored_records(spark, root).filter(F.col("reject_reason").isNull())
        ann = version_rows(identified(valid), PRICE_KEY, ARRIVAL_ORDER, run_id=DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS)
        return ann.filter(F.col("outcome") != "skipped").select(*HISTORY_COLUMNS, "landed_at")

    return stored(spark, root, "bronze_price_history", ["price_lines"], build)


RUN_COLUMNS = ["row_id", *PRICE_KEY, "version", "is_latest", "superseded_by", *PRICE_MEASURES]


def history_in_runs(lines: DataFrame, cut: _dt.datetime) -> DataFrame:
    """The history after two runs: files that landed before `cut`, then all files over the stored history.

    created_run and superseded_run tell which run made a version and which one its successor.
    """
    second_ts = DEFAULT_RUN_TS + _dt.timedelta(days=1)
    early = lines.filter(F.col("landed_at") < F.lit(cut).cast("timestamp_ntz"))
    first = price_history(early, "run-1", DEFAULT_RUN_TS).transform(saved)
    parsed = registered_files(early).select("file_id").transform(saved)
    both = price_history(lines, "run-2", second_ts, first, parsed)
    ended = F.when(F.col("superseded_at") == F.lit(DEFAULT_RUN_TS).cast("timestamp_ntz"), 1).when(F.col("superseded_at").isNotNull(), 2)
    return both.select(*RUN_COLUMNS, F.when(F.col("ingest_job_id") == "run-1", 1).otherwise(2).alias("created_run"), ended.alias("superseded_run"))


def early_cut(lines: DataFrame) -> _dt.datetime:
    """A tenth of the time from the first landing to the last: some files land before it, most after."""
    low, high = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    return (low + (high - low) / 10).replace(microsecond=0) if low else DEFAULT_RUN_TS


def latest_prices_before(spark: SparkSession, root: str, cut: _dt.datetime) -> DataFrame:
    """Current price per business key as it was when only the files that landed before `cut` were there."""
    early = stored_records(spark, root).filter(F.col("reject_reason").isNull() & (F.col("landed_at") < F.lit(cut).cast("timestamp_ntz")))
    return version_rows(identified(early), PRICE_KEY, ARRIVAL_ORDER).filter((F.col("outcome") != "skipped") & F.col("is_latest"))


def price_history_in_runs(spark: SparkSession, root: str, cut: _dt.datetime | None = None) -> DataFrame:
    """The price history built in two runs, each version compared with the history of a single run."""
    lines = price_lines(spark, root)
    cut = cut or early_cut(lines)
    single = version_price_rows(spark, root).select(F.struct(*RUN_COLUMNS).alias("one"))
    both = history_in_runs(lines, cut)
    joined = both.join(single, both["row_id"] == F.col("one.row_id"), "left")
    return joined.withColumn("same_in_one_run", F.struct(*RUN_COLUMNS).eqNullSafe(F.col("one"))).drop("one")


LATEST_COLUMNS = [*PRICE_KEY, "row_id", "version", "modal_price", "min_price", "max_price", "arrivals"]


def latest_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current price per business key after all corrections."""
    hist = version_price_rows(spark, root)
    return hist.filter("is_latest").select(*LATEST_COLUMNS)


def price_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every corrected price key, newest first."""
    hist = version_price_rows(spark, root)
    ranked = versions_newest_first(hist, PRICE_KEY).filter(F.col("version_count") > 1)
    return ranked.select(*PRICE_KEY, "version", "rank", "version_count", "modal_price", "row_id", "file_id")


def parse_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per-file and total counts of inserted, skipped, superseding and rejected records, kept with each file's status."""
    return stored(spark, root, "price_parse_manifest", ["price_lines"], lambda: parse_counts(spark, root))


def parse_counts(spark: SparkSession, root: str) -> DataFrame:
    files = stored_files(spark, root)
    typed = stored_records(spark, root)
    ann = version_rows(identified(typed.filter(F.col("reject_reason").isNull())), PRICE_KEY, ARRIVAL_ORDER)
    outcomes = ann.select("file_id", "outcome", "version").unionByName(
        typed.filter(F.col("reject_reason").isNotNull()).select("file_id", F.lit("rejected").alias("outcome"), F.lit(None).cast("int").alias("version"))
    )
    counts = outcomes.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if((F.col("outcome") == "inserted") & (F.col("version") > 1)).alias("updated"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    )
    per_file = files.select("file_id").join(counts, "file_id", "left").na.fill(0, ["records", "inserted", "skipped", "updated", "rejected"])
    status = (
        F.when(F.col("records") == 0, "ERROR").when(F.col("rejected") > 0, "PARSED_WITH_WARNINGS").otherwise("PARSED")
    )
    per_file = per_file.withColumn("parse_status", status)
    cnt = ["records", "inserted", "skipped", "updated", "rejected"]
    total = per_file.agg(*[F.sum(c).cast("bigint").alias(c) for c in cnt]).select(
        F.lit(None).cast("string").alias("file_id"), *cnt, F.lit(None).cast("string").alias("parse_status")
    )
    cols = ["file_id", *[F.col(c).cast("bigint").alias(c) for c in cnt], "parse_status"]
    return per_file.select(*cols).unionByName(total.select(*cols))


def price_change_slice(spark: SparkSession, root: str) -> DataFrame:
    """Current modal price per market series and day, with its change over the next seven days."""
    hist = version_price_rows(spark, root)
    series = ["state_name", "district_name", "market_name_norm", "commodity_name"]
    daily = (
        hist.filter(F.col("is_latest") & F.col("modal_price").isNotNull())
        .groupBy(*series, "reported_date")
        .agg(F.median("modal_price").alias("modal"))
    )
    return daily.withColumn("change_7d", forward_change(daily, series, "reported_date", "modal")).select(
        *series, "reported_date", "modal", "change_7d"
    )


def forward_change(df: DataFrame, series: list[str], date_col: str, value: str, horizon: int = 7):
    """value at date + horizon calendar days divided by value, minus 1; null when absent or zero."""
    w = Window.partitionBy(*series).orderBy(F.unix_date(F.col(date_col))).rangeBetween(horizon, horizon)
    ahead = F.max(value).over(w)
    return F.when(F.col(value) != 0, F.try_divide(ahead, F.col(value)) - 1)


def read_price_days(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Raw price records of the files whose name date is in `days` (all days when None)."""
    lines = price_lines(spark, root)
    if days is not None:
        wanted = [str(d) for d in days]
        lines = lines.filter(name_iso_date("file_path").cast("string").isin(wanted) if wanted else F.lit(False))
    recs = price_records(lines)
    return raw_price_fields(recs).select("file_path", "source_row_number", *PRICE_RAW_FIELDS)


def _json_text(key: str):
    """The raw value of `key` when it is written as a JSON string."""
    return F.when(is_json_string("record", key), F.col("fields")[key])


def distinct_markets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (state, district, market) triples as written, all three non-empty JSON strings."""
    recs = price_objects(price_lines(spark, root))
    cols = ["state_name", "district_name", "market_name"]
    t = recs.select(*[_json_text(c).alias(c) for c in cols])
    return t.filter(" AND ".join(f"{c} IS NOT NULL AND {c} != ''" for c in cols)).distinct()


def normalize_market_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct market name with its place key, URL slug and file-name stem."""
    recs = price_objects(price_lines(spark, root))
    names = recs.select(_json_text("market_name").alias("market_name")).filter("market_name IS NOT NULL").distinct()
    return names.select("market_name", place_key("market_name").alias("place"), slug("market_name").alias("slug"),
                        filename_stem("market_name").alias("filename"))


def standardize_price_dates(spark: SparkSession, root: str, formats=PRICE_DATE_FORMATS) -> DataFrame:
    """Each distinct reported-date spelling with its parsed date and the format that read it."""
    recs = price_objects(price_lines(spark, root))
    raw = recs.select(_json_text("reported_date").alias("raw")).filter("raw IS NOT NULL").distinct()
    return raw.select("raw", parse_date("raw", formats).alias("parsed"), matched_format("raw", formats).alias("matched_format"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key, uniqueness, not-null and foreign-key violations of the bronze price tables."""
    from agrilake.operators.quality import constraint_violations

    lines = price_lines(spark, root)
    files = reg.first_seen(reg.file_checksums(lines, keep_payload=False)).select("file_id", "file_path")
    hist = version_price_rows(spark, root)
    return constraint_violations(
        hist, "agmarknet_bronze_rows", id_col="row_id", key=PRICE_KEY,
        required=["file_id", "reported_date", "market_name", "commodity_name"], parents={"file_id": files},
    )


def write_layer_shards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the price history as Parquet by year and month, sorted by market; count rows per partition."""
    from agrilake.operators.sinks import write_layer

    hist = version_price_rows(spark, root).withColumns({"year": F.year("reported_date"), "month": F.month("reported_date")})
    out = out or work_dir(spark, "bronze_price_rows")
    written = write_layer(hist, out, ["year", "month"], sort_by=["market_name", "row_id"], view="agmarknet_bronze_rows")
    from agrilake.plans import weather as wx

    wx.version_weather_rows(spark, root).select("row_id", "lat", "lon", "date", "version", "is_latest").createOrReplaceTempView(
        "openmeteo_bronze_rows_narrow"
    )
    return written.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
