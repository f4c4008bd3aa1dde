"""Daily commodity-futures jobs: register archives and load quotes of their price sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.hashing import hash32, pipe_join
from agrilake.functions.text import utrim
from agrilake.operators import registration as reg
from agrilake.operators.parsing import typed_futures
from agrilake.plans.common import DEFAULT_RUN_ID, DEFAULT_RUN_TS, work_dir
from agrilake.plans.layers import stored
from agrilake.sources.tables import read_table
from agrilake.storage import saved

# Reference SQL (DuckDB) for the sorted distinct symbols of each archive's chosen sheet.
DISTINCT_FUTURES_SYMBOLS_SQL = """
WITH chosen AS (
    SELECT file_path, min(member) AS member FROM futures_rows
    WHERE starts_with(member, 'BhavCopy_NCD_CO') AND ends_with(member, '.xls')
    GROUP BY file_path
)
SELECT DISTINCT upper(trim(tckr_symb)) AS symbol
FROM futures_rows JOIN chosen USING (file_path, member)
WHERE tckr_symb IS NOT NULL AND upper(trim(tckr_symb)) <> ''
ORDER BY symbol
"""

_CHOSEN_SHEETS_SQL = """
WITH chosen AS (
    SELECT file_path, min(member) AS member FROM futures_rows
    WHERE starts_with(member, 'BhavCopy_NCD_CO') AND ends_with(member, '.xls')
    GROUP BY file_path
)"""

# Reference SQL (DuckDB) for the bronze futures file rows of a first registration run.
FUTURES_FILE_ROWS_SQL = _CHOSEN_SHEETS_SQL + """, files AS (SELECT DISTINCT file_path FROM futures_rows),
counts AS (SELECT file_path, member, count(*) AS n FROM futures_rows GROUP BY file_path, member),
d AS (
    SELECT f.file_path, c.member, coalesce(n.n, 0) AS row_count,
           TRY_CAST(try_strptime(regexp_extract(regexp_extract(f.file_path, '[^/]*$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '%Y-%m-%d') AS DATE) AS reported_date
    FROM files f LEFT JOIN chosen c USING (file_path) LEFT JOIN counts n ON n.file_path = f.file_path AND n.member = c.member
)
SELECT sha256(file_path || chr(0)) AS file_id, regexp_extract(file_path, '[^/]*$') AS original_filename, file_path, reported_date,
       year(reported_date)::INTEGER AS year, month(reported_date)::INTEGER AS month, 'zip' AS data_format, member,
       row_count::INTEGER AS row_count, printf('year=%d/month=%02d', year(reported_date), month(reported_date)) AS partition_path,
       'run-0001' AS ingest_job_id, TIMESTAMP '2025-01-01 00:00:00' AS ingest_ts
FROM d
"""

# Reference SQL (DuckDB) for the quotes of each archive's chosen sheet.
FUTURES_QUOTES_SQL = _CHOSEN_SHEETS_SQL + """, r AS (
    SELECT q.*, sha256(q.file_path || chr(0)) AS file_id,
           trim(replace(close_price, ',', '')) AS p, trim(trade_date) AS td
    FROM futures_rows q JOIN chosen USING (file_path, member)
)
SELECT substr(sha256(file_id || '|' || member || '|' || row_no::VARCHAR), 1, 32) AS row_id, file_id,
       nullif(upper(trim(tckr_symb)), '') AS crop_name, instrument_type AS contract_type,
       CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(p AS DOUBLE) END AS price_value,
       price_unit AS unit,
       CAST(coalesce(try_strptime(td, '%Y-%m-%d'), try_strptime(td, '%d-%b-%Y')) AS DATE) AS date_utc,
       row_no AS original_record_index,
       CASE WHEN close_price IS NULL THEN 'price_missing'
            WHEN NOT regexp_full_match(p, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'price_unparsed' END AS parse_warnings
FROM r
"""


def futures_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "futures_rows")


FUTURES_FILE_COLUMNS = [
    "file_id", "original_filename", "file_path", "reported_date", "year", "month", "data_format", "member",
    "row_count", "partition_path", "ingest_job_id", "ingest_ts",
]


def register_futures_files(spark: SparkSession, root: str, table: str | None = None,
                           run_id: str = DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Append each daily archive that is new, with its matching sheet, to the bronze file table; return those rows."""
    table = table or work_dir(spark, "futures_files")
    files, known = reg.futures_files(futures_rows(spark, root), run_id, run_ts), reg.file_table(spark, table)
    if known is not None:
        files = files.join(known.select("file_id"), "file_id", "left_anti")
    new = files.select(*FUTURES_FILE_COLUMNS).transform(saved)
    new.write.mode("append").parquet(f"{table}/files")
    return new


def futures_quotes(rows: DataFrame) -> DataFrame:
    chosen = reg.chosen_futures_rows(rows)
    file_id = F.sha2(F.concat(F.encode("file_path", "UTF-8"), F.unhex(F.lit("00"))), 256)
    typed = typed_futures(chosen.withColumn("file_id", file_id))
    return typed.withColumn("row_id", hash32(pipe_join("file_id", "member", "row_no")))


def load_futures_rows(spark: SparkSession, root: str) -> DataFrame:
    """Futures quotes from the first matching sheet of each archive."""
    columns = ["row_id", "file_id", "crop_name", "contract_type", "price_value", "unit", "date_utc", "original_record_index", "parse_warnings"]
    return stored(spark, root, "bronze_futures_rows", ["futures_rows"], lambda: futures_quotes(futures_rows(spark, root)).select(*columns))


def distinct_futures_symbols(spark: SparkSession, root: str, normalise: bool = True) -> DataFrame:
    """Sorted distinct ticker symbols of the chosen sheets."""
    rows = reg.chosen_futures_rows(futures_rows(spark, root))
    sym = F.upper(utrim("tckr_symb")) if normalise else F.col("tckr_symb")
    out = rows.select(sym.alias("symbol")).filter(F.col("symbol").isNotNull())
    if normalise:
        out = out.filter(F.col("symbol") != "")
    return out.distinct().orderBy("symbol")
