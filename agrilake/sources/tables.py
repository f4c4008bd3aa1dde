"""Explicit schemas and readers for the raw feed tables.

Each feed table is one Parquet dataset named after the table under a root
folder. Reading with an explicit schema avoids inference and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINE_SCHEMA = _schema(("file_path", _S), ("line_no", _I), ("line", _S), ("landed_at", _TS))

SCHEMAS = {
    "price_lines": LINE_SCHEMA,
    "trade_lines": LINE_SCHEMA,
    "weather_files": _schema(("file_path", _S), ("landed_at", _TS), ("content", _S)),
    "futures_rows": _schema(
        ("file_path", _S), ("member", _S), ("row_no", _I), ("tckr_symb", _S), ("instrument_type", _S),
        ("expiry", _S), ("close_price", _S), ("price_unit", _S), ("trade_date", _S), ("open_interest", _S),
    ),
    "geocode_candidates": _schema(
        ("query", _S), ("position", _I), ("display_name", _S), ("lat", _S), ("lon", _S),
        ("place_class", _S), ("place_type", _S), ("importance", _D),
        ("address", _schema(("country_code", _S), ("state", _S), ("county", _S))),
    ),
    "apmc_states": _schema(("state_id", _S), ("state_name", _S), ("apmc_names", T.ArrayType(_S))),
    "landed_files": _schema(("root", _S), ("rel_path", _S), ("size_bytes", _L), ("modified_at", _TS)),
    "done_keys": _schema(("cache_name", _S), ("entry", _S)),
    "bulletin_grids": _schema(
        ("doc_id", _S), ("page", _I), ("table_index", _I), ("cells", T.ArrayType(T.ArrayType(_S))),
    ),
    "stored_pages": _schema(("url", _S), ("fetched_at", _TS), ("html", _S)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed table from `root` with its explicit schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
