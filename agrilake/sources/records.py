"""Records out of landed payloads: JSONL lines, arrays, envelopes and weather arrays.

Every line is parsed once into a map<string,string>, which keeps the
difference between an absent key (not in the map) and a JSON null (key
present, value null). Whether a value was written as a JSON string is read
from the record text, since the map holds numbers and strings alike as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.text import col_of, utrim

RECORD_MAP = "map<string,string>"
NUMBERING_BLOCK = 1 << 16


def trimmed_line(c) -> Column:
    return utrim(col_of(c))


def parse_object(text) -> Column:
    """The JSON object in `text` as a string map, or null when the text is not exactly one object."""
    return F.when(col_of(text).startswith("{"), _only_value(text, RECORD_MAP))


def parse_array(text) -> Column:
    """The JSON array in `text` as element texts, or null when the text is not exactly one array."""
    return F.when(col_of(text).startswith("["), _only_value(text, "array<string>"))


def _only_value(text, kind: str) -> Column:
    """The value of a text that holds nothing else. The parser stops after a first value, so the text is
    read as the inside of an array, where anything that follows is an error or a second element."""
    wrapped = F.from_json(F.concat(F.lit("["), col_of(text), F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(wrapped) == 1, F.get(wrapped, 0))


def as_written(record, key: Column, value: Column) -> Column:
    """The value of `key` with a number's own digits ('1.50' where the parsed value says '1.5')."""
    name = F.regexp_replace(key, r"([^A-Za-z0-9_ ])", r"\\$1")
    pattern = F.concat(F.lit('"'), name, F.lit(r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)\s*[,}]'))
    digits = F.call_function("regexp_extract", col_of(record), pattern, F.lit(1))
    return F.when(value.rlike(r"^-?[0-9]") & (digits != ""), digits).otherwise(value)


def is_json_value(text) -> Column:
    """True when the (trimmed) text is one valid JSON value."""
    t = col_of(text)
    scalar = t.rlike(r'^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|null|"([^"\\]|\\.)*")$')
    return F.coalesce(parse_object(t).isNotNull() | parse_array(t).isNotNull() | scalar, F.lit(False))


def is_json_string(record, key: str) -> Column:
    """True when `key` is written with a JSON string value in the record text."""
    k = key.replace("\\", "\\\\").replace(".", "\\.")
    return col_of(record).rlike(rf'"{k}"\s*:\s*"')


def number_records(df: DataFrame, group: list[str], order: str, out: str, groups: DataFrame | None = None) -> DataFrame:
    """Add a 1-based rank of rows by `order` within `group` (order values unique per group).

    groups: one row for each group that is wanted; its other columns are added to the group's rows.

    Ranking is split into blocks of the order column so that no single task
    has to hold a whole group: block sizes are counted with a partial
    aggregate, block offsets come from a window over that small count table,
    and rows are ranked inside their block only.
    """
    blk = "__block"
    with_blk = df.withColumn(blk, F.floor(F.col(order) / NUMBERING_BLOCK))
    counts = with_blk.groupBy(*group, blk).agg(F.count(F.lit(1)).alias("__n"))
    w_off = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, blk, F.coalesce(F.sum("__n").over(w_off), F.lit(0)).alias("__off"))
    if groups is not None:  # joined with the few offsets, so that the rows themselves move only once
        offsets = offsets.join(groups, group)
    w_in = Window.partitionBy(*group, blk).orderBy(order)
    return (
        with_blk.join(offsets, [*group, blk], "inner")
        .withColumn(out, (F.col("__off") + F.row_number().over(w_in)).cast("int"))
        .drop(blk, "__off")
    )


def price_objects(lines: DataFrame) -> DataFrame:
    """Every JSON-object line of the price files: record (the trimmed line) and fields (its string map)."""
    return objects_of(lines.select("file_path", "landed_at", "line_no", trimmed_line("line").alias("record")), "record")


def price_records(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The price objects with source_row_number, which counts them from 1 in line order per file.

    files: the files whose records are wanted, by file_path and landed_at, with what else is to be known of them.
    Numbering costs a shuffle and a second scan; jobs that don't need it read price_objects.
    """
    return numbered(price_objects(lines), files)


def numbered(objects: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Price objects, or what was made of each, with source_row_number (see price_records)."""
    return number_records(objects, ["file_path", "landed_at"], "line_no", "source_row_number", files)


def objects_of(df: DataFrame, text_col: str) -> DataFrame:
    """Rows whose text is a JSON object, with its map in `fields` (each text parsed once).

    The parse result is exploded from a one-element array rather than
    filtered, so the optimizer cannot copy the parse into a pushed-down
    filter and run it twice.
    """
    one = F.filter(F.array(parse_object(F.col(text_col))), lambda m: m.isNotNull())
    return df.select("*", F.explode(one).alias("fields"))


def files_without_records(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Files (file_path, landed_at) of `lines` that yielded no record."""
    files = lines.select("file_path", "landed_at").distinct()
    return files.join(records.select("file_path", "landed_at").distinct(), ["file_path", "landed_at"], "left_anti")


def trade_records(lines: DataFrame) -> DataFrame:
    """One row per trade record: a lone object, or each object of a root array or envelope.

    An object holding an array under 'data' (else under 'records') is an
    envelope. record_index is the 0-based position within the line.
    """
    t = trimmed_line("line")
    base = lines.select("file_path", "landed_at", "line_no", t.alias("__t"))
    obj = parse_object("__t")
    envelope = F.coalesce(parse_array(utrim(obj["data"])), parse_array(utrim(obj["records"])))
    elements = (
        F.when(obj.isNotNull() & envelope.isNotNull(), envelope)
        .when(obj.isNotNull(), F.array(F.col("__t")))
        .otherwise(parse_array("__t"))
    )
    exploded = base.select(
        "file_path", "landed_at", "line_no", F.posexplode(elements).alias("record_index", "__e")
    )
    return objects_of(exploded.withColumn("__e", utrim(F.col("__e"))), "__e").select(
        "file_path", "landed_at", "line_no", F.col("record_index").cast("int"), "fields", F.col("__e").alias("record")
    )


def weather_elements(files: DataFrame) -> DataFrame:
    """One row per object element of each weather content array, numbered from 1."""
    arr = parse_array(trimmed_line("content"))
    ex = files.select("file_path", "landed_at", F.posexplode(arr).alias("__pos", "__e"))
    return objects_of(ex.withColumn("__e", utrim(F.col("__e"))), "__e").select(
        "file_path", "landed_at", (F.col("__pos") + 1).cast("int").alias("source_row_number"), "fields"
    )
