"""Numeric text parsing and canonical number formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilake.functions.text import col_of, utrim

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FIRST_DECIMAL = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"


def plain_decimal(c) -> Column:
    """Commas removed and trimmed; a plain signed decimal becomes a double, anything else null."""
    t = utrim(F.regexp_replace(col_of(c), ",", ""))
    return F.when(t.rlike(PLAIN_DECIMAL), (t).try_cast("double"))


def json_measure(value, is_text) -> Column:
    """A JSON measure: numbers as they are, text read as a plain decimal."""
    v = col_of(value)
    number = F.when(v.rlike(r"^-?[0-9]"), (v).try_cast("double"))
    return F.when(is_text, plain_decimal(v)).otherwise(number)


def first_number(c) -> Column:
    """The first optionally signed decimal anywhere in the text ('10-15' gives 10)."""
    m = F.regexp_extract(col_of(c), FIRST_DECIMAL, 0)
    return F.when(m != "", (m).try_cast("double"))


def station_number(c) -> Column:
    """Station cell: dash placeholders are null, else keep digits, '.', '+', '-' and read."""
    v = col_of(c)
    kept = F.regexp_replace(v, r"[^0-9.+\-]", "")
    return F.when(~v.rlike(r"^[\- ]*$"), (kept).try_cast("double"))


def weather_measure(c) -> Column:
    """A weather measure as a double; null, absent, non-numeric and NaN give null."""
    v = F.regexp_replace(col_of(c), '"', "")
    d = F.when(v.rlike(r"^-?[0-9]"), (v).try_cast("double"))
    return F.when(~F.isnan(d), d)


def py_float_text(c) -> Column:
    """A double written the way Python's repr() writes floats.

    Shortest round-trip digits with at least one fractional digit (2500.0,
    12.5); exponent form outside [1e-4, 1e16) as in 1e+16 or 1.5e-05; null
    stays null. Used to build hash inputs that are stable across engines.
    """
    x = col_of(c).cast("double")
    java = x.cast("string")  # shortest digits, Java notation
    a = F.abs(x)
    plain_dec = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    mant = F.regexp_extract(java, r"^(-?[0-9.]+)E(-?[0-9]+)$", 1)
    expo = F.regexp_extract(java, r"^(-?[0-9.]+)E(-?[0-9]+)$", 2).cast("int")
    mant_py = F.regexp_replace(mant, r"\.0$", "")
    sci = F.concat(
        mant_py,
        F.lit("e"),
        F.when(expo < 0, "-").otherwise("+"),
        F.when(F.abs(expo) < 10, F.concat(F.lit("0"), F.abs(expo).cast("string"))).otherwise(F.abs(expo).cast("string")),
    )
    has_exp = java.contains("E")
    return (
        F.when(x.isNull(), None)
        .when(F.isnan(x) | (a == float("inf")), java)
        .when(~has_exp, java)
        .when((a >= 1e-4) & (a < 1e16), plain_dec)
        .otherwise(sci)
    )


def json_number_or_null(c) -> Column:
    """Python-style JSON text of a double: its repr, or 'null'."""
    return F.coalesce(py_float_text(c), F.lit("null"))


def sorted_json_object(cols: list[str]) -> Column:
    """JSON object of numeric columns with sorted keys and ', ' / ': ' separators.

    The number formatter is written once inside a lambda over (name, value)
    pairs, so the generated code does not grow with the number of columns.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("double").alias("v")) for n in sorted(cols)])
    items = F.transform(pairs, lambda e: F.concat(F.lit('"'), e["k"], F.lit('": '), json_number_or_null(e["v"])))
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))
