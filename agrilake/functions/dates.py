"""Date parsing with ordered format lists: the first format that reads the whole text wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilake.functions.text import col_of, utrim

# Reported-date spellings of the price feed, in the order they are tried.
# Names are the documented formats; values are the Spark patterns that read
# them (days and months with or without a leading zero, any-case month names).
PRICE_DATE_FORMATS = [
    ("d MMM yyyy", "d MMM yyyy"),
    ("d-MMM-yyyy", "d-MMM-yyyy"),
    ("yyyy-MM-dd", "yyyy-M-d"),
    ("d/M/yyyy", "d/M/yyyy"),
]

# Collector argument spellings (ISO first, then day-first, then month-first).
ARGUMENT_DATE_FORMATS = [
    ("yyyy-MM-dd", "yyyy-M-d"),
    ("d-M-yyyy", "d-M-yyyy"),
    ("d/M/yyyy", "d/M/yyyy"),
    ("yyyy/M/d", "yyyy/M/d"),
    ("M/d/yyyy", "M/d/yyyy"),
]

# Bulletin date cells.
BULLETIN_DATE_FORMATS = [
    ("d-M-yyyy", "d-M-yyyy"),
    ("d/M/yyyy", "d/M/yyyy"),
    ("yyyy-MM-dd", "yyyy-M-d"),
]


def _formats(formats):
    return [(f, f) if isinstance(f, str) else tuple(f) for f in formats]


def parse_date(c, formats=PRICE_DATE_FORMATS) -> Column:
    """The date from the first format that reads the whole trimmed text, else null."""
    t = utrim(col_of(c))
    return F.coalesce(*[F.try_to_date(t, p) for _, p in _formats(formats)])


def matched_format(c, formats=PRICE_DATE_FORMATS) -> Column:
    """Name of the first format that reads the text, else null."""
    t = utrim(col_of(c))
    expr = None
    for name, p in _formats(formats):
        cond = F.try_to_date(t, p).isNotNull()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def ymd(c) -> Column:
    """A date as 'yyyy-MM-dd' text."""
    return F.date_format(col_of(c), "yyyy-MM-dd")
