"""Text normalisation as native column expressions.

Every helper maps a Column to a Column, so the work stays inside whole-stage
codegen and runs wherever the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's Unicode-aware \s) plus the ASCII file and group
# separators, which Python's str.strip() also removes.
_WS = r"[\s\x1c-\x1f]"
# The same characters listed out, for set-based trimming without a regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Trim Unicode white space from both ends (Spark's trim strips only spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def clean_text(c) -> Column:
    """Trimmed text; empty becomes null."""
    t = utrim(c)
    return F.when(t != "", t)


def place_key(c) -> Column:
    """Partition-safe place key.

    Lower-case, every run of characters other than Unicode letters, digits and
    '_' becomes '_', '_' runs collapse, edge '_' are stripped. Null or blank
    input gives null; input made only of separators (such as '--') gives ''.
    """
    t = F.lower(utrim(c))
    k = F.regexp_replace(t, r"[^\p{L}\p{N}_]+", "_")
    k = F.regexp_replace(k, "_+", "_")
    k = F.regexp_replace(k, "^_+|_+$", "")
    return F.when(t != "", k)


def slug(c) -> Column:
    """URL slug: lower-case, white-space runs to '_', only a-z, 0-9 and '_' kept."""
    t = F.regexp_replace(F.lower(utrim(c)), rf"(?U){_WS}+", "_")
    return F.regexp_replace(t, "[^a-z0-9_]", "")


def filename_stem(c) -> Column:
    """Like slug, but case, '.' and '-' are kept."""
    t = F.regexp_replace(utrim(c), rf"(?U){_WS}+", "_")
    return F.regexp_replace(t, r"[^A-Za-z0-9_.\-]", "")


# Whole-value state aliases and the canonical state names.
STATE_ALIASES = {
    "orissa": "odisha",
    "pondicherry": "puducherry",
    "uttrakhand": "uttarakhand",
    "uttaranchal": "uttarakhand",
    "chattisgarh": "chhattisgarh",
    "jammu & kashmir": "jammu and kashmir",
    "delhi nct": "delhi",
    "nct of delhi": "delhi",
    "telengana": "telangana",
    "himanchal pradesh": "himachal pradesh",
    "andaman & nicobar islands": "andaman and nicobar islands",
    "dadra & nagar haveli": "dadra and nagar haveli and daman and diu",
    "daman & diu": "dadra and nagar haveli and daman and diu",
}


def _state_norm(c) -> Column:
    t = F.lower(utrim(c))
    t = F.regexp_replace(t, "&", " and ")
    t = F.regexp_replace(t, rf"(?U){_WS}+", " ")
    return utrim(t)


def canonical_state(c, aliases: dict[str, str] | None = None) -> Column:
    """Canonical lower-case state name; null stays null.

    Alias keys are normalised the same way as the values they are matched
    against, so spellings with '&' match their 'and' form.
    """
    aliases = STATE_ALIASES if aliases is None else aliases
    norm_keys = {}
    for k, v in aliases.items():
        nk = " ".join(k.lower().replace("&", " and ").split())
        norm_keys[nk] = v
    n = _state_norm(c)
    if not norm_keys:
        return n
    amap = F.create_map(*[F.lit(x) for kv in sorted(norm_keys.items()) for x in kv])
    return F.when(col_of(c).isNotNull(), F.coalesce(F.try_element_at(amap, n), n))


# Canonical bulletin weather fields and their exact header aliases (cleaned form).
BULLETIN_FIELDS = [
    "date", "rainfall", "tmax", "tmin", "rh i", "rh ii",
    "wind speed", "wind direction", "cloud cover", "warnings",
]
BULLETIN_ALIASES = {
    "dt": "date", "date (y-m-d)": "date",
    "rf": "rainfall", "rain (mm)": "rainfall", "rainfall (mm)": "rainfall",
    "t max": "tmax",
    "t min": "tmin",
    "rh1": "rh i", "rh-i": "rh i", "rh morning": "rh i", "rh i (%)": "rh i",
    "rh2": "rh ii", "rh-ii": "rh ii", "rh evening": "rh ii", "rh ii (%)": "rh ii",
    "wind (kmph)": "wind speed", "wnd spd": "wind speed",
    "degree": "wind direction", "direction (degree)": "wind direction",
    "cloud (octa)": "cloud cover",
    "warning": "warnings", "remarks": "warnings", "note": "warnings",
}


def clean_header(c) -> Column:
    """Cleaned header text used for alias matching."""
    t = F.regexp_replace(utrim(c), rf"(?U){_WS}+", " ")
    t = F.regexp_replace(t, "° C", "°C")
    t = F.lower(t)
    t = F.regexp_replace(t, r"[^a-z0-9 %°()\-]", " ")
    t = F.regexp_replace(t, " +", " ")
    return F.trim(t)


def canonical_header(c) -> Column:
    """Map a bulletin header to a canonical field: exact aliases, then ordered substring rules."""
    h = clean_header(F.coalesce(col_of(c), F.lit("")))
    exact = {f: f for f in BULLETIN_FIELDS}
    exact.update(BULLETIN_ALIASES)
    amap = F.create_map(*[F.lit(x) for kv in sorted(exact.items()) for x in kv])
    has = h.contains
    rules = (
        F.when(has("rain"), "rainfall")
        .when((has("max") & has("temp")) | has("tmax"), "tmax")
        .when((has("min") & has("temp")) | has("tmin"), "tmin")
        .when(h.startswith("date"), "date")
        .when(has("wind") & has("speed"), "wind speed")
        .when((has("wind") & has("dir")) | has("degree"), "wind direction")
        .when(has("cloud"), "cloud cover")
        .when(has("warn") | has("remark") | has("note"), "warnings")
        .when(h == "", "col")
        .otherwise(h)
    )
    return F.coalesce(F.try_element_at(amap, h), rules)
