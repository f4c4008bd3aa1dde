"""Landing-path parsing: periods from folder names and geography from weather file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilake.functions.text import col_of, place_key

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# States recognised inside weather file names, in their listed spelling.
STATES = [
    "Andhra Pradesh", "Arunachal Pradesh", "Assam", "Bihar", "Chhattisgarh", "Goa",
    "Gujarat", "Haryana", "Himachal Pradesh", "Jharkhand", "Karnataka", "Kerala",
    "Madhya Pradesh", "Maharashtra", "Manipur", "Meghalaya", "Mizoram", "Nagaland",
    "Odisha", "Punjab", "Rajasthan", "Sikkim", "Tamil Nadu", "Telangana", "Tripura",
    "Uttar Pradesh", "Uttarakhand", "West Bengal", "Jammu and Kashmir", "Ladakh",
    "Delhi", "Puducherry",
]


def last_part(path) -> Column:
    return F.element_at(F.split(col_of(path), "/"), -1)


def path_year(path) -> Column:
    """Year from the last path part of exactly four digits."""
    parts = F.filter(F.split(col_of(path), "/"), lambda p: p.rlike(r"^[0-9]{4}$"))
    return F.try_element_at(parts, F.lit(-1)).cast("int")


def path_month(path) -> Column:
    """Month from the last path part that is a month abbreviation (any case) or 01-12."""
    months = F.array(*[F.lit(m) for m in MONTHS])
    parts = F.filter(
        F.split(col_of(path), "/"),
        lambda p: F.array_contains(months, F.lower(p)) | p.rlike(r"^(0[1-9]|1[0-2])$"),
    )
    m = F.try_element_at(parts, F.lit(-1))
    return F.when(m.rlike("^[0-9]+$"), m.cast("int")).otherwise(
        F.array_position(months, F.lower(m)).cast("int")
    )


def name_iso_date(path) -> Column:
    """Date of the first YYYY-MM-DD in the file name, null if absent or not a real date."""
    m = F.regexp_extract(last_part(path), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(m, "yyyy-MM-dd")


def name_any_date(path) -> Column:
    """First real date written YYYY-MM-DD, YYYY_MM_DD or YYYYMMDD in the file name."""
    found = F.regexp_extract_all(
        last_part(path),
        F.lit(r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}_[0-9]{2}_[0-9]{2}|[0-9]{8})"),
        1,
    )
    dates = F.transform(found, lambda s: F.try_to_date(F.regexp_replace(s, "[-_]", ""), "yyyyMMdd"))
    return F.try_element_at(F.filter(dates, lambda d: d.isNotNull()), F.lit(1))


def month_abbr(date_col) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(col_of(date_col)))


def month_folder(date_col) -> Column:
    """'YYYY/Mon/' folder of a date."""
    d = col_of(date_col)
    return F.concat(F.year(d).cast("string"), F.lit("/"), month_abbr(d), F.lit("/"))


def _state_alternation() -> str:
    keys = sorted(STATES, key=lambda s: (-len(s.split()), STATES.index(s)))
    return "|".join(k.lower().replace(" ", "_") for k in keys)


def file_geography(path) -> dict[str, Column]:
    """Geography parsed from a weather file name, as named columns.

    The stem (last part minus its last extension) is split on '_'. Scanning
    positions 1, 2, ... and at each trying 3, 2, then 1 tokens, the first run
    that equals a listed state gives the state; the next two tokens are the
    district and the place. Without a match, tokens 1 and 2 are used.
    """
    base = F.regexp_replace(last_part(path), r"\.[^.]*$", "")
    tokens = F.split(base, "_")
    alt = _state_alternation()
    prefix = F.regexp_extract(F.lower(base), rf"^([^_]*(?:_[^_]*)*?_({alt}))(?:_|$)", 1)
    matched = F.regexp_extract(F.lower(base), rf"^([^_]*(?:_[^_]*)*?_({alt}))(?:_|$)", 2)
    rest = F.split(F.substring(base, F.length(prefix) + 2, F.length(base)), "_")
    has_state = prefix != ""
    state_map = F.create_map(*[F.lit(x) for s in STATES for x in (s.lower().replace(" ", "_"), s)])
    state = F.when(has_state, F.element_at(state_map, matched))
    district = F.when(has_state, F.get(rest, 0)).otherwise(F.get(tokens, 1))
    place = F.when(has_state, F.get(rest, 1)).otherwise(F.get(tokens, 2))
    district = F.when(district != "", district)
    place = F.when(place != "", place)
    coords = F.regexp_extract_all(base, F.lit(r"(-?[0-9]+\.[0-9]+)"), 1)
    lat = F.get(coords, 0).cast("double")
    lon = F.get(coords, 1).cast("double")
    norm = F.coalesce(place_key(place), place_key(district), place_key(base))
    geo_type = (
        F.when(F.coalesce(norm, F.lit("")) != "", "place_name")
        .when(lat.isNotNull(), "latlon")
        .otherwise("unknown")
    )
    return {
        "country": F.get(tokens, 0),
        "state": state,
        "district": district,
        "place_name_raw": place,
        "place_name_norm": norm,
        "lat": lat,
        "lon": lon,
        "lat_tile": F.round(lat, 3),
        "lon_tile": F.round(lon, 3),
        "geo_type": geo_type,
    }
