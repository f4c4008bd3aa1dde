"""Identity hashes as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilake.functions.text import col_of


def sha256_hex(text) -> Column:
    """Lower-case hex SHA-256 of UTF-8 text."""
    return F.sha2(F.encode(col_of(text), "UTF-8"), 256)


def hash32(text) -> Column:
    """First 32 hex digits of SHA-256 of UTF-8 text."""
    return F.substring(sha256_hex(text), 1, 32)


def pipe_join(*parts, null_as: str = "") -> Column:
    """Parts joined by '|' with nulls written as `null_as` (concat_ws would skip them)."""
    return F.concat_ws("|", *[F.coalesce(col_of(p).cast("string"), F.lit(null_as)) for p in parts])


def path_content_id(path, content) -> Column:
    """SHA-256 of the path bytes, one NUL byte, then the content bytes."""
    return F.sha2(
        F.concat(F.encode(col_of(path), "UTF-8"), F.unhex(F.lit("00")), F.encode(col_of(content), "UTF-8")),
        256,
    )
