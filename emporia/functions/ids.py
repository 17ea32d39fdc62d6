"""Ids as they travel between tasks: a UUID has 36 letters as text, which hardly compress, and 16 bytes as a number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia import schemas

_UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
# Longer than a UUID's bytes, so that a packed text is never taken for one.
_TEXT = bytes(17)


def pack(c: str) -> Column:
    """The id as binary: the 16 bytes of a lower-case UUID, or any other text behind a fixed prefix. Equal ids stay equal."""
    text = F.col(c)
    return F.when(text.rlike(_UUID), F.unhex(F.translate(text, "-", ""))).otherwise(F.concat(F.lit(_TEXT), text.cast("binary"))).alias(c)


def unpack(c: str) -> Column:
    """The text that ``pack`` was given."""
    uuid = F.regexp_replace(F.lower(F.hex(c)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    text = F.substring(F.col(c), len(_TEXT) + 1, 1 << 30).cast("string")
    return F.when(F.octet_length(c) == 16, uuid).otherwise(text).alias(c)


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` with those ids packed that are UUIDs as a rule."""
    return rows.select(*[pack(c) if c in schemas.UUID_COLUMNS else c for c in rows.columns])


def unpacked(rows: DataFrame) -> DataFrame:
    return rows.select(*[unpack(c) if c in schemas.UUID_COLUMNS else c for c in rows.columns])
