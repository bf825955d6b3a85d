"""Message keys: a record id as 8 bytes, signed big-endian."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BYTES = 8


def encode_key(record_id: Column) -> Column:
    """A 64-bit id as an 8-byte, signed big-endian (two's complement) key."""
    return F.unhex(F.lpad(F.hex(record_id.cast("bigint")), 2 * KEY_BYTES, "0"))


def decode_key(key: Column) -> Column:
    """An 8-byte key back to its signed id; null for null keys or other
    lengths."""
    signed = F.conv(F.hex(key), 16, -10)
    return F.when(F.octet_length(key) == KEY_BYTES, signed.cast("bigint"))


def key_status(key: Column) -> Column:
    """'ok' for an 8-byte key, 'null' for a null key, else 'bad_length'."""
    return (
        F.when(key.isNull(), F.lit("null"))
        .when(F.octet_length(key) == KEY_BYTES, F.lit("ok"))
        .otherwise(F.lit("bad_length"))
    )


def utf8_text(data: Column) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def key_text(key: Column) -> Column:
    """A key as text: an 8-byte key as its signed number in decimal, any other
    key as its bytes read as UTF-8, null as null."""
    return F.when(F.octet_length(key) == KEY_BYTES, decode_key(key).cast("string")).otherwise(
        utf8_text(key)
    )
