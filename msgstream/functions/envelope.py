"""Envelope expressions: payload bytes to text and back, publish times to seconds.

Everything here is a native Catalyst expression, so it runs inside whole-stage
code generation on executors and works the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(payload) -> Column:
    """Lenient UTF-8 decoding of a BINARY column; never fails.

    Each maximal ill-formed subsequence becomes one U+FFFD (the Unicode
    "maximal subpart" practice); everything else is kept byte for byte.
    A plain cast keeps invalid bytes and ``decode`` raises, so the cast is
    followed by ``make_valid_utf8``.
    """
    return F.make_valid_utf8(_col(payload).cast("string"))


def is_well_formed_utf8(payload) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlongs, surrogates or values above U+10FFFF)."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def replaced_sequences(payload) -> Column:
    """Number of U+FFFD characters that lenient decoding inserts.

    Decoded U+FFFD count minus the U+FFFD already present as valid ``EF BF BD``
    in the raw bytes. ``EF`` can never continue another sequence, so every raw
    ``EF BF BD`` occurrence decodes to a genuine U+FFFD.
    """
    raw = _col(payload).cast("string")
    text = F.make_valid_utf8(raw)
    decoded = F.length(text) - F.length(F.replace(text, F.lit(REPLACEMENT_CHAR), F.lit("")))
    present = (F.octet_length(raw) - F.octet_length(F.replace(raw, F.lit(REPLACEMENT_CHAR), F.lit("")))) / 3
    return (decoded - present).cast("bigint")


def encode_utf8(text) -> Column:
    """Text to UTF-8 bytes."""
    return F.encode(_col(text), "UTF-8")


def md5_hex(payload) -> Column:
    """Lower-case hex MD5 of a BINARY (or string) column."""
    return F.md5(_col(payload))


def payload_key(payload) -> Column:
    """Grouping key for "identical payload bytes": SHA-256 digest plus length.

    Grouping on 32-byte digests instead of the payload keeps shuffles small when
    payloads are large; SHA-256 collisions are not a practical concern, unlike
    MD5, for which colliding inputs can be crafted.
    """
    p = _col(payload)
    return F.concat(F.unhex(F.sha2(p, 256)), F.unhex(F.lpad(F.hex(F.octet_length(p)), 16, "0")))


def publish_seconds(ts) -> Column:
    """Whole seconds since the epoch, rounded towards negative infinity.

    ``unix_seconds`` works on the instant, so it does not depend on the session
    time zone, and it floors (``unix_timestamp`` would truncate towards zero).
    """
    return F.unix_seconds(_col(ts).cast("timestamp"))


def publish_time_seconds(publish_time) -> Column:
    """Seconds field of a ``STRUCT<seconds BIGINT, nanos INT>`` publish time (null when null)."""
    return _col(publish_time).getField("seconds")


def publish_time_value(publish_time) -> Column:
    """A ``STRUCT<seconds, nanos>`` publish time as fractional seconds (DOUBLE)."""
    pt = _col(publish_time)
    return pt.getField("seconds").cast("double") + pt.getField("nanos").cast("double") / F.lit(1e9)


def publish_time_ts(publish_time) -> Column:
    """A ``STRUCT<seconds, nanos>`` publish time as a TIMESTAMP truncated to microseconds."""
    pt = _col(publish_time)
    micros = pt.getField("seconds") * F.lit(1_000_000) + F.floor(pt.getField("nanos") / F.lit(1000)).cast("bigint")
    return F.timestamp_micros(micros)


def envelope(message_id="message_id", payload="payload", publish_ts="publish_ts") -> list[Column]:
    """The source's three-column envelope: ``messageId, data, publishTime``."""
    return [
        _col(message_id).alias("messageId"),
        decode_utf8(payload).alias("data"),
        publish_seconds(publish_ts).alias("publishTime"),
    ]


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """A TIMESTAMP truncated to its UTC clock hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / hour).cast("bigint") * hour)


def utc_date_of_seconds(seconds) -> Column:
    """UTC calendar date of whole epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86_400)).cast("int"))


def wall_clock_as_utc(ts_ntz) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant, independent of the session time zone."""
    return F.from_utc_timestamp(_col(ts_ntz).cast("timestamp"), F.current_timezone())
