"""Column expressions for message envelopes and payloads."""

from msgstream.functions.envelope import (
    decode_utf8,
    encode_utf8,
    envelope,
    is_well_formed_utf8,
    md5_hex,
    payload_key,
    publish_seconds,
    publish_time_seconds,
    publish_time_ts,
    publish_time_value,
    replaced_sequences,
)

__all__ = [
    "decode_utf8",
    "encode_utf8",
    "envelope",
    "is_well_formed_utf8",
    "md5_hex",
    "payload_key",
    "publish_seconds",
    "publish_time_ts",
    "publish_time_value",
    "replaced_sequences",
]
