"""Stream-source options: names, defaults and validation.

Option names are case-insensitive; when a name is given twice the last value
wins; unknown names are ignored. Checks run in a fixed order and the first
failure names its cause:

1. a user-supplied schema (the schema is fixed),
2. ``projectId``, ``subscriptionId``, ``jsonKey`` missing,
3. ``maxMessages`` and then ``numPartitions`` present but not a whole number
   from 1 to 2147483647 written as an optional ``+`` and ASCII digits.

``numPartitions`` is read only by the current source (``msgstream``); the legacy
source (``msgstreamV1``) ignores it. Values are taken as given: no trimming,
and an empty string counts as present.

The same rules exist twice: :class:`SourceOptions` for the data source at load
time, and :func:`validate_options_column` as Spark expressions, which checks a
whole table of stored configurations without leaving the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENT_FORMAT = "msgstream"
LEGACY_FORMAT = "msgstreamV1"

DEFAULT_MAX_MESSAGES = 1000
DEFAULT_NUM_PARTITIONS = 1
INT_MAX = 2147483647

REQUIRED = ("projectId", "subscriptionId", "jsonKey")
_WHOLE = re.compile(r"\+?[0-9]+")


class OptionError(ValueError):
    """An invalid source configuration; ``cause`` names the failing check."""

    def __init__(self, cause: str, message: str):
        super().__init__(message)
        self.cause = cause


def parse_positive_int(value: str) -> int | None:
    """The value as an integer in 1..2147483647, or ``None`` when it is not written as one."""
    if not _WHOLE.fullmatch(value):
        return None
    n = int(value)
    return n if 1 <= n <= INT_MAX else None


def _last(options, name: str):
    found = None
    if isinstance(options, dict):
        items = options.items()
    else:
        items = options
    for k, v in items:
        if k is not None and k.lower() == name.lower():
            found = v
    return found


@dataclass(frozen=True)
class SourceOptions:
    project_id: str
    subscription_id: str
    json_key: str | None
    max_messages: int
    num_partitions: int | None

    @classmethod
    def parse(cls, options, source_format: str = CURRENT_FORMAT, user_schema=None) -> "SourceOptions":
        """Validate options given as a mapping or as ``(key, value)`` pairs in order."""
        if user_schema is not None:
            raise OptionError("user_schema", f"{source_format} has a fixed schema; a user-supplied schema is not allowed")
        values = {}
        for name in REQUIRED:
            v = _last(options, name)
            if v is None:
                raise OptionError(name, f"option '{name}' is required")
            values[name] = v
        mm = _last(options, "maxMessages")
        max_messages = DEFAULT_MAX_MESSAGES
        if mm is not None:
            max_messages = parse_positive_int(mm)
            if max_messages is None:
                raise OptionError("maxMessages", f"option 'maxMessages' must be an integer from 1 to {INT_MAX}, got {mm!r}")
        num_partitions = None
        if source_format == CURRENT_FORMAT:
            np_ = _last(options, "numPartitions")
            num_partitions = DEFAULT_NUM_PARTITIONS
            if np_ is not None:
                num_partitions = parse_positive_int(np_)
                if num_partitions is None:
                    raise OptionError("numPartitions", f"option 'numPartitions' must be an integer from 1 to {INT_MAX}, got {np_!r}")
        return cls(values["projectId"], values["subscriptionId"], values["jsonKey"], max_messages, num_partitions)


def _last_value(options: Column, name: str) -> Column:
    matches = F.filter(options, lambda o: F.lower(o.getField("key")) == F.lit(name.lower()))
    return F.try_element_at(matches, F.lit(-1)).getField("value")


def _positive_int(value: Column) -> Column:
    """INT value of a whole-number option, null when not in 1..2147483647 (or not written as digits)."""
    digits = F.regexp_replace(value, r"^\+?0*", "")
    ok = value.rlike(r"^\+?[0-9]+\z") & (F.length(digits) >= 1) & (F.length(digits) <= 10)
    n = F.when(ok, digits.cast("bigint"))
    return F.when((n >= 1) & (n <= INT_MAX), n.cast("int"))


def validate_options_column(options: Column, source_format: Column, user_schema: Column) -> Column:
    """STRUCT ``valid, error, projectId, subscriptionId, maxMessages, numPartitions`` for stored configurations."""
    project = _last_value(options, "projectId")
    subscription = _last_value(options, "subscriptionId")
    key = _last_value(options, "jsonKey")
    mm = _last_value(options, "maxMessages")
    np_ = _last_value(options, "numPartitions")
    current = source_format == F.lit(CURRENT_FORMAT)
    mm_bad = mm.isNotNull() & _positive_int(mm).isNull()
    np_bad = current & np_.isNotNull() & _positive_int(np_).isNull()
    error = (
        F.when(user_schema.isNotNull(), F.lit("user_schema"))
        .when(project.isNull(), F.lit("projectId"))
        .when(subscription.isNull(), F.lit("subscriptionId"))
        .when(key.isNull(), F.lit("jsonKey"))
        .when(mm_bad, F.lit("maxMessages"))
        .when(np_bad, F.lit("numPartitions"))
    )
    valid = error.isNull()
    return F.struct(
        valid.alias("valid"),
        error.alias("error"),
        F.when(valid, project).alias("projectId"),
        F.when(valid, subscription).alias("subscriptionId"),
        F.when(valid, F.coalesce(_positive_int(mm), F.lit(DEFAULT_MAX_MESSAGES))).alias("maxMessages"),
        F.when(valid & current, F.coalesce(_positive_int(np_), F.lit(DEFAULT_NUM_PARTITIONS))).cast("int").alias("numPartitions"),
    )
