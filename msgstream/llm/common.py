"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from msgstream.session import work_dir

#: Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def written(frame: DataFrame, name: str, *parts: str) -> DataFrame:
    """Write a frame to a new folder in the cluster's shared storage and read it back.

    This cuts the lineage: later jobs start from files that outlive executors.
    ``parts`` are columns by whose values the files are kept apart.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.mode("overwrite").option("compression", "zstd").partitionBy(*parts).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def whole(text: Column | str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. ``lower`` does the same, faster, where all characters are ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def text_hash() -> Column:
    """The hash of a row's ``text`` that tells it from others with its ``doc_id``, or from others without one."""
    return F.md5(whole("text")).alias("text_hash")


def without_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` (null counts as a value) and ``text_hash`` are not in ``dropped``, with all columns."""
    same = F.col("docs.doc_id").eqNullSafe(F.col("dropped.doc_id")) & (text_hash() == F.col("dropped.text_hash"))
    return docs.alias("docs").join(dropped.select("doc_id", "text_hash").distinct().alias("dropped"), same, "left_anti")
