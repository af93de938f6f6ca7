"""Exported JSON-lines history: decode lines into clean trips, quarantine rejects, audit files, find overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions import trip_json as tj
from ridelog.operators.audit import sharing_text
from ridelog.operators.trips import decode_text, with_clean_columns

ARCHIVE_TRIP_COLUMNS = ("file_name", "line_no", "date", "duration", "from_station", "to_station")


def normalized_lines(archive: DataFrame) -> DataFrame:
    """Archive rows with ``text``: the line without one leading byte-order mark and one trailing carriage return."""
    return archive.select("*", tj.strip_line_ends(F.col("line")).alias("text"))


def decode_archive(archive: DataFrame, more_fields: tuple[str, ...] = ()) -> DataFrame:
    """Every archive line decoded as a trip message; ``reason`` is null for valid trips."""
    return decode_text(normalized_lines(archive), F.col("text"), more_fields)


def archive_trips(archive: DataFrame) -> DataFrame:
    """Clean trips of the valid archive lines, with extra columns kept for audits."""
    return with_clean_columns(decode_archive(archive).where(F.col("reason").isNull()))


def backfill_archive_trips(archive: DataFrame) -> DataFrame:
    """Clean trips of the exported history, one row per valid line; overlapping files count again."""
    return archive_trips(archive).select(*ARCHIVE_TRIP_COLUMNS)


def archive_rejects(archive: DataFrame) -> DataFrame:
    """Every archive line that is not a valid trip, blank lines included, with the first reason that applies."""
    return decode_archive(archive).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def archive_file_audit(archive: DataFrame) -> DataFrame:
    """Per export file: lines, blank lines, valid trips, rejects, byte-order mark, CR endings and trip day range."""
    decoded = decode_archive(archive)
    valid = F.col("reason").isNull()
    day = F.when(valid, tj.trip_day(F.col("start_time")))
    return (
        decoded.groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("text") == "").alias("blank"),
            F.count_if(valid).alias("trips"),
            F.coalesce(F.max((F.col("line_no") == 1) & F.col("line").startswith("\ufeff")), F.lit(False)).alias("bom"),
            F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
        .select(
            "file_name",
            "lines",
            "blank",
            "trips",
            (F.col("lines") - F.col("trips") - F.col("blank")).alias("rejected"),
            "bom",
            "crlf_lines",
            "first_date",
            "last_date",
        )
    )


def archive_duplicate_lines(archive: DataFrame) -> DataFrame:
    """Line texts exported more than once, with copies, files holding them and the first place they occur."""
    return (
        sharing_text(normalized_lines(archive).where(F.col("text") != ""), "text")
        .groupBy(F.col("text").alias("line"))
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min(F.struct("file_name", "line_no")).alias("first"),
        )
        .where(F.col("copies") >= 2)
        .select("line", "copies", "files", F.col("first.file_name").alias("first_file"), F.col("first.line_no").alias("first_line"))
    )
