"""Exported history files as numbered lines, straight from the folder that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _relative_name(spark: SparkSession, uri: Column, folder: str) -> Column:
    """Path of a file below ``folder``, from its address, which has a scheme and escaped characters."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath()
    path = F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(path, len(root.rstrip("/")) + 2, 1 << 30)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below an absolute folder: ``file_name, line_no, line``.

    Only line feeds end lines; carriage returns and byte-order marks stay in the text. The
    rows have the columns of the stored archive, so audits and backfills can start from them.

    Large files are read in splits by many tasks. A line's number is its place in its
    split plus the lines of the splits before it, so only one row a split is regrouped.
    The line reader drops a byte-order mark; a file longer than its lines had one.
    A file that holds only such a mark, without a line feed, gives no line.
    """
    meta = F.col("_metadata")
    lines = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n").select(
        meta["file_path"].alias("uri"),
        meta["file_block_start"].alias("start"),
        meta["file_size"].alias("size"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("uri", "start").agg(
        F.min("row").alias("first_row"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.first("size").alias("size"),
    )
    whole_file = Window.partitionBy("uri")
    up_to_here = whole_file.orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    splits = splits.select(
        "uri",
        "start",
        (F.sum("lines").over(up_to_here) - F.col("lines") - F.col("first_row") + 1).alias("shift"),
        (F.sum("bytes").over(whole_file) < F.col("size")).alias("marked"),
    )
    line_no = F.col("row") + F.col("shift")
    return lines.join(splits, ["uri", "start"]).select(
        _relative_name(spark, F.col("uri"), folder).alias("file_name"),
        line_no.alias("line_no"),
        F.when(F.col("marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
    )
