"""Routing of landed files to feeds, arrival order, and the per-file catalog.

A file belongs to the feed named by its parent folder, compared exactly, so
``customers`` or ``Orders/tmp`` are unknown folders.  Files are applied in
arrival order: ``arrived_at``, then ``file_path``.  The catalog gives every
file its place in that order (``file_seq``), its effective date (the date it
arrived) and its validation outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.operators.quality import gate_findings
from retail_star.operators.sequence import with_sequence
from retail_star.specs import FEED_NAMES


def parent_folder(path: Column) -> Column:
    """The path segment before the last '/', null when the path has none."""
    return F.when(F.instr(path, "/") > 0,
                  F.substring_index(F.substring_index(path, "/", -2), "/", 1))


def route_files(files: DataFrame) -> DataFrame:
    """file_path, arrived_at, feed (parent folder) and known (one of the five feeds)."""
    feed = parent_folder(F.col("file_path"))
    return files.select(
        "file_path", "arrived_at",
        feed.alias("feed"),
        F.coalesce(feed.isin(*FEED_NAMES), F.lit(False)).alias("known"),
    )


def with_arrival_order(files: DataFrame, start: Column | int = 1) -> DataFrame:
    """Add ``file_seq``: position in arrival order (arrived_at, then file_path)."""
    return with_sequence(files, ["arrived_at", "file_path"], "file_seq", start=start)


def file_catalog(landing, start: Column | int = 1, feeds=FEED_NAMES) -> DataFrame:
    """Every landed file with its feed, arrival position, effective date and gate outcome.

    Only files of ``feeds`` are checked, and only their rows are read; others do not pass.

    Columns: file_path, arrived_at, feed, known, file_seq, effective_date,
    row_count, passed, rule, column_name, violations.  ``passed`` is false for
    files in unknown folders.
    """
    routed = with_arrival_order(route_files(landing.files), start=start)
    findings = gate_findings(routed.filter(F.col("feed").isin(*feeds)).select("file_path", "feed"),
                             landing, feeds)
    return (routed.join(findings, ["file_path", "feed"], "left")
                  .withColumn("passed", F.coalesce(F.col("passed"), F.lit(False)))
                  .withColumn("effective_date", F.to_date("arrived_at")))


def passing_files(catalog: DataFrame, feed: str) -> DataFrame:
    return catalog.filter((F.col("feed") == feed) & F.col("passed"))


def rows_of_files(feed_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Feed rows of the given files, with the file's ``file_seq`` and ``effective_date``.

    The file list has one row per file; adaptive execution broadcasts it when
    its measured size allows and shuffles otherwise.
    """
    keys = files.select(F.col("file_path").alias("source_file"), "file_seq", "effective_date")
    return feed_rows.join(keys, "source_file")
