"""Landed data: the arrival log of files and the rows of each feed.

The landing zone keeps one table per feed holding the rows of every file that
arrived, tagged with the file's path in ``source_file``, and ``landing_files``
listing every file and its arrival time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.session import materialize
from retail_star.specs import BY_FEED


@dataclass(frozen=True)
class Landing:
    """The arrival log plus one DataFrame per feed, keyed by folder name.

    ``misfits`` counts the rows per file (``source_file``, ``misfit_rows``) that do
    not fit their feed's schema; ``feeds`` holds no row of those files.
    """

    files: DataFrame
    feeds: Mapping
    misfits: DataFrame | None = None

    def feed(self, name: str) -> DataFrame:
        return self.feeds[name]


class LazyFeeds(Mapping):
    """Feed tables that are opened when first asked for, so a job needs only those it reads."""

    def __init__(self, open_feed: Callable[[str], DataFrame]):
        self._open, self._feeds = open_feed, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._feeds:
            self._feeds[name] = self._open(name)
        return self._feeds[name]

    def __iter__(self) -> Iterator[str]:
        return iter(BY_FEED)

    def __len__(self) -> int:
        return len(BY_FEED)


def rows_of_batch(landing: Landing, files: DataFrame) -> Landing:
    """The landing with the rows of ``files`` alone, stored when a feed is first asked for.

    The feed tables hold every file that ever landed.  A load of a few new files
    goes over its rows several times, and so reads each table only once.
    """
    batch = files.select(F.col("file_path").alias("source_file"))
    return replace(landing, feeds=LazyFeeds(
        lambda feed: materialize(landing.feed(feed).join(batch, "source_file", "left_semi"), "batch-rows")))


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Read ``landing_files`` and the five feed tables stored as Parquet under ``folder``."""
    base = folder.rstrip("/")
    files = spark.read.parquet(f"{base}/landing_files.parquet").select("file_path", "arrived_at")
    return Landing(files=files, feeds=LazyFeeds(lambda feed: read_feed_table(spark, base, feed)))


def read_feed_table(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    spec = BY_FEED[feed]
    return spark.read.parquet(f"{folder.rstrip('/')}/{spec.table}.parquet").select(
        *spec.columns, "source_file")
