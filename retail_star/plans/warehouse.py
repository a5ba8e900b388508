"""Assemble the star schema from landed data, without writing anything.

These functions return lazy DataFrames; ``retail_star.plans.pipeline`` writes
them, and the reports read them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.functions.dates import calendar_columns
from retail_star.operators import fact as fact_ops
from retail_star.operators.files import file_catalog
from retail_star.operators.history import dimension_history, history_columns
from retail_star.session import materialize
from retail_star.sources.landing import Landing, read_landing
from retail_star.specs import BY_FEED, DIMENSIONS


class Warehouse:
    """Lazy views of the star built from one landing zone.

    The file catalog and the dimension histories are built once per instance,
    written to the checkpoint folder, and shared by every view derived from
    them, so later plans start from those stored tables.
    """

    def __init__(self, landing: Landing):
        self.landing = landing
        self._catalog = None
        self._histories = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(read_landing(spark, folder))

    @property
    def catalog(self) -> DataFrame:
        if self._catalog is None:
            self._catalog = materialize(file_catalog(self.landing))
        return self._catalog

    def history(self, feed: str, changed_only: bool = False) -> DataFrame:
        """Versions of one dimension (with ``file_seq``) after every landed file."""
        key = (feed, changed_only)
        if key not in self._histories:
            spec = BY_FEED[feed]
            catalog = self._catalog or materialize(file_catalog(self.landing, feeds=[feed]))
            self._histories[key] = materialize(dimension_history(
                catalog, self.landing.feed(feed), spec, changed_only=changed_only))
        return self._histories[key]

    def history_table(self, feed: str, changed_only: bool = False) -> DataFrame:
        """A dimension as users see it: surrogate key, staged columns, validity."""
        return self.history(feed, changed_only).select(*history_columns(BY_FEED[feed]))

    def histories(self, changed_only: bool = False) -> dict:
        """All three dimensions; missing ones are built concurrently as separate jobs."""
        missing = [s.feed for s in DIMENSIONS if (s.feed, changed_only) not in self._histories]
        if len(missing) > 1:
            _ = self.catalog
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                list(pool.map(lambda f: self.history(f, changed_only), missing))
        return {s.feed: self.history(s.feed, changed_only) for s in DIMENSIONS}

    def loaded_fact(self) -> DataFrame:
        """Every fact row appended by applying all landed files in turn (wide)."""
        return fact_ops.fact_as_loaded(self.catalog, self.landing, self.histories())

    def point_in_time_fact(self, with_arrival: bool = False) -> DataFrame:
        """One row per distinct line bound to the versions valid on its order date (wide)."""
        return fact_ops.fact_point_in_time(self.catalog, self.landing, self.histories(), with_arrival)


def date_dimension(order_rows: DataFrame, *keys: str) -> DataFrame:
    """One row per day from the earliest to the latest non-null orderdate, for each value of ``keys``."""
    span = order_rows.groupBy(*keys).agg(F.min("orderdate").alias("lo"), F.max("orderdate").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        *keys, F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("d"))
    return days.select(*keys, *[c.alias(n) for n, c in calendar_columns(F.col("d")).items()])
