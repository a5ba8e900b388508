"""Publish the star as one complete release per calendar quarter.

A release holds the dimensions, the calendar and the point-in-time fact as the
files that arrived by the quarter's end define them.  All releases that are due
are derived at once from the days on which each row held, and every table is
split by ``release``.  Most rows are in most releases, so they are stored once
with these days, and each release takes its rows from there without a shuffle.  The table ``releases`` is written last and names the copy
that holds each table of a release, with its columns: readers see a release whole or not at all, a publish
that stopped halfway is simply repeated, and a published release never changes.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_star.operators import fact_history
from retail_star.operators.history import history_columns, open_end
from retail_star.plans.pipeline import StarStore
from retail_star.plans.warehouse import Warehouse, date_dimension
from retail_star.session import materialize, new_work_dir
from retail_star.specs import DIMENSIONS, FACT_COLUMNS

RELEASES, CALENDAR, FACT = "releases", "date_dimension", "fact_point_in_time"


def quarter_name(day: Column) -> Column:
    return F.concat_ws("-Q", F.year(day), F.quarter(day))


def calendars(warehouse: Warehouse, due: list) -> DataFrame:
    """The calendar of every release ``due``, told apart by ``release``."""
    arrivals = warehouse.catalog.select(F.col("file_path").alias("source_file"), "effective_date")
    dates = (warehouse.landing.feed("Orders").join(arrivals, "source_file").groupBy("effective_date")
             .agg(F.array(F.min("orderdate"), F.max("orderdate")).alias("dates")))
    ends = F.array(*[F.struct(F.lit(r.release).alias("release"), F.lit(r.last_day).alias("last_day")) for r in due])
    known = dates.select("dates", F.explode(F.filter(ends, lambda r: F.col("effective_date") <= r.last_day)).alias("r"))
    return date_dimension(known.select("r.release", F.explode("dates").alias("orderdate")), "release")


def fact_spans(warehouse: Warehouse) -> DataFrame:
    """Every row the fact has held, stored with the days ``since`` and ``until`` (exclusive) it did."""
    catalog, landing = warehouse.catalog, warehouse.landing
    spans = fact_history.fact_spans(fact_history.first_seen_lines(catalog, landing.feed("OrderDetails")),
                                    fact_history.header_spans(catalog, landing.feed("Orders")), warehouse.histories())
    return materialize(spans.sortWithinPartitions("date_key", "orderid"), "spans")


def release_tables(histories: dict, spans: DataFrame, last_day: dt.date) -> dict[str, DataFrame]:
    """The dimensions and the fact as they were known on ``last_day``."""
    day, tables = F.lit(last_day), {}
    for spec in DIMENSIONS:
        closed = F.col("next_start_date") <= day
        tables[spec.dimension] = histories[spec.feed].where(F.col("start_date") <= day).withColumns({
            "end_date": F.when(closed, F.col("next_start_date")).otherwise(open_end()),
            "active": ~F.coalesce(closed, F.lit(False))}).select(*history_columns(spec))
    tables[FACT] = spans.where((F.col("since") <= day) & (day < F.col("until"))).select(*FACT_COLUMNS)
    return tables


def publish(spark: SparkSession, store: StarStore, landing, through: dt.date | None = None) -> list[str]:
    """Publish every quarter in which a file arrived and that is not published yet; return their names.

    With ``through``, only quarters that ended by that day are due.
    """
    warehouse = Warehouse(landing)
    day = F.col("effective_date")
    last_day = F.date_sub(F.add_months(F.trunc(day, "quarter"), 3), 1)
    due = warehouse.catalog.select(quarter_name(day).alias("release"), last_day.alias("last_day")).distinct()
    if through:
        due = due.where(F.col("last_day") <= F.lit(through))
    published = store.read(RELEASES)
    if published is not None:
        due = due.join(published, "release", "left_anti")
    due = due.orderBy("release").collect()  # one row per calendar quarter
    if not due:
        return []

    copy = f"copy-{uuid.uuid4().hex}"
    calendar = calendars(warehouse, due)
    # Small, so all releases are written at once, each to the folder from which it is read.
    calendar.write.option("compression", "zstd").partitionBy("release").parquet(f"{store.path(CALENDAR)}/copy={copy}")
    calendar_columns = calendar.drop("release").schema.json()
    histories, spans = warehouse.histories(), fact_spans(warehouse)

    def write(release) -> list[tuple]:
        tables = release_tables(histories, spans, release.last_day)
        for table, rows in tables.items():
            # Releases are kept for good, so they are packed more tightly than passing tables.
            rows.write.option("compression", "zstd").parquet(f"{store.path(table)}/copy={copy}/release={release.release}")
        return [(release.release, CALENDAR, copy, calendar_columns),
                *((release.release, table, copy, rows.schema.json()) for table, rows in tables.items())]

    with ThreadPoolExecutor(4) as pool:
        written = [row for rows in pool.map(write, due) for row in rows]
    log = spark.createDataFrame(written, "release string, table string, copy string, columns string")
    log.coalesce(1).write.mode("append").parquet(store.path(RELEASES))
    return [r.release for r in due]


def read_released(store: StarStore, table: str, *releases: str) -> DataFrame:
    """The rows of ``table`` in the named releases, or in all, with their ``release``."""
    held = store.read(RELEASES).where(F.col("table") == table)
    if releases:
        held = held.where(F.col("release").isin(*releases))
    held = held.collect()
    columns = [f for f in T.StructType.fromJson(json.loads(held[0].columns)) if f.name != "release"]
    schema = T.StructType([T.StructField("release", T.StringType()), *columns, T.StructField("copy", T.StringType())])
    # On folder names alone, so that only the folders of these releases are read.
    return (store.spark.read.schema(schema).parquet(store.path(table))
            .where(F.concat_ws("/", "copy", "release").isin([f"{r.copy}/{r.release}" for r in held])).drop("copy"))


def sales_by_release(fact: DataFrame) -> DataFrame:
    """Orders, lines and revenue of every order month, as each release knew them."""
    month = F.concat_ws("-", F.substring("date_key", 1, 4), F.substring("date_key", 5, 2))
    return fact.groupBy("release", month.alias("year_month")).agg(
        F.count_distinct("orderid").alias("orders"), F.count("*").alias("lines"),
        F.sum("total").cast("decimal(28,2)").alias("revenue"))


def publish_and_compare(spark: SparkSession, landing, root: str | None = None) -> DataFrame:
    """Publish all quarters, then report monthly sales from every release."""
    store = StarStore(spark, root or new_work_dir(spark, "releases"))
    publish(spark, store, landing)
    return sales_by_release(read_released(store, FACT))
