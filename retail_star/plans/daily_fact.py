"""Keep the point-in-time fact current: load the files of new days, log what they change.

The store holds the file log and the dimensions as every load does, and

* ``fact_changes``  - the rows each load date added to or withdrew from the fact;
* ``fact_by_month`` - the fact, split by month of order date.  A load writes
  only the months it changes, each as a new copy; ``fact_months`` names the load
  that wrote each copy.

The file log is written last.  Readers use only copies of loads that are in
it, so a load that stops halfway changes nothing for them, and its repetition
replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_star.operators import fact_history
from retail_star.operators.history import with_validity
from retail_star.plans.pipeline import FILE_LOG, StarStore, load_dimensions, new_files_catalog
from retail_star.session import materialize, new_work_dir
from retail_star.specs import BY_FEED, FACT_COLUMNS, FACT_SCHEMA

CHANGES, FACT, MONTHS = "fact_changes", "fact_by_month", "fact_months"
CHANGE_SCHEMA = T.StructType([T.StructField("load_date", T.DateType()), T.StructField("change", T.StringType()),
                              *[f for f in FACT_SCHEMA if f.name in FACT_COLUMNS]])
ORDER_MONTH = "substring(date_key, 1, 6) as order_month"


def finished(store: StarStore, table: str, before_load: int | None = None) -> DataFrame | None:
    """The rows of ``table`` written by loads that were completed."""
    rows, log = store.read(table, before_load), store.read(FILE_LOG, before_load)
    if rows is None or log is None:
        return None
    return rows.join(log.select("load_id").distinct(), "load_id", "left_semi")


def current_fact(store: StarStore, before_load: int | None = None) -> DataFrame | None:
    """The fact after all completed loads; only the newest copy of each month is read."""
    months = finished(store, MONTHS, before_load)
    if months is None:
        return None
    newest = months.groupBy("order_month").agg(F.max("load_id").alias("load_id"))
    # One row per calendar month.
    return store.read(FACT, before_load).join(F.broadcast(newest), ["order_month", "load_id"])


def remaining(steps: DataFrame) -> DataFrame:
    """The fact rows, with their ``order_month``, whose ``step``s add up to more than 0.

    Rows are dealt for adding up as they are for writing, so they are shuffled once.
    """
    dealt = steps.selectExpr("*", ORDER_MONTH, "pmod(orderid, 8) as part").repartition("order_month", "part")
    return (dealt.groupBy("order_month", "part", *FACT_COLUMNS).agg(F.sum("step").alias("step"))
            .where("step > 0").select(*FACT_COLUMNS, "order_month"))


def load_days(spark: SparkSession, store: StarStore, landing, through: dt.date | None = None) -> DataFrame:
    """Load every file that arrived by the end of the day ``through`` (default: all) and is not loaded yet.

    A day must be over when it is loaded: a file that turns up later for a day
    already loaded is an error, raised before anything is written.  Without new
    files nothing changes.  Returns this load's rows of ``fact_changes``.
    """
    day = F.to_date("arrived_at")
    files = landing.files.where(day <= F.lit(through)) if through else landing.files
    log = store.read(FILE_LOG)
    last_load, last_day = log.agg(F.max("load_id"), F.max("effective_date")).first() if log is not None else (None, None)
    load_id = 0 if last_load is None else last_load + 1
    new = new_files_catalog(landing, files, log)
    first_day = new.agg(F.min("effective_date")).first()[0]
    if first_day is None:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    if last_day and first_day <= last_day:
        raise ValueError(f"files of {first_day} turned up after {last_day} was loaded")

    versions = load_dimensions(store, new, landing, load_id)
    histories = {feed: materialize(with_validity(v, BY_FEED[feed]), "history") for feed, v in versions.items()}
    catalog = new if log is None else new.unionByName(log.select(*new.columns))
    headers = fact_history.header_spans(catalog, landing.feed("Orders"))
    lines = fact_history.first_seen_lines(catalog, landing.feed("OrderDetails"))
    if log is not None:
        touched = materialize(fact_history.touched_orders(new, landing, histories, headers, F.lit(first_day)), "touched")
        headers, lines = (rows.join(touched, "orderid", "left_semi") for rows in (headers, lines))
    changes = fact_history.daily_changes(fact_history.fact_spans(lines, headers, histories))
    store.write_load(changes.where(F.col("load_date") >= F.lit(first_day)), CHANGES, load_id)
    written = store.read(CHANGES)
    changes = (spark.createDataFrame([], CHANGE_SCHEMA) if written is None
               else written.where(F.col("load_id") == load_id).select(*CHANGE_SCHEMA.names))

    # Rows are told apart by all their columns, so adding up their changes gives what is left.
    months = materialize(changes.selectExpr(ORDER_MONTH).distinct(), "months")
    steps = changes.select(*FACT_COLUMNS, F.when(F.col("change") == "insert", 1).otherwise(-1).alias("step"))
    before = current_fact(store, load_id)
    if before is not None:
        steps = steps.unionByName(before.join(F.broadcast(months), "order_month", "left_semi")
                                  .select(*FACT_COLUMNS, F.lit(1).alias("step")))
    (remaining(steps).withColumn("load_id", F.lit(load_id))
     .sortWithinPartitions("order_month", "date_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month", "load_id").parquet(store.path(FACT)))
    store.write_load(months, MONTHS, load_id)
    store.write_load(new, FILE_LOG, load_id)
    return changes


def load_all_days(spark: SparkSession, landing, root: str | None = None) -> DataFrame:
    """Load every landed file into a new store; return the changes of every day."""
    return load_days(spark, StarStore(spark, root or new_work_dir(spark, "daily")), landing)
