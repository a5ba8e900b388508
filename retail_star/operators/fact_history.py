"""How the point-in-time fact changes from day to day as files arrive.

A fact row holds from the day on which its line, a header of its order and a
version of each dimension are known, until a corrected header or a version
that fits the order date better arrives.  All days are derived at once from
these spans; no day's fact has to be built to compare it with the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.functions.dates import date_key
from retail_star.functions.money import line_total
from retail_star.operators.files import passing_files, rows_of_files
from retail_star.specs import CUSTOMERS, DIMENSIONS, FACT_COLUMNS, PRODUCTS, STORES, FeedSpec

#: The end of what still holds.
NEVER = dt.date(9999, 12, 31)


def header_spans(catalog: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Every header an order has had, with the days ``since`` and ``until`` (exclusive) it was the latest."""
    rows = rows_of_files(order_rows, passing_files(catalog, "Orders"))
    daily = rows.groupBy("orderid", F.col("effective_date").alias("since")).agg(F.max_by(
        F.struct("customerid", "storeid", "orderdate", "totalprice"), "file_seq").alias("header"))
    following = F.lead("since").over(Window.partitionBy("orderid").orderBy("since"))
    return daily.select("orderid", "header.*", "since", F.coalesce(following, F.lit(NEVER)).alias("until"))


def first_seen_lines(catalog: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Distinct lines with the day ``line_since`` on which the first file holding each arrived."""
    days = catalog.select(F.col("file_path").alias("source_file"), "effective_date")
    return (line_rows.where("orderid is not null").join(days, "source_file")
            .select("orderid", "productid", "quantity", "price", "effective_date").repartition("orderid")
            .groupBy("orderid", "productid", "quantity", "price").agg(F.min("effective_date").alias("line_since")))


def bind_spans(rows: DataFrame, history: DataFrame, spec: FeedSpec) -> DataFrame:
    """Bind ``rows`` to the versions that were the right ones at some time, and narrow ``since`` and ``until``.

    ``history`` comes from ``with_validity``.  A version is known from its start
    date on.  It is right for an order if it starts by the order date, or is the
    first of its key, until one that also starts by the order date is known.
    """
    versions = history.select(spec.key, spec.skey, F.col("start_date").alias("_start"),
                              F.col("next_start_date").alias("_next"), F.col("has_prev").alias("_later"))
    until = F.when(F.col("_next") <= F.col("orderdate"), F.col("_next")).otherwise(F.lit(NEVER))
    found = rows.join(versions, spec.key).where((F.col("_start") <= F.col("orderdate")) | ~F.col("_later"))
    return (found.withColumns({"since": F.greatest("since", "_start"), "until": F.least("until", until)})
            .where("since < until").drop("_start", "_next", "_later"))


def fact_spans(lines: DataFrame, headers: DataFrame, histories: dict) -> DataFrame:
    """Every row the fact has held, with the days ``since`` and ``until`` (exclusive) it did."""
    rows = lines.join(headers, "orderid").withColumn("since", F.greatest("since", "line_since")).where("since < until")
    for spec in (PRODUCTS, CUSTOMERS, STORES):
        rows = bind_spans(rows, histories[spec.feed], spec)
    return rows.withColumns({"date_key": date_key(F.col("orderdate")), "total": line_total(F.col("quantity"), F.col("price")),
                             "grand_total": F.col("totalprice")}).select(*FACT_COLUMNS, "since", "until")


def daily_changes(spans: DataFrame) -> DataFrame:
    """``load_date``, ``change`` (``insert`` or ``delete``) and the fact row of every change.

    A row that ends and begins again on one day, as when a header is sent again
    unchanged, is no change.
    """
    ends = F.explode(F.array(F.struct(F.col("since").alias("load_date"), F.lit(1).alias("step")),
                             F.struct(F.col("until").alias("load_date"), F.lit(-1).alias("step"))))
    steps = spans.select(*FACT_COLUMNS, ends.alias("end")).select("end.*", *FACT_COLUMNS).where(F.col("load_date") < F.lit(NEVER))
    net = steps.groupBy("load_date", *FACT_COLUMNS).agg(F.sum("step").alias("step")).where("step != 0")
    return net.select("load_date", F.when(F.col("step") > 0, "insert").otherwise("delete").alias("change"), *FACT_COLUMNS)


def touched_orders(new_files: DataFrame, landing, histories: dict, headers: DataFrame, first_day) -> DataFrame:
    """``orderid`` of all orders whose fact rows the files that arrived from ``first_day`` on may change.

    These are the orders in the files, those dated so late that a new version
    can fit them better, and those that waited for a customer, store or product
    of which the first version has now arrived.
    """
    paths = new_files.select(F.col("file_path").alias("source_file"))
    arrived = [landing.feed(feed).join(paths, "source_file", "left_semi").select("orderid") for feed in ("Orders", "OrderDetails")]
    fresh = {s.feed: histories[s.feed].where(~F.col("has_prev") & (F.col("start_date") >= first_day)).select(s.key)
             for s in DIMENSIONS}
    waiting = [headers.where(F.col("orderdate") >= first_day).select("orderid"),
               headers.join(fresh["Customers"], "customerid", "left_semi").select("orderid"),
               headers.join(fresh["Stores"], "storeid", "left_semi").select("orderid"),
               landing.feed("OrderDetails").join(fresh["Products"], "productid", "left_semi").select("orderid")]
    touched = arrived[0]
    for more in (arrived[1], *waiting):
        touched = touched.union(more)
    return touched.distinct()
