"""Account for every landed order line: in the point-in-time fact, or left out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.functions.money import line_total, money_sum
from retail_star.operators.files import passing_files
from retail_star.specs import DIMENSIONS


def order_headers(catalog: DataFrame, landing) -> DataFrame:
    """Every landed orderid with the ``header`` the fact uses, null if all its files were rejected."""
    passing = passing_files(catalog, "Orders").select(F.col("file_path").alias("source_file"), "file_seq")
    return (landing.feed("Orders").where("orderid is not null").join(passing, "source_file", "left")
            .groupBy("orderid").agg(F.max_by(F.struct("customerid", "storeid"), "file_seq").alias("header")))


def line_outcomes(catalog: DataFrame, landing, histories: dict) -> DataFrame:
    """``lines`` and ``amount`` per source_file and outcome.

    Of equal lines only one counts, in the file that arrived first; the others
    are ``repeated``.  Those are found by subtracting the counted lines of a
    file from all its lines, so no line is joined to its repeats.
    """
    amount = line_total(F.col("quantity"), F.col("price"))
    totals = [F.count("*").alias("lines"), money_sum(amount).alias("amount"), F.count(amount).alias("valued")]
    rows = landing.feed("OrderDetails")
    arrivals = catalog.where("feed = 'OrderDetails'").select(F.col("file_path").alias("source_file"), "arrived_at")
    counted = (rows.join(arrivals, "source_file", "left")
               .groupBy("orderid", "productid", "quantity", "price")
               .agg(F.min(F.struct("arrived_at", "source_file")).alias("first")))

    known = {s.feed: histories[s.feed].select(F.col(s.key).alias(f"known_{s.key}")).distinct() for s in DIMENSIONS}
    headers = order_headers(catalog, landing)
    headers = (headers.join(known["Customers"], F.col("header.customerid") == F.col("known_customerid"), "left")
               .join(known["Stores"], F.col("header.storeid") == F.col("known_storeid"), "left")
               .withColumnRenamed("orderid", "header_orderid"))
    bound = (counted.join(headers, F.col("orderid") == F.col("header_orderid"), "left")
             .join(known["Products"], F.col("productid") == F.col("known_productid"), "left"))
    outcome = (F.when(F.col("header_orderid").isNull(), "no_order")
               .when(F.col("header").isNull(), "order_rejected")
               .when(F.col("known_productid").isNull(), "unknown_product")
               .when(F.col("known_customerid").isNull(), "unknown_customer")
               .when(F.col("known_storeid").isNull(), "unknown_store")
               .otherwise("loaded"))
    counted = bound.groupBy(F.col("first.source_file").alias("source_file"), outcome.alias("outcome")).agg(*totals)

    part = lambda name, sign: F.struct(name.alias("outcome"), *[
        (F.col(c) * sign).alias(c) for c in ("lines", "valued")],
        F.when(F.lit(sign) < 0, -F.col("amount")).otherwise(F.col("amount")).alias("amount"))
    both = counted.select("source_file", F.inline(F.array(
        part(F.col("outcome"), 1), part(F.lit("repeated"), -1))))
    all_lines = rows.groupBy("source_file").agg(*totals).withColumn("outcome", F.lit("repeated"))
    return (both.unionByName(all_lines).groupBy("source_file", "outcome")
            .agg(F.sum("lines").alias("lines"), F.sum("valued").alias("valued"), F.sum("amount").alias("amount"))
            .where("lines > 0")
            .select("source_file", "outcome", "lines",
                    F.when(F.col("valued") > 0, F.col("amount")).cast("decimal(28,2)").alias("amount")))
