"""Revenue per store and order date, maintained incrementally as files stream in.

A line counts once however often it is re-sent (distinct orderid, productid,
quantity, price) and belongs to the store and date of its order's header from
the last-arriving passing Orders file.  Headers can arrive after their lines
and can be re-sent with another store or date, so each micro-batch:

1. validates and numbers its new files (the same gate as the star load);
2. appends the headers of passing Orders files and the lines it has not seen;
3. finds the affected orders (new header or new line);
4. subtracts those orders' old contribution (old header, old lines) and adds
   the new one (current header, all lines) to the groups they touch;
5. appends the changed groups with the batch id.

State lives in Parquet tables partitioned by batch id; a replayed batch
overwrites its own partitions, so a restart never counts a file twice.  The
current value of a group is its latest update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.functions.money import line_total
from retail_star.operators.files import passing_files, rows_of_files
from retail_star.plans.pipeline import FILE_LOG, StarStore, new_files_catalog
from retail_star.session import materialize
from retail_star.streaming.notices import landing_of, read_notices

HEADERS = "headers"
LINES = "lines"
DAILY = "daily_revenue"
LINE_KEY = ["orderid", "productid", "quantity", "price"]


def _current_headers(headers: DataFrame) -> DataFrame:
    latest = headers.groupBy("orderid").agg(
        F.max_by(F.struct("storeid", "orderdate"), "file_seq").alias("h"))
    return latest.select("orderid", "h.storeid", "h.orderdate")


def _or_empty(spark: SparkSession, stored: DataFrame | None, like: DataFrame) -> DataFrame:
    """The stored table, or no rows with ``like``'s columns when nothing was written yet."""
    return stored if stored is not None else spark.createDataFrame([], like.schema)


def _contribution(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """What orders add to their groups: under each header, times its ``sign``, the lines of loads before ``until``."""
    joined = lines.join(headers, "orderid").where(F.col("load_id") < F.col("until")) \
        .withColumn("total", line_total(F.col("quantity"), F.col("price")))
    return joined.groupBy("storeid", "orderdate").agg(
        F.sum(F.col("total") * F.col("sign")).alias("revenue"), F.sum("sign").alias("lines"),
        F.sum(F.when(F.col("total").isNull(), 0).otherwise(F.col("sign"))).alias("valued"))


def _summed(parts: DataFrame) -> DataFrame:
    """One row per store and day; ``valued`` counts the lines that have a total."""
    return parts.groupBy("storeid", "orderdate").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("lines").alias("lines"), F.sum("valued").alias("valued"))


def _null_safe_anti(new: DataFrame, old: DataFrame, keys) -> DataFrame:
    o = old.select(*[F.col(k).alias(f"_o_{k}") for k in keys])
    cond = [new[k].eqNullSafe(o[f"_o_{k}"]) for k in keys]
    return new.join(o, cond, "left_anti")


def apply_revenue_batch(spark: SparkSession, store: StarStore, landing, files: DataFrame,
                        load_id: int) -> None:
    prior_log = store.read(FILE_LOG, before_load=load_id)
    catalog = new_files_catalog(landing, files, prior_log)

    new_headers = rows_of_files(landing.feed("Orders"), passing_files(catalog, "Orders")).select(
        "orderid", "storeid", "orderdate", "file_seq")
    od = catalog.filter(F.col("feed") == "OrderDetails").select(
        F.col("file_path").alias("source_file"))
    batch_lines = (landing.feed("OrderDetails").join(od, "source_file", "left_semi")
                   .select(*LINE_KEY).distinct())
    old_lines = store.read(LINES, before_load=load_id)
    fresh_lines = batch_lines if old_lines is None else _null_safe_anti(
        batch_lines, old_lines.select(*LINE_KEY), LINE_KEY)
    store.write_load(fresh_lines, LINES, load_id)
    store.write_load(new_headers, HEADERS, load_id)

    # From here on only stored rows are read: the feeds and the check for seen lines are done once a batch.
    lines, headers = (_or_empty(spark, store.read(table, before_load=load_id + 1), rows.withColumn("load_id", F.lit(load_id)))
                      for table, rows in ((LINES, fresh_lines), (HEADERS, new_headers)))
    of_batch = F.col("load_id") == load_id
    affected = (headers.where(of_batch).select("orderid").union(lines.where(of_batch).select("orderid"))
                .filter(F.col("orderid").isNotNull()).distinct())
    headers = materialize(headers.join(affected, "orderid", "left_semi"), "affected-headers")

    def headers_before(load: int, sign: int) -> DataFrame:
        return _current_headers(headers.where(F.col("load_id") < load)).withColumns({"until": F.lit(load), "sign": F.lit(sign)})

    delta = _summed(_contribution(headers_before(load_id + 1, 1).unionByName(headers_before(load_id, -1)),
                                  lines.join(headers.select("orderid"), "orderid", "left_semi")))
    previous = current_revenue(store, before_load=load_id, keep_empty=True)
    if previous is not None:
        delta = materialize(delta, "changes")
        touched = previous.join(delta.select("storeid", "orderdate"), ["storeid", "orderdate"],
                                "left_semi")
        delta = _summed(delta.unionByName(touched))
    store.write_load(delta, DAILY, load_id)
    store.write_load(catalog, FILE_LOG, load_id)


def current_revenue(store: StarStore, before_load: int | None = None,
                    keep_empty: bool = False) -> DataFrame | None:
    """Latest revenue and line count of every (storeid, orderdate) group.

    Revenue is null where no line has a total.  ``keep_empty`` also returns
    groups without lines, and ``valued``, the number of lines with a total.
    """
    updates = store.read(DAILY, before_load=before_load)
    if updates is None:
        if before_load is not None:
            return None
        return store.spark.createDataFrame(
            [], "storeid bigint, orderdate date, revenue decimal(28,2), lines bigint")
    latest = updates.groupBy("storeid", "orderdate").agg(
        F.max_by(F.struct("revenue", "lines", "valued"), "load_id").alias("v"))
    if keep_empty:
        return latest.select("storeid", "orderdate", "v.*")
    return latest.where("v.lines > 0").select(
        "storeid", "orderdate", F.when(F.col("v.valued") > 0, F.col("v.revenue")).alias("revenue"), "v.lines")


def start_store_daily_revenue(spark: SparkSession, notices: str, landing, root: str,
                              checkpoint: str, max_files_per_trigger: int = 1,
                              available_now: bool = True):
    store = StarStore(spark, root)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_revenue_batch(spark, store, landing_of(landing, batch), batch, int(batch_id))

    writer = (read_notices(spark, notices, max_files_per_trigger).writeStream
              .foreachBatch(apply_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()
