"""The order-line fact table, in three flavours.

* ``fact_as_loaded`` - what applying every landed file in turn appends: the
  lines of each OrderDetails file join the staged orders (the last passing
  Orders file that arrived before it), then **every** version so far of their
  product, customer and store; distinct rows are appended per file.  Lines
  of a product with history therefore appear once per version.
* ``fact_bootstrap`` - the first build from all files before a cutoff, with no
  validation: lines join every order row and every version.
* ``fact_point_in_time`` - one row per distinct line, bound to the header of
  the last passing Orders file holding its order and to the one version of
  each dimension valid on its order date.

Each builder returns the fact columns plus the bound versions' attributes
(``product_*``, ``customer_*``, ``store_*``) and ``orderdate`` so reports need
no second join; Catalyst prunes whatever a report does not read.

Joins go to the dimensions on their business key.  Product and store
catalogues stay small, so adaptive execution broadcasts them after measuring
them; customers grow with the data and are sort-merge joined, with the hot
guest account split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.functions.dates import date_key
from retail_star.functions.money import line_total
from retail_star.operators.files import passing_files, rows_of_files
from retail_star.operators.history import lookup_intervals
from retail_star.operators.sequence import running_max
from retail_star.session import deal, spread_shuffles
from retail_star.specs import CUSTOMERS, FACT_COLUMNS, PRODUCTS, STORES, FeedSpec

_PREFIX = {"Customers": "customer_", "Products": "product_", "Stores": "store_"}


def _version_side(history: DataFrame, spec: FeedSpec, extra=()) -> DataFrame:
    """A dimension's versions renamed for joining: key, skey, prefixed attributes."""
    p = _PREFIX[spec.feed]
    return history.select(
        F.col(spec.key).alias(f"_v_{spec.key}"),
        spec.skey,
        *[F.col(a).alias(p + a) for a in spec.attributes],
        *extra,
    )


def _finish(df: DataFrame) -> DataFrame:
    return (df.withColumn("date_key", date_key(F.col("orderdate")))
              .withColumn("total", line_total(F.col("quantity"), F.col("price")))
              .withColumnRenamed("totalprice", "grand_total"))


def staged_orders_file(catalog: DataFrame) -> DataFrame:
    """For each OrderDetails file: file_path, file_seq and staged_seq, the arrival
    position of the last passing Orders file that arrived before it (null if none)."""
    marks = catalog.filter((F.col("feed") == "OrderDetails")
                           | ((F.col("feed") == "Orders") & F.col("passed")))
    marks = marks.select("file_path", "file_seq", "feed",
                         F.when(F.col("feed") == "Orders", F.col("file_seq")).alias("_orders_seq"))
    scanned = running_max(marks, ["file_seq"], F.col("_orders_seq"), "staged_seq")
    return scanned.filter(F.col("feed") == "OrderDetails").select(
        "file_path", "file_seq", "staged_seq")


def _bind_every_version(lines: DataFrame, histories: dict, so_far: bool) -> DataFrame:
    """Join lines to every version of their product, customer and store.

    With ``so_far`` only versions created by files that arrived before the
    line's file qualify.
    """
    out = lines
    for spec, key in ((PRODUCTS, "productid"), (CUSTOMERS, "customerid"), (STORES, "storeid")):
        side = _version_side(histories[spec.feed], spec,
                             extra=[F.col("file_seq").alias("_v_seq")] if so_far else [])
        cond = out[key] == side[f"_v_{spec.key}"]
        if so_far:
            cond = cond & (side["_v_seq"] < out["_line_seq"])
        out = out.join(side, cond).drop(f"_v_{spec.key}", *(["_v_seq"] if so_far else []))
    return out


def _attribute_columns() -> list:
    cols = []
    for spec in (PRODUCTS, CUSTOMERS, STORES):
        cols += [_PREFIX[spec.feed] + spec.key] + [_PREFIX[spec.feed] + a for a in spec.attributes]
    return cols


def _wide_columns(with_batch: bool) -> list:
    return (["batch"] if with_batch else []) + list(FACT_COLUMNS) + ["orderdate"] + \
        _attribute_columns()


def with_attributes(fact: DataFrame, dimensions: dict) -> DataFrame:
    """Stored fact rows with ``orderdate`` and the attributes of the versions they name.

    ``dimensions`` maps feed name to version table; only those given are joined.
    """
    out = fact.withColumn("orderdate", F.to_date("date_key", "yyyyMMdd"))
    for spec in (s for s in (PRODUCTS, CUSTOMERS, STORES) if s.feed in dimensions):
        p = _PREFIX[spec.feed]
        out = out.join(dimensions[spec.feed].select(
            spec.skey, *[F.col(c).alias(p + c) for c in (spec.key, *spec.attributes)]), spec.skey)
    return out


def fact_as_loaded(catalog: DataFrame, landing, histories: dict,
                   new_files: DataFrame | None = None) -> DataFrame:
    """Fact rows appended by the OrderDetails files of ``catalog`` (or of
    ``new_files`` only), applied in arrival order as the warehouse loads them.

    ``histories`` maps feed name to version tables carrying ``file_seq``.  Repeated
    lines go before the joins: an order is once in its file and a version has
    its own key, so the joined rows are distinct too.
    """
    od = staged_orders_file(catalog)
    if new_files is not None:
        od = od.join(new_files.select("file_path"), "file_path", "left_semi")
    lines = landing.feed("OrderDetails").join(
        od.select(F.col("file_path").alias("source_file"),
                  F.col("file_seq").alias("_line_seq"), "staged_seq"),
        "source_file")
    orders = rows_of_files(landing.feed("Orders"), passing_files(catalog, "Orders")).select(
        F.col("file_seq").alias("staged_seq"), "orderid", "customerid", "storeid",
        "orderdate", "totalprice")
    # Dealt by the join's keys, lines are shuffled once for both steps.
    lines = lines.select(F.col("source_file").alias("batch"), "_line_seq", "staged_seq",
                         "orderid", "productid", "quantity", "price")
    n_lines = landing.feed("OrderDetails").count()
    spread_shuffles(lines.sparkSession, n_lines)
    joined = deal(lines, n_lines, "staged_seq", "orderid").distinct() \
        .join(orders, ["staged_seq", "orderid"])
    bound = _bind_every_version(joined, histories, so_far=True)
    bound = bound.withColumns({"product_productid": F.col("productid"),
                               "customer_customerid": F.col("customerid"),
                               "store_storeid": F.col("storeid")})
    return _finish(bound).select(*_wide_columns(True))


def fact_bootstrap(files: DataFrame, landing, histories: dict) -> DataFrame:
    """First build: every line of the given OrderDetails files joins every order row
    of the given Orders files and every dimension version; distinct rows."""
    def rows(feed):
        chosen = files.filter(F.col("feed") == feed).select(F.col("file_path").alias("source_file"))
        return landing.feed(feed).join(chosen, "source_file", "left_semi")
    lines = rows("OrderDetails").select("orderid", "productid", "quantity", "price") \
                                .repartition("orderid").distinct()
    orders = rows("Orders").select("orderid", "customerid", "storeid", "orderdate", "totalprice") \
                           .repartition("orderid").distinct()
    bound = _bind_every_version(lines.join(orders, "orderid"), histories, so_far=False)
    bound = bound.withColumns({"product_productid": F.col("productid"),
                               "customer_customerid": F.col("customerid"),
                               "store_storeid": F.col("storeid")})
    return _finish(bound).select(*_wide_columns(False))


def current_headers(catalog: DataFrame, landing) -> DataFrame:
    """Each orderid's row in the last-arriving passing Orders file holding it."""
    orders = rows_of_files(landing.feed("Orders"), passing_files(catalog, "Orders"))
    latest = orders.groupBy("orderid").agg(F.max_by(
        F.struct("customerid", "storeid", "orderdate", "totalprice"), "file_seq").alias("h"))
    return latest.select("orderid", "h.customerid", "h.storeid", "h.orderdate", "h.totalprice")


def distinct_lines(landing, catalog: DataFrame | None = None) -> DataFrame:
    """Distinct (orderid, productid, quantity, price) over every landed line with an order id.

    With ``catalog``, ``line_arrived_at`` is when the first OrderDetails file
    holding the line arrived.  Lines are dealt by order, which joins on
    ``orderid`` and sums per order reuse.
    """
    keys = ["orderid", "productid", "quantity", "price"]
    rows = landing.feed("OrderDetails").where("orderid is not null")
    if catalog is None:
        return rows.select(*keys).repartition("orderid").distinct()
    arrivals = catalog.where("feed = 'OrderDetails'").select(
        F.col("file_path").alias("source_file"), "arrived_at")
    return (rows.join(arrivals, "source_file", "left").select(*keys, "arrived_at")
            .repartition("orderid").groupBy(*keys).agg(F.min("arrived_at").alias("line_arrived_at")))


def fact_point_in_time(catalog: DataFrame, landing, histories: dict,
                       with_arrival: bool = False) -> DataFrame:
    """One row per distinct line with a header, bound to the versions valid on its order date.

    ``with_arrival`` adds ``line_arrived_at``, the line's first arrival.
    """
    lines = distinct_lines(landing, catalog if with_arrival else None)
    out = lines.join(current_headers(catalog, landing), "orderid")
    for spec, key in ((PRODUCTS, "productid"), (CUSTOMERS, "customerid"), (STORES, "storeid")):
        intervals = lookup_intervals(histories[spec.feed], spec)
        side = _version_side(intervals, spec, extra=["valid_from", "valid_to"])
        cond = ((out[key] == side[f"_v_{spec.key}"])
                & (side["valid_from"] <= out["orderdate"]) & (out["orderdate"] < side["valid_to"]))
        out = out.join(side, cond).drop(f"_v_{spec.key}", "valid_from", "valid_to")
    out = out.withColumns({"product_productid": F.col("productid"),
                           "customer_customerid": F.col("customerid"),
                           "store_storeid": F.col("storeid")})
    return _finish(out).select(*_wide_columns(False), *(["line_arrived_at"] if with_arrival else []))


def fact_columns(wide: DataFrame, with_batch: bool = False) -> DataFrame:
    return wide.select(*((["batch"] if with_batch else []) + list(FACT_COLUMNS)))
