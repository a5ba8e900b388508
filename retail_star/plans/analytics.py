"""Analyses beyond the fixed reports: arrival behaviour, baskets, identities,
estimates and a demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.functions.dates import year_month
from retail_star.operators.components import connected_components
from retail_star.operators.files import passing_files, rows_of_files
from retail_star.operators.sequence import with_neighbours
from retail_star.session import materialize


def price_changes(product_history: DataFrame) -> DataFrame:
    """Versions whose price differs (null-safely) from the product's previous version."""
    nb = with_neighbours(product_history, ["productid"], ["product_skey"], ["price"], ("prev",))
    changed = nb.filter(F.col("has_prev") & ~F.col("price").eqNullSafe(F.col("prev_price")))
    return changed.select("productid", "product_skey", "start_date",
                          F.col("prev_price").alias("old_price"),
                          F.col("price").alias("new_price"))


def new_customers_per_month(customer_history: DataFrame) -> DataFrame:
    """Customers counted in the month of their first recorded version."""
    first = customer_history.groupBy("customerid").agg(F.min("start_date").alias("first_start"))
    return first.groupBy(year_month(F.col("first_start")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("new_customers"))


def order_arrival_lag(catalog: DataFrame, landing) -> DataFrame:
    """How many days after the order date each order first arrived in a passing file."""
    rows = rows_of_files(landing.feed("Orders"), passing_files(catalog, "Orders"))
    first = rows.groupBy("orderid").agg(F.min_by(
        F.datediff("effective_date", "orderdate"), "file_seq").alias("lag_days"))
    return first.groupBy(F.col("lag_days").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("orders"))


def approx_distinct_customers(order_rows: DataFrame) -> DataFrame:
    """Estimated distinct customers per store and month.

    A sketch of 2**14 buckets counts small groups exactly and larger ones
    within about 1%, well inside a 5% error band.
    """
    return order_rows.groupBy("storeid", year_month(F.col("orderdate")).alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customerid", 14)).cast("double").alias("customers_est"))


def order_value_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of order value per year.

    ``percentile_approx`` returns actual order values with rank error at most
    n / accuracy, far inside the 1% rank band.
    """
    orders = star.groupBy("orderid").agg(F.sum("total").alias("value"),
                                         F.min("orderdate").alias("orderdate"))
    orders = orders.filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    per_year = orders.groupBy(F.year("orderdate").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_year.select("year", "n", *[F.col("q")[i].cast("decimal(28,2)").alias(name)
                                          for i, name in enumerate(["p50", "p90", "p99"])])


def basket_pairs(star: DataFrame, k: int = 100) -> DataFrame:
    """The k product pairs bought together in the most orders.

    A pair can only be in c orders if both products are; so with a threshold t
    only products in at least t orders can form a pair counted t or more times.
    The threshold starts high (the k-th best single-product count) and is
    lowered until at least k pairs reach it; the pairs at or above it are then
    exact and complete, and the top k are taken from them.  This keeps the
    per-order pair expansion to frequent products, which is where the answer is.
    """
    baskets = materialize(star.select("orderid", F.col("product_productid").alias("productid"))
                              .filter(F.col("productid").isNotNull()).distinct())
    support = materialize(baskets.groupBy("productid").agg(F.count(F.lit(1)).alias("n")))
    ranked = [r["n"] for r in support.orderBy(F.col("n").desc()).limit(k + 1).collect()]
    threshold = ranked[-1] if ranked else 1
    while True:
        threshold = max(int(threshold), 1)
        frequent = support.filter(F.col("n") >= threshold).select("productid")
        items = baskets.join(frequent, "productid", "left_semi")
        a = items.select("orderid", F.col("productid").alias("product_a"))
        b = items.select("orderid", F.col("productid").alias("product_b"))
        pairs = (a.join(b, "orderid").filter(F.col("product_a") < F.col("product_b"))
                  .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
                  .filter(F.col("orders") >= threshold))
        pairs = materialize(pairs)
        if threshold == 1 or pairs.limit(k).count() >= k:
            break
        threshold = threshold // 2
    return pairs.orderBy(F.col("orders").desc(), "product_a", "product_b").limit(k)


def resolve_customer_identities(customer_rows: DataFrame) -> DataFrame:
    """Group customer ids linked through shared e-mail addresses (connected components).

    All ids of a normalised e-mail address are linked to its smallest id; a
    person is named by the smallest id that links lead to.
    """
    ids = customer_rows.filter(F.col("customerid").isNotNull()).select("customerid").distinct()
    # Surrounding white space of any kind is dropped, then the address is lower-cased.
    email = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    named = materialize(customer_rows.filter(F.col("customerid").isNotNull())
                        .select("customerid", email.alias("email"))
                        .filter(F.col("email").isNotNull() & (F.col("email") != ""))
                        .distinct())
    first = named.groupBy("email").agg(F.min("customerid").alias("b"))
    groups = connected_components(named.join(first, "email").select(F.col("customerid").alias("a"), "b"))
    labels = materialize(ids.join(groups, ids.customerid == groups.id, "left").select(
        "customerid", F.coalesce("component", "customerid").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("customerid", F.col("label").alias("person_id"),
                                              "group_size")


def _monthly_units(star: DataFrame) -> DataFrame:
    monthly = star.groupBy(F.col("product_productid").alias("productid"),
                           F.trunc("orderdate", "month").alias("month")).agg(
        F.sum("quantity").cast("double").alias("units"))
    return monthly.withColumn("m", F.year("month") * 12 + F.month("month") - 1)


def _month_label(m: int) -> str:
    return f"{m // 12:04d}-{m % 12 + 1:02d}"


def _trend_forecast(monthly: DataFrame, last: int, history_months: int) -> DataFrame:
    """Least-squares line over the months (last - history_months, last], one month ahead."""
    recent = monthly.filter((F.col("m") > F.lit(last - history_months)) & (F.col("m") <= last))
    x = (F.col("m") - F.lit(last - history_months)).cast("double")
    n = float(history_months)
    sums = recent.groupBy("productid").agg(
        F.sum("units").alias("sy"), F.sum(x * F.col("units")).alias("sxy"))
    sx = n * (n + 1) / 2
    sxx = n * (n + 1) * (2 * n + 1) / 6
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    ahead = intercept + slope * F.lit(n + 1)
    return sums.select(
        "productid",
        F.lit(_month_label(last + 1)).alias("forecast_month"),
        (F.col("sy") / F.lit(n)).alias("moving_average"),
        F.greatest(ahead, F.lit(0.0)).alias("forecast_units"),
    )


def demand_forecast(star: DataFrame, history_months: int = 12) -> DataFrame:
    """Forecast next month's units per product from its monthly sales.

    For each product the monthly units over the last ``history_months`` months of
    the data (months without sales count as zero) are fitted with a
    least-squares line; the forecast is that line one month ahead, floored at
    zero, next to the plain moving average for comparison.  Everything is
    computed with grouped sums, so one product's history never leaves its group.
    """
    monthly = _monthly_units(star)
    last = monthly.agg(F.max("m")).first()[0]
    if last is None:
        last = 0
    return _trend_forecast(monthly, last, history_months)


def demand_backtest(star: DataFrame, history_months: int = 12) -> DataFrame:
    """Held-out check of ``demand_forecast``: the data's last month is forecast from
    the ``history_months`` before it and set beside what was actually sold.

    One row per product with sales in those months or in the held-out month.
    """
    monthly = _monthly_units(star)
    last = monthly.agg(F.max("m")).first()[0]
    if last is None:
        last = 0
    predicted = _trend_forecast(monthly, last - 1, history_months)
    actual = monthly.filter(F.col("m") == last).select("productid",
                                                         F.col("units").alias("actual_units"))
    both = predicted.join(actual, "productid", "full_outer")
    forecast = F.coalesce(F.col("forecast_units"), F.lit(0.0))
    sold = F.coalesce(F.col("actual_units"), F.lit(0.0))
    return both.select("productid", F.lit(_month_label(last)).alias("forecast_month"),
                       forecast.alias("forecast_units"), sold.alias("actual_units"),
                       F.abs(forecast - sold).alias("abs_error"))


def feed_rejection_summary(catalog: DataFrame) -> DataFrame:
    """Per feed and arrival month: files received, files rejected and why, rows set aside."""
    known = catalog.filter("known")
    rejected = ~F.col("passed")
    return known.groupBy("feed", year_month(F.col("arrived_at")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(F.col("rule") == "non_empty").alias("empty_files"),
        F.count_if(F.col("rule") == "not_null").alias("null_files"),
        F.count_if(F.col("rule") == "unique_key").alias("duplicate_key_files"),
        F.coalesce(F.sum(F.when(rejected, F.col("row_count"))), F.lit(0)).cast("long")
         .alias("rows_rejected"))


def version_churn(as_loaded: DataFrame, changed_only: DataFrame, dimension: str) -> DataFrame:
    """Per month of start_date: versions the plain load writes, how many are real
    changes, and the unchanged re-sends that change detection would skip."""
    month = year_month(F.col("start_date")).alias("year_month")
    written = as_loaded.groupBy(month).agg(F.count(F.lit(1)).alias("versions"))
    changes = changed_only.groupBy(month).agg(F.count(F.lit(1)).alias("changes"))
    out = written.join(changes, "year_month", "left").withColumn(
        "changes", F.coalesce(F.col("changes"), F.lit(0)).cast("long"))
    return out.select(F.lit(dimension).alias("dimension"), "year_month", "versions", "changes",
                      (F.col("versions") - F.col("changes")).alias("unchanged_resends"))


def person_lifetime_value(star: DataFrame, identities: DataFrame) -> DataFrame:
    """Revenue, orders and first/last order date per resolved person.

    ``identities`` maps customerid to person_id (customer ids linked through
    shared e-mail addresses); a customer id without a mapping is its own person.
    """
    lines = star.select(F.col("customer_customerid").alias("customerid"), "orderid", "total",
                        "orderdate")
    ids = identities.select("customerid", "person_id")
    mapped = lines.join(ids, "customerid", "left").withColumn(
        "person_id", F.coalesce(F.col("person_id"), F.col("customerid")))
    return mapped.groupBy("person_id").agg(
        F.count_distinct("customerid").alias("customer_ids"),
        F.sum("total").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("orderid").alias("orders"),
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"))
