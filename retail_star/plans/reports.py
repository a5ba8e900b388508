"""Sales reports over the star.

Each report takes the wide fact (fact columns plus the attributes of the bound
product, customer and store versions and ``orderdate``) and returns a small
aggregate.  Calendar attributes are derived from ``orderdate`` with the same
expressions that build the date dimension, which covers every order date, so
no join to the calendar is needed.

Two families exist.  The "as loaded" reports read the fact that the
warehouse's file-by-file load produces and reproduce its long-standing
figures, including order totals repeated on every line.  The revenue reports
read the point-in-time fact and add each line's own total once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.functions.dates import calendar_columns, year_month
from retail_star.functions.money import money_sum, ratio


def with_calendar(star: DataFrame, *names: str) -> DataFrame:
    cal = calendar_columns(F.col("orderdate"))
    return star.withColumns({n: cal[n] for n in names})


def in_year(year: int):
    """Whether a fact row's order date is in ``year``, as a range of its stored key that a scan can skip by."""
    return F.col("date_key").between(f"{year:04d}0101", f"{year:04d}1231")


# -- as loaded -------------------------------------------------------------

def top_products(star: DataFrame, k: int = 10) -> DataFrame:
    """The k best sellers by units, grouped by product name and category as stored."""
    grouped = star.groupBy(F.col("product_productname").alias("productname"),
                           F.col("product_category").alias("category")).agg(
        F.sum("quantity").cast("long").alias("qty_sold"))
    return grouped.orderBy(F.col("qty_sold").desc_nulls_last(), F.col("productname").asc(),
                           F.col("category").asc()).limit(k)


def monthly_sales(star: DataFrame, year: int = 2023) -> DataFrame:
    """Sum of grand_total per month of one year (order totals counted once per line)."""
    cal = with_calendar(star.filter(in_year(year)), "month_num", "month_name")
    return (cal.groupBy("month_num", "month_name")
               .agg(money_sum("grand_total").alias("monthly_sale"))
               .orderBy("month_num"))


def store_sales(star: DataFrame) -> DataFrame:
    """Sum of grand_total per store name."""
    return star.groupBy(F.col("store_storename").alias("storename")).agg(
        money_sum("grand_total").alias("sales_revenue"))


def quarterly_sales(star: DataFrame) -> DataFrame:
    """Sum of grand_total per calendar quarter, all years pooled."""
    return (with_calendar(star, "quarter").groupBy("quarter")
            .agg(money_sum("grand_total").alias("sales_revenue")).orderBy("quarter"))


def avg_grand_total(star: DataFrame) -> DataFrame:
    """Mean order total over fact rows, i.e. weighted by line count."""
    return star.agg(ratio(F.sum("grand_total"), F.count("grand_total")).alias("avg_sales_revenue"))


def avg_line_total(star: DataFrame) -> DataFrame:
    """Sum of line totals divided by the number of fact rows."""
    return star.agg(ratio(F.sum("total"), F.count("orderid")).alias("avg_sales_revenue"))


def store_location_sales(star: DataFrame) -> DataFrame:
    """Line revenue per store name, city and state, highest first."""
    return (star.groupBy(F.col("store_storename").alias("storename"),
                         F.col("store_city").alias("city"), F.col("store_state").alias("state"))
                .agg(money_sum("total").alias("sales_revenue"))
                .orderBy(F.col("sales_revenue").desc_nulls_last()))


# -- revenue (point in time) -----------------------------------------------

def monthly_revenue(star: DataFrame, year: int = 2023) -> DataFrame:
    cal = with_calendar(star.filter(in_year(year)), "month_num", "month_name")
    return (cal.groupBy("month_num", "month_name")
               .agg(money_sum("total").alias("revenue")).orderBy("month_num"))


def store_ranking(star: DataFrame) -> DataFrame:
    """Revenue per store name with a competition rank (ties share, gaps follow).

    The rank runs over the aggregate, one row per store name.
    """
    per_store = star.groupBy(F.col("store_storename").alias("storename")).agg(
        money_sum("total").alias("revenue"))
    w = Window.orderBy(F.col("revenue").desc_nulls_last())
    return per_store.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def best_quarter(star: DataFrame, year: int = 2023) -> DataFrame:
    per_q = (with_calendar(star.filter(in_year(year)), "quarter").groupBy("quarter")
                .agg(money_sum("total").alias("revenue")))
    top = F.max("revenue").over(Window.partitionBy())
    return per_q.withColumn("is_best", F.coalesce(F.col("revenue") == top, F.lit(False))) \
                .orderBy("quarter")


def average_order_value(star: DataFrame) -> DataFrame:
    agg = star.agg(money_sum("total").alias("revenue"),
                   F.count_distinct("orderid").alias("orders"))
    return agg.withColumn("aov", ratio(F.col("revenue"), F.col("orders")))


def aov_trend(star: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Monthly average order value, its change from the previous month with sales,
    and whether the change reaches ``threshold`` in either direction."""
    cal = with_calendar(star, "year", "month_num")
    monthly = cal.groupBy("year", "month_num").agg(
        money_sum("total").alias("revenue"), F.count_distinct("orderid").alias("orders"))
    monthly = monthly.withColumn("aov", ratio(F.col("revenue"), F.col("orders")))
    prev = F.lag("aov").over(Window.orderBy("year", "month_num"))
    pct = F.try_divide(F.col("aov") - F.col("_prev"), F.col("_prev"))
    return (monthly.withColumn("_prev", prev)
                   .withColumn("pct_change", pct)
                   .withColumn("significant",
                               F.coalesce(F.abs("pct_change") >= F.lit(threshold), F.lit(False)))
                   .drop("_prev").orderBy("year", "month_num"))


def location_revenue(star: DataFrame) -> DataFrame:
    """Revenue per store state, and per city within its state, in one rollup."""
    rolled = star.rollup(F.col("store_state").alias("state"), F.col("store_city").alias("city")).agg(
        money_sum("total").alias("revenue"), F.grouping_id().alias("_gid"))
    return (rolled.filter(F.col("_gid") < 3)
                  .select(F.when(F.col("_gid") == 0, "city").otherwise("state").alias("level"),
                          "state", "city", "revenue"))


def category_monthly_revenue(star: DataFrame) -> DataFrame:
    cal = with_calendar(star, "year", "month_num")
    return cal.groupBy("year", "month_num", F.col("product_category").alias("category")).agg(
        money_sum("total").alias("revenue"))


def customer_state_revenue(star: DataFrame) -> DataFrame:
    """Revenue by the customer's state on the order date, with distinct customers."""
    return star.groupBy(F.col("customer_state").alias("state")).agg(
        money_sum("total").alias("revenue"),
        F.count_distinct("customer_customerid").alias("customers"))


def top_customers(star: DataFrame, k: int = 100) -> DataFrame:
    per = star.groupBy(F.col("customer_customerid").alias("customerid")).agg(
        money_sum("total").alias("revenue"), F.count_distinct("orderid").alias("orders"))
    return per.orderBy(F.col("revenue").desc_nulls_last(), F.col("customerid").asc()).limit(k)


def store_month_over_month(star: DataFrame) -> DataFrame:
    """Revenue per store and month beside the same store's previous calendar month."""
    cal = with_calendar(star, "year", "month_num")
    per = cal.groupBy(F.col("store_storeid").alias("storeid"), "year", "month_num").agg(
        money_sum("total").alias("revenue"))
    per = per.withColumn("_m", F.col("year") * 12 + F.col("month_num") - 1)
    prev = per.select("storeid", (F.col("_m") + 1).alias("_m"),
                      F.col("revenue").alias("prev_revenue"))
    return (per.join(prev, ["storeid", "_m"], "left")
               .withColumn("change", (F.col("revenue") - F.col("prev_revenue")).cast("decimal(28,2)"))
               .select("storeid", "year", "month_num", "revenue", "prev_revenue", "change"))


def weekday_revenue(star: DataFrame) -> DataFrame:
    cal = with_calendar(star, "day_name")
    return cal.groupBy("day_name").agg(money_sum("total").alias("revenue"),
                                       F.count(F.lit(1)).alias("lines"))


def revenue_ytd_running(star: DataFrame) -> DataFrame:
    cal = with_calendar(star, "year", "month_num")
    monthly = cal.groupBy("year", "month_num").agg(money_sum("total").alias("revenue"))
    ytd = Window.partitionBy("year").orderBy("month_num").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast("decimal(28,2)")) \
                  .orderBy("year", "month_num")


def repeat_purchase_rate(star: DataFrame) -> DataFrame:
    """Per year: buying customers, those with two or more orders, and their share."""
    cal = with_calendar(star, "year")
    per_customer = cal.groupBy("year", F.col("customer_customerid").alias("customerid")).agg(
        F.count_distinct("orderid").alias("n"))
    per_year = per_customer.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"))
    return per_year.withColumn("rate", ratio(F.col("repeat_customers"), F.col("customers")))


def customer_cohorts(star: DataFrame) -> DataFrame:
    """Active customers per first-order cohort and months since the cohort month."""
    activity = star.select(F.col("customer_customerid").alias("customerid"),
                           F.trunc("orderdate", "month").alias("month")).distinct()
    first = activity.groupBy("customerid").agg(F.min("month").alias("cohort_month"))
    joined = activity.join(first, "customerid")
    offset = (F.year("month") * 12 + F.month("month")
              - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    active = joined.groupBy(year_month(F.col("cohort_month")).alias("cohort"),
                            offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy(year_month(F.col("cohort_month")).alias("cohort")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort")


def store_category_mix(star: DataFrame) -> DataFrame:
    per = star.groupBy(F.col("store_storeid").alias("storeid"),
                       F.col("product_category").alias("category")).agg(
        money_sum("total").alias("revenue"))
    store_total = F.sum("revenue").over(Window.partitionBy("storeid"))
    return per.withColumn("share", ratio(F.col("revenue"), store_total))


def line_price_deviation(star: DataFrame) -> DataFrame:
    """Lines sold at a unit price other than the list price valid on the order date."""
    rows = star.select("orderid", F.col("product_productid").alias("productid"),
                       F.col("price").alias("line_price"),
                       F.col("product_price").alias("list_price"))
    return (rows.filter(F.col("line_price").isNotNull() & F.col("list_price").isNotNull()
                        & (F.col("line_price") != F.col("list_price")))
                .distinct()
                .withColumn("deviation",
                            (F.col("line_price") - F.col("list_price")).cast("decimal(19,2)")))


def unsold_products(product_history: DataFrame, star: DataFrame) -> DataFrame:
    """Open product versions whose product is on no line under any version."""
    sold = star.select(F.col("product_productid").alias("productid"))
    return (product_history.filter("active")
            .join(sold, "productid", "left_anti")
            .select("productid", "product_skey", "productname", "category", "price"))


def late_revenue_share(star: DataFrame) -> DataFrame:
    """Share of each month's revenue whose line arrived after the month had closed.

    ``star`` has ``line_arrived_at``, the first arrival of each line.
    """
    late = F.to_date("line_arrived_at") > F.last_day("orderdate")
    cal = with_calendar(star, "year", "month_num")
    per = cal.groupBy("year", "month_num").agg(
        money_sum("total").alias("revenue"),
        money_sum(F.when(late, F.col("total"))).alias("late_revenue"))
    late_rev = F.coalesce(F.col("late_revenue"), F.lit(0).cast("decimal(28,2)"))
    return (per.withColumn("late_revenue", late_rev)
               .withColumn("late_share", ratio(F.col("late_revenue"), F.col("revenue"))))
