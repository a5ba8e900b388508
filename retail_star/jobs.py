"""Runnable jobs: one function per warehouse query, each taking (spark, folder).

``folder`` holds the landed tables as Parquet (``landing_files``,
``customer_feed``, ``product_feed``, ``store_feed``, ``order_feed``,
``order_line_feed``).  Every job reads them whole and returns a DataFrame;
jobs whose purpose is to write tables (the pipeline, quarantine, streaming)
write under a fresh folder in the session's checkpoint location and return
what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.operators import fact as fact_ops
from retail_star.operators import quality
from retail_star.operators.files import passing_files, route_files, rows_of_files
from retail_star.operators.history import as_of
from retail_star.operators.line_audit import line_outcomes
from retail_star.plans import analytics, reports
from retail_star.plans.warehouse import Warehouse
from retail_star.sources.landing import read_feed_table, read_landing
from retail_star.specs import CUSTOMERS


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


# -- routing, validation, quality ------------------------------------------

def landing_file_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Which feed each landed file belongs to, from its parent folder."""
    return route_files(read_landing(spark, folder).files)


def feed_validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """First failing load rule of every file in a known feed folder."""
    return quality.validation_report(_wh(spark, folder).catalog)


def dq_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    return quality.empty_files(_wh(spark, folder).catalog)


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    landing = read_landing(spark, folder)
    return quality.null_counts(route_files(landing.files), landing)


def dq_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    landing = read_landing(spark, folder)
    return quality.repeated_keys(route_files(landing.files), landing)


def dq_type_length(spark: SparkSession, folder: str) -> DataFrame:
    return quality.over_length_values(read_landing(spark, folder))


def dq_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_line_keys(read_feed_table(spark, folder, "OrderDetails"))


def dq_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return quality.orphan_keys(w.catalog, w.landing)


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_repeats(read_landing(spark, folder))


def header_line_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return quality.header_line_mismatch(fact_ops.current_headers(w.catalog, w.landing),
                                        fact_ops.distinct_lines(w.landing))


def lines_before_order(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return quality.lines_before_order(w.catalog, w.landing)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected files' rows to per-feed quarantine tables; return the summary."""
    from retail_star.plans.pipeline import write_quarantine
    w = _wh(spark, folder)
    return write_quarantine(spark, w)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files repeating an earlier file of their folder row for row."""
    return quality.resent_files(read_landing(spark, folder))


def resent_files_ignoring_lastmodified(spark: SparkSession, folder: str) -> DataFrame:
    """Files repeating an earlier file of their folder except for the lastmodified stamps."""
    return quality.resent_files(read_landing(spark, folder), ignore=("lastmodified",))


# -- staging and landing ---------------------------------------------------

def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    from retail_star.operators.staging import stage_orders as stage
    return stage(read_feed_table(spark, folder, "Orders"))


def stage_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    from retail_star.operators.staging import stage_order_lines as stage
    return stage(read_feed_table(spark, folder, "Orders"),
                 read_feed_table(spark, folder, "OrderDetails"))


def latest_file_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Orders landing table as the latest passing Orders file; return it."""
    from retail_star.plans.pipeline import replace_orders_landing
    return replace_orders_landing(spark, _wh(spark, folder))


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar table and return it."""
    from retail_star.plans.pipeline import write_calendar
    return write_calendar(spark, read_feed_table(spark, folder, "Orders"))


# -- dimension history -----------------------------------------------------

def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).history_table("Customers")


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).history_table("Products")


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).history_table("Stores")


def customer_history_changed_only(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).history_table("Customers", changed_only=True)


def product_history_changed_only(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).history_table("Products", changed_only=True)


def store_history_changed_only(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).history_table("Stores", changed_only=True)


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    h = _wh(spark, folder).history_table("Products")
    return h.filter("active").select("productid", "product_skey", "productname", "category",
                                     "description", "price", "start_date")


def customer_snapshot_as_of(spark: SparkSession, folder: str,
                            as_of_date: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    h = _wh(spark, folder).history_table("Customers")
    snap = as_of(h, CUSTOMERS, F.lit(as_of_date))
    return snap.select("customerid", "customer_skey", *CUSTOMERS.attributes)


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_changes(_wh(spark, folder).history_table("Products"))


def monthly_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_customers_per_month(_wh(spark, folder).history_table("Customers"))


# -- facts -------------------------------------------------------------------

def fact_load_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the point-in-time fact and return it."""
    from retail_star.plans.pipeline import write_point_in_time_fact
    return write_point_in_time_fact(spark, _wh(spark, folder))


def fact_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's files add to, change in or withdraw from the point-in-time fact."""
    from retail_star.plans.daily_fact import load_all_days
    return load_all_days(spark, read_landing(spark, folder))


def star_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one star per quarter of arrival; return monthly sales as each release knew them."""
    from retail_star.plans.releases import publish_and_compare
    return publish_and_compare(spark, read_landing(spark, folder))


def salvage_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """The point-in-time fact when one bad row no longer keeps its whole file out."""
    from retail_star.plans.pipeline import write_salvaged_star
    return write_salvaged_star(spark, read_landing(spark, folder))


def order_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the order lines of each file, to trace revenue missing from the fact."""
    w = _wh(spark, folder)
    return line_outcomes(w.catalog, w.landing, w.histories())


def feed_file_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every landed file in arrival order to an empty star; return the fact."""
    from retail_star.plans.pipeline import apply_landed_files
    return apply_landed_files(spark, read_landing(spark, folder))


def star_bootstrap(spark: SparkSession, folder: str,
                   cutoff: dt.datetime = dt.datetime(2021, 2, 1),
                   effective_date: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Build and write the first star from files before ``cutoff``; return the fact."""
    from retail_star.plans.pipeline import bootstrap
    return bootstrap(spark, read_landing(spark, folder), cutoff, effective_date)


# -- reports on the loaded fact ----------------------------------------------

def _loaded(spark, folder) -> DataFrame:
    return _wh(spark, folder).loaded_fact()


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(_loaded(spark, folder))


def monthly_sales(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    return reports.monthly_sales(_loaded(spark, folder), year)


def store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_sales(_loaded(spark, folder))


def quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_sales(_loaded(spark, folder))


def avg_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_grand_total(_loaded(spark, folder))


def avg_line_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_line_total(_loaded(spark, folder))


def store_location_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_location_sales(_loaded(spark, folder))


def stored_star_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star, then answer all of the reports above from its tables in one pass."""
    from retail_star.plans.stored_reports import store_and_report
    return store_and_report(spark, read_landing(spark, folder))


# -- reports on the point-in-time fact ---------------------------------------

def _pit(spark, folder) -> DataFrame:
    return _wh(spark, folder).point_in_time_fact()


def monthly_revenue(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    return reports.monthly_revenue(_pit(spark, folder), year)


def store_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_ranking(_pit(spark, folder))


def best_quarter(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    return reports.best_quarter(_pit(spark, folder), year)


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_order_value(_pit(spark, folder))


def aov_trend(spark: SparkSession, folder: str, threshold: float = 0.1) -> DataFrame:
    return reports.aov_trend(_pit(spark, folder), threshold)


def location_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_revenue(_pit(spark, folder))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_monthly_revenue(_pit(spark, folder))


def customer_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_state_revenue(_pit(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_pit(spark, folder))


def store_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_month_over_month(_pit(spark, folder))


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_revenue(_pit(spark, folder))


def revenue_ytd_running(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_ytd_running(_pit(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_purchase_rate(_pit(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohorts(_pit(spark, folder))


def store_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_category_mix(_pit(spark, folder))


def line_price_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.line_price_deviation(_pit(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return reports.unsold_products(w.history_table("Products"), w.point_in_time_fact())


def late_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_revenue_share(_wh(spark, folder).point_in_time_fact(with_arrival=True))


def basket_pairs(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return analytics.basket_pairs(_pit(spark, folder), k)


def order_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return analytics.order_arrival_lag(w.catalog, w.landing)


def approx_distinct_customers_store_month(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    orders = rows_of_files(w.landing.feed("Orders"), passing_files(w.catalog, "Orders"))
    return analytics.approx_distinct_customers(orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_value_quantiles(_pit(spark, folder))


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.resolve_customer_identities(read_feed_table(spark, folder, "Customers"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's units per product from a least-squares trend of its monthly sales."""
    return analytics.demand_forecast(_pit(spark, folder))


def product_demand_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast method scored on the data's last month, held out."""
    return analytics.demand_backtest(_pit(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every customer, learned from what all customers bought."""
    from retail_star.plans.recommendations import recommend
    w = _wh(spark, folder)
    return recommend(w.point_in_time_fact(), w.history_table("Customers"))


def product_recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How many purchases of the last half year the recommendations foresaw, next to the most-sold list."""
    from retail_star.plans.recommendations import backtest
    return backtest(_pit(spark, folder))

# -- further analyses ----------------------------------------------------------

def feed_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files received and rejected per feed and arrival month, by rule."""
    return analytics.feed_rejection_summary(_wh(spark, folder).catalog)


def dimension_version_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Versions written per dimension and month, against the real changes among them."""
    w = _wh(spark, folder)
    parts = [analytics.version_churn(w.history_table(feed), w.history_table(feed, True), name)
             for feed, name in (("Customers", "customer"), ("Products", "product"),
                                ("Stores", "store"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per person, merging customer ids that share an e-mail."""
    w = _wh(spark, folder)
    identities = analytics.resolve_customer_identities(w.landing.feed("Customers"))
    return analytics.person_lifetime_value(w.point_in_time_fact(), identities)
