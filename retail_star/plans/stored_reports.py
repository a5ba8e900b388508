"""All sales reports of a stored star in one pass over its fact.

The fact is summed once per product version, per store version and per day
(grouping sets).  These sums are as small as the dimensions and the calendar, and
every report is worked out from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.functions.money import ratio
from retail_star.operators.fact import with_attributes
from retail_star.plans import reports
from retail_star.plans.pipeline import StarStore, apply_landed_files
from retail_star.plans.warehouse import date_dimension
from retail_star.session import materialize, new_work_dir
from retail_star.specs import BY_FEED

#: The grouping id of each set: a set bit stands for a key that was summed over.
BY_PRODUCT, BY_STORE, BY_DAY = 0b011, 0b101, 0b110


def fact_sums(fact: DataFrame) -> DataFrame:
    """Sums of the fact's measures per ``product_skey``, per ``store_skey`` and per ``date_key``."""
    keys = ["product_skey", "store_skey", "date_key"]
    return fact.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id().alias("keys"), F.sum("quantity").alias("quantity"), F.sum("grand_total").alias("grand_total"),
        F.sum("total").alias("total"), F.count("*").alias("rows"), F.count("grand_total").alias("priced_rows"))


def star_reports(store: StarStore, year: int = 2023) -> DataFrame:
    """Every report on the stored star: ``report``, ``name``, ``category``, ``city``, ``state``, ``value``."""
    sums = materialize(fact_sums(store.fact()), "fact-sums")
    part = lambda keys, *feeds: with_attributes(
        sums.where(F.col("keys") == keys), {f: store.read(BY_FEED[f].dimension) for f in feeds})
    products, stores, days = part(BY_PRODUCT, "Products"), part(BY_STORE, "Stores"), part(BY_DAY)
    mean = lambda total, count: days.agg(ratio(F.sum(total), F.sum(count)).alias("value"))
    found = {
        "top_products": (reports.top_products(products), "productname", "qty_sold"),
        "monthly_sales": (reports.monthly_sales(days, year), "month_name", "monthly_sale"),
        "store_sales": (reports.store_sales(stores), "storename", "sales_revenue"),
        "quarterly_sales": (reports.quarterly_sales(days), "quarter", "sales_revenue"),
        "avg_grand_total": (mean("grand_total", "priced_rows"), None, "value"),
        "avg_line_total": (mean("total", "rows"), None, "value"),
        "store_location_sales": (reports.store_location_sales(stores), "storename", "sales_revenue"),
    }
    out = None
    for report, (rows, name, value) in found.items():
        text = lambda column: (F.col(column) if column in rows.columns else F.lit(None)).cast("string").alias(column)
        rows = rows.select(F.lit(report).alias("report"), (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
                           text("category"), text("city"), text("state"), F.col(value).cast("double").alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def store_and_report(spark: SparkSession, landing, root: str | None = None, year: int = 2023) -> DataFrame:
    """Write the whole star from the landed files, then answer every report from its tables."""
    store = StarStore(spark, root or new_work_dir(spark, "star"))
    apply_landed_files(spark, landing, store.root)
    store.replace(date_dimension(landing.feed("Orders")), "date_dimension")
    return star_reports(store, year)
