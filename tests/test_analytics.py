"""Queries without expected SQL, checked against brute force or their error bounds.

Names and e-mail addresses below are made up for the tests.
"""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from retail_star import jobs
from retail_star.plans.analytics import demand_forecast, resolve_customer_identities
from retail_star.specs import CUSTOMERS


def union_find(pairs_by_email: dict, ids) -> dict:
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in pairs_by_email.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def brute_identities(rows):
    ids = {r[0] for r in rows if r[0] is not None}
    by_email = {}
    for cid, email in rows:
        if cid is None or email is None or email.strip() == "":
            continue
        by_email.setdefault(email.strip().lower(), set()).add(cid)
    return union_find(by_email, ids)


def _customers(spark, pairs):
    rows = [(cid, "A", None, email, "1 Main St", "Ada", "OH", 1, "x", "landing/Customers/c.csv")
            for cid, email in pairs]
    return spark.createDataFrame(rows, CUSTOMERS.schema())


def test_identity_chains_case_and_blanks(spark):
    pairs = [(1, "a@x.example"), (2, " A@X.example "), (2, "b@x.example"), (3, "B@x.example"),
             (4, None), (5, ""), (5, "  "), (6, "c@x.example"), (7, "d@x.example"),
             (7, "c@x.example"), (8, "e@x.example"), (None, "e@x.example"), (9, "ÉLAN@x.example"),
             (10, "élan@x.example")]
    got = {r["customerid"]: (r["person_id"], r["group_size"])
           for r in resolve_customer_identities(_customers(spark, pairs)).collect()}
    assert got == brute_identities(pairs)
    assert got[3] == (1, 3) and got[4] == (4, 1) and got[7] == (6, 2) and got[10] == (9, 2)


def test_identity_on_landed_customers(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = duckdb.sql(f"SELECT customerid, email FROM '{folder}/customer_feed.parquet'").fetchall()
    got = {r["customerid"]: (r["person_id"], r["group_size"])
           for r in jobs.customer_identity_resolution(spark, folder).collect()}
    assert got == brute_identities(rows)


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exact = duckdb.sql(f"""
        SELECT storeid, strftime(orderdate, '%Y-%m') AS ym, count(DISTINCT customerid) AS n
        FROM '{folder}/order_feed.parquet' o
        JOIN (SELECT unnest(?) AS f) p ON o.source_file = p.f
        GROUP BY ALL""", params=[[r["file_path"] for r in jobs.feed_validation_gate(spark, folder)
                                  .filter("passed AND feed = 'Orders'").collect()]]).fetchall()
    got = {(r["storeid"], r["year_month"]): r["customers_est"]
           for r in jobs.approx_distinct_customers_store_month(spark, folder).collect()}
    assert set(got) == {(s, ym) for s, ym, _ in exact}
    for s, ym, n in exact:
        assert abs(got[(s, ym)] - n) <= 0.05 * n


def test_order_value_quantiles_rank_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    star = jobs.fact_load_point_in_time(spark, folder)
    values = (star.withColumn("year", F.substring("date_key", 1, 4).cast("int"))
                  .groupBy("orderid", "year").agg(F.sum("total").alias("v"))
                  .filter(F.col("v").isNotNull()).toPandas())
    result = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert {r["year"] for r in result} == set(values["year"])
    for r in result:
        vals = sorted(values.loc[values["year"] == r["year"], "v"])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{got} is not an order value"
            assert any(abs(k - q * n) <= 0.01 * n for k in ranks)


def test_demand_forecast_follows_trend(spark):
    rows = []
    for m in range(1, 13):
        d = dt.date(2024, m, 15)
        rows += [(1, d, 10), (2, d, m)]           # flat and rising monthly units
    star = spark.createDataFrame(rows, "product_productid long, orderdate date, quantity int")
    got = {r["productid"]: r for r in demand_forecast(star).collect()}
    assert got[1]["forecast_month"] == "2025-01"
    assert got[1]["forecast_units"] == pytest.approx(10.0)
    assert got[2]["forecast_units"] == pytest.approx(13.0)
    assert got[2]["moving_average"] == pytest.approx(6.5)


def test_demand_forecast_on_landed_data(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = jobs.product_demand_forecast(spark, folder)
    assert out.filter(F.col("forecast_units") < 0).count() == 0
    assert out.select("productid").distinct().count() == out.count()


def test_lifetime_value_matches_brute_force(spark, data_root):
    from retail_star.plans.warehouse import Warehouse
    folder = os.path.join(data_root, "sf0.001")
    star = Warehouse.from_folder(spark, folder).point_in_time_fact().select(
        "customer_customerid", "orderid", "total", "orderdate").toPandas()
    rows = duckdb.sql(f"SELECT customerid, email FROM '{folder}/customer_feed.parquet'").fetchall()
    person = brute_identities(rows)
    star["person"] = [person.get(c, (c, 1))[0] for c in star["customer_customerid"]]
    want = {}
    for p, g in star.groupby("person"):
        want[p] = (g["customer_customerid"].nunique(), sum(x for x in g["total"] if x is not None),
                   g["orderid"].nunique(), g["orderdate"].min(), g["orderdate"].max())
    got = {r["person_id"]: (r["customer_ids"], r["revenue"], r["orders"], r["first_order"],
                            r["last_order"])
           for r in jobs.customer_lifetime_value(spark, folder).collect()}
    assert got == want


def test_demand_forecast_matches_least_squares(spark, data_root):
    import numpy as np
    from retail_star.plans.warehouse import Warehouse
    folder = os.path.join(data_root, "sf0.001")
    star = Warehouse.from_folder(spark, folder).point_in_time_fact().select(
        "product_productid", "orderdate", "quantity").toPandas()
    star["m"] = [d.year * 12 + d.month - 1 for d in star["orderdate"]]
    last = star["m"].max()
    got = {r["productid"]: r for r in jobs.product_demand_forecast(spark, folder).collect()}
    recent = star[star["m"] > last - 12]
    assert set(got) == set(recent["product_productid"])
    for pid, g in recent.groupby("product_productid"):
        units = np.zeros(12)
        for m, q in zip(g["m"], g["quantity"]):
            if q is not None and not np.isnan(q):
                units[m - (last - 11)] += q
        slope, intercept = np.polyfit(np.arange(1, 13), units, 1)
        assert got[pid]["forecast_units"] == pytest.approx(max(intercept + slope * 13, 0.0),
                                                           abs=1e-6)
        assert got[pid]["moving_average"] == pytest.approx(units.mean())


def test_demand_backtest_scores_held_out_month(spark):
    from retail_star.plans.analytics import demand_backtest
    rows = []
    for m in range(1, 14):
        d = dt.date(2024, m, 15) if m <= 12 else dt.date(2025, 1, 15)
        rows += [(1, d, 10), (2, d, m)]
    rows.append((3, dt.date(2025, 1, 3), 4))      # sold only in the held-out month
    star = spark.createDataFrame(rows, "product_productid long, orderdate date, quantity int")
    got = {r["productid"]: r for r in demand_backtest(star).collect()}
    assert got[1]["forecast_month"] == "2025-01"
    assert (got[1]["forecast_units"], got[1]["actual_units"], got[1]["abs_error"]) == \
        pytest.approx((10.0, 10.0, 0.0))
    assert (got[2]["forecast_units"], got[2]["actual_units"]) == pytest.approx((13.0, 13.0))
    assert (got[3]["forecast_units"], got[3]["actual_units"], got[3]["abs_error"]) == \
        pytest.approx((0.0, 4.0, 4.0))
