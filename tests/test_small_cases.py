"""Hand-built landings with known answers for the load rules and their traps.

All names, addresses and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_star import session
from retail_star.operators.fact import fact_as_loaded, fact_point_in_time
from retail_star.operators.files import file_catalog
from retail_star.operators.history import dimension_history
from retail_star.operators.quality import repeated_line_keys
from retail_star.session import materialize
from retail_star.sources.landing import Landing
from retail_star.specs import CUSTOMERS, FEEDS, PRODUCTS, STORES

D = Decimal


def ts(day, hour=1):
    return dt.datetime(2023, 1, day, hour)


def landing_of(spark, files, **rows):
    files_df = spark.createDataFrame(files, "file_path string, arrived_at timestamp")
    feeds = {s.feed: spark.createDataFrame(rows.get(s.feed, []), s.schema()) for s in FEEDS}
    return Landing(files=files_df, feeds=feeds)


def cust(cid, city, path, first="Ann", email="a@x.example"):
    return (cid, first, None, email, "1 Main St", city, "OH", 43001, "1/1/2023 0:00", path)


def prod(pid, price, path, name="Kite"):
    return (pid, name, "Toys", "A kite", D(price), "2023-01-01 00:00:00", path)


def store(sid, path, name="Store A"):
    return (sid, name, "2 Side St", "Ada", "OH", 43002, "2023-01-01 00:00:00", path)


def order(oid, cid, sid, day, total, path):
    return (oid, cid, sid, dt.date(2023, 1, day), D(total), "2023-01-01 00:00:00", path)


def line(oid, pid, qty, price, path):
    return (oid, pid, qty, D(price), "2023-01-01 00:00:00", path)


@pytest.fixture(scope="module")
def gate_landing(spark):
    files = [
        ("landing/Customers/c1.csv", ts(1)),
        ("landing/Customers/c2.csv", ts(2)),
        ("landing/Customers/c3.csv", ts(3)),
        ("landing/Customers/empty.csv", ts(4)),
        ("landing/customers/c4.csv", ts(5)),
        ("landing/OrderDetails/d1.csv", ts(6)),
        ("manifest.json", ts(7)),
    ]
    rows = {"Customers": [
        cust(1, "Ada", "landing/Customers/c1.csv"),
        # c2 holds both a null first name and a repeated id: the null is reported first.
        cust(2, "Ada", "landing/Customers/c2.csv", first=None),
        cust(2, "Bly", "landing/Customers/c2.csv"),
        # c3 repeats two ids, one of them three times.
        cust(3, "Ada", "landing/Customers/c3.csv"), cust(3, "Ada", "landing/Customers/c3.csv"),
        cust(4, "Ada", "landing/Customers/c3.csv"), cust(4, "Bly", "landing/Customers/c3.csv"),
        cust(4, "Cy", "landing/Customers/c3.csv"),
        cust(9, "Ada", "landing/customers/c4.csv"),
    ], "OrderDetails": [line(1, 1, None, "1.00", "landing/OrderDetails/d1.csv")]}
    return landing_of(spark, files, **rows)


def test_gate_rules_in_order(gate_landing):
    cat = {r["file_path"]: r for r in file_catalog(gate_landing).collect()}
    assert cat["landing/Customers/c1.csv"]["passed"]
    c2 = cat["landing/Customers/c2.csv"]
    assert (c2["rule"], c2["column_name"], c2["violations"]) == ("not_null", "firstname", 1)
    c3 = cat["landing/Customers/c3.csv"]
    assert (c3["rule"], c3["column_name"], c3["violations"]) == ("unique_key", "customerid", 2)
    empty = cat["landing/Customers/empty.csv"]
    assert (empty["rule"], empty["violations"], empty["row_count"]) == ("non_empty", 0, 0)
    assert not cat["landing/customers/c4.csv"]["known"]
    assert not cat["landing/customers/c4.csv"]["passed"]
    assert cat["landing/OrderDetails/d1.csv"]["passed"]
    assert cat["manifest.json"]["feed"] is None
    assert [cat[p]["file_seq"] for p in sorted(cat, key=lambda p: cat[p]["arrived_at"])] == \
        list(range(1, 8))


@pytest.fixture(scope="module")
def history_landing(spark):
    files = [("landing/Customers/c1.csv", ts(1)), ("landing/Customers/c2.csv", ts(2)),
             ("landing/Customers/c3.csv", ts(3))]
    rows = {"Customers": [
        cust(7, "Ada", "landing/Customers/c1.csv"), cust(5, "Ada", "landing/Customers/c1.csv"),
        cust(7, "Ada", "landing/Customers/c2.csv"),            # unchanged re-send
        cust(7, "Ada ", "landing/Customers/c3.csv"),           # trailing space is a change
    ]}
    return landing_of(spark, files, **rows)


def test_history_as_written_versions_every_row(history_landing):
    h = dimension_history(file_catalog(history_landing), history_landing.feed("Customers"),
                          CUSTOMERS).orderBy("customer_skey").collect()
    assert [(r["customer_skey"], r["customerid"]) for r in h] == [(1, 5), (2, 7), (3, 7), (4, 7)]
    assert [r["end_date"] for r in h] == [dt.date(9999, 1, 1), dt.date(2023, 1, 2),
                                          dt.date(2023, 1, 3), dt.date(9999, 1, 1)]
    assert [r["active"] for r in h] == [True, False, False, True]


def test_history_changed_only_skips_unchanged(history_landing):
    h = dimension_history(file_catalog(history_landing), history_landing.feed("Customers"),
                          CUSTOMERS, changed_only=True).orderBy("customer_skey").collect()
    assert [(r["customer_skey"], r["customerid"], r["city"]) for r in h] == \
        [(1, 5, "Ada"), (2, 7, "Ada"), (3, 7, "Ada ")]
    assert h[1]["end_date"] == dt.date(2023, 1, 3)


@pytest.fixture(scope="module")
def star_landing(spark):
    files = [
        ("landing/Products/p1.csv", ts(2)), ("landing/Customers/c1.csv", ts(2, 2)),
        ("landing/Stores/s1.csv", ts(2, 3)), ("landing/Orders/o1.csv", ts(3)),
        ("landing/OrderDetails/d0.csv", ts(3, 0)),     # lines before their header: dropped
        ("landing/OrderDetails/d1.csv", ts(3, 2)),
        ("landing/Products/p2.csv", ts(4)),            # price change
        ("landing/Products/p3.csv", ts(4, 5)),         # second version the same day
        ("landing/OrderDetails/d2.csv", ts(5)),        # re-sent line after the change
    ]
    rows = {
        "Products": [prod(1, "10.00", "landing/Products/p1.csv"),
                     prod(1, "12.00", "landing/Products/p2.csv"),
                     prod(1, "13.00", "landing/Products/p3.csv")],
        "Customers": [cust(1, "Ada", "landing/Customers/c1.csv")],
        "Stores": [store(1, "landing/Stores/s1.csv")],
        "Orders": [order(100, 1, 1, 1, "20.00", "landing/Orders/o1.csv"),
                   order(101, 1, 1, 4, "13.00", "landing/Orders/o1.csv")],
        "OrderDetails": [line(100, 1, 2, "10.00", "landing/OrderDetails/d0.csv"),
                         line(100, 1, 2, "10.00", "landing/OrderDetails/d1.csv"),
                         line(100, 1, 2, "10.00", "landing/OrderDetails/d2.csv"),
                         line(101, 1, 1, "13.00", "landing/OrderDetails/d2.csv")],
    }
    return landing_of(spark, files, **rows)


def _histories(landing, cat):
    return {s.feed: dimension_history(cat, landing.feed(s.feed), s)
            for s in (CUSTOMERS, PRODUCTS, STORES)}


def test_loaded_fact_binds_every_version_so_far(star_landing):
    cat = file_catalog(star_landing)
    fact = fact_as_loaded(cat, star_landing, _histories(star_landing, cat))
    rows = sorted((r["batch"].split("/")[-1], r["orderid"], r["product_skey"])
                  for r in fact.collect())
    # d0 arrived before the orders file: nothing.  d1 sees one product version;
    # d2 sees all three, so each of its lines appears three times.
    assert rows == [("d1.csv", 100, 1),
                    ("d2.csv", 100, 1), ("d2.csv", 100, 2), ("d2.csv", 100, 3),
                    ("d2.csv", 101, 1), ("d2.csv", 101, 2), ("d2.csv", 101, 3)]


def test_point_in_time_fact_counts_lines_once(star_landing):
    cat = file_catalog(star_landing)
    fact = fact_point_in_time(cat, star_landing, _histories(star_landing, cat)).collect()
    got = sorted((r["orderid"], r["product_skey"], r["total"]) for r in fact)
    # Order 100 (Jan 1) predates every version: it takes the first.  Order 101
    # (Jan 4) falls on the day of two versions: the later one wins.
    assert got == [(100, 1, D("20.00")), (101, 3, D("13.00"))]


def test_line_total_is_null_when_a_factor_is(spark, star_landing):
    from retail_star.functions.money import line_total
    df = spark.createDataFrame([(None, D("1.00")), (3, None), (3, D("2.50"))],
                               "q int, p decimal(18,2)")
    got = [r[0] for r in df.select(line_total(F.col("q"), F.col("p"))).collect()]
    assert got == [None, None, D("7.50")]


def test_expire_then_insert_matches_derived_history(spark, history_landing):
    from retail_star.operators.history import expire, history_columns, insert_versions
    derived = dimension_history(file_catalog(history_landing), history_landing.feed("Customers"),
                                CUSTOMERS).select(*history_columns(CUSTOMERS))
    dim = spark.createDataFrame([], derived.schema)
    files = history_landing.files.orderBy("arrived_at").collect()
    for f in files:
        batch = history_landing.feed("Customers").filter(F.col("source_file") == f["file_path"])
        day = f["arrived_at"].date()
        first = (dim.agg(F.max("customer_skey")).first()[0] or 0) + 1
        dim = insert_versions(expire(dim, batch, CUSTOMERS, day), batch, CUSTOMERS, day, first)
        dim = spark.createDataFrame(dim.collect(), derived.schema)
    assert sorted(tuple(r) for r in dim.collect()) == sorted(tuple(r) for r in derived.collect())


def test_update_where_keeps_rows_where_condition_is_null(spark):
    from retail_star.functions.update import update_where
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "k int, v int")
    out = update_where(df, F.col("v") > 15, {"v": F.lit(0), "k": F.col("v")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10), (2, None), (30, 0)]


def test_resent_files_compare_bags(spark):
    from retail_star.operators.quality import resent_files
    files = [("landing/Stores/a.csv", ts(1)), ("landing/Stores/b.csv", ts(2)),
             ("landing/Stores/c.csv", ts(3)), ("landing/Stores/d.csv", ts(4)),
             ("landing/Other/e.csv", ts(5))]
    rows = {"Stores": [
        store(1, "landing/Stores/a.csv"), store(2, "landing/Stores/a.csv"),
        store(2, "landing/Stores/b.csv"), store(1, "landing/Stores/b.csv"),   # same bag, reordered
        store(1, "landing/Stores/c.csv"), store(1, "landing/Stores/c.csv"),
        store(2, "landing/Stores/c.csv"),                                      # 1 repeated: differs
        store(1, "landing/Stores/d.csv"), store(2, "landing/Stores/d.csv"),   # same as a again
        store(1, "landing/Other/e.csv"), store(2, "landing/Other/e.csv"),     # other folder
    ]}
    landing = landing_of(spark, files, **rows)
    got = sorted(tuple(r) for r in resent_files(landing).collect())
    assert got == [("landing/Stores/b.csv", "landing/Stores/a.csv"),
                   ("landing/Stores/d.csv", "landing/Stores/a.csv")]


def test_dropped_rows_name_their_fault(spark):
    from retail_star.operators.salvage import dropped_rows, judged_rows, sound_rows
    path = "landing/Customers/c1.csv"
    rows = [cust(1, "Ada", path), cust(1, "Ada", path), cust(1, "Ada", path),
            cust(2, "Ada", path), cust(2, "Bly", path),
            cust(3, "Ada", path), cust(3, None, path), cust(None, "Ada", path)]
    judged = judged_rows(spark.createDataFrame(rows, CUSTOMERS.schema()), CUSTOMERS)
    assert sorted(r["customerid"] for r in sound_rows(judged).collect()) == [1, 3]
    found = {(r["customerid"], r["city"], r["copies"], r["fault"]) for r in dropped_rows(judged).collect()}
    assert found == {(1, "Ada", 2, "repeated_row"), (2, "Ada", 1, "repeated_key"), (2, "Bly", 1, "repeated_key"),
                     (3, None, 1, "null_value"), (None, "Ada", 1, "null_value")}


def rows_by_task(rows):
    return [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]


def test_more_order_lines_are_checked_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    lines = landing_of(spark, [], OrderDetails=[line(o, 1, 1, "2.00", "d1.csv") for o in range(300)] * 2).feed("OrderDetails")
    found = rows_by_task(repeated_line_keys(lines))
    assert sum(found) == 300 and len(found) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_order_lines_are_loaded_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    path = "landing/OrderDetails/d1.csv"
    landing = landing_of(
        spark, [("landing/Customers/c1.csv", ts(1)), ("landing/Products/p1.csv", ts(1)), ("landing/Stores/s1.csv", ts(1)),
                ("landing/Orders/o1.csv", ts(2)), (path, ts(3))],
        Customers=[cust(1, "Ada", "landing/Customers/c1.csv")], Products=[prod(1, "2.00", "landing/Products/p1.csv")],
        Stores=[store(1, "landing/Stores/s1.csv")], OrderDetails=[line(o, 1, 1, "2.00", path) for o in range(300)] * 2,
        Orders=[order(o, 1, 1, 2, "2.00", "landing/Orders/o1.csv") for o in range(300)])
    cat = materialize(file_catalog(landing))
    found = rows_by_task(fact_as_loaded(cat, landing, _histories(landing, cat)))
    assert sum(found) == 300 and len(found) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_order_lines_are_joined_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    before = {name: spark.conf.get(name, None) for name in conf}
    c, p, s, o, d = (f"landing/{feed}/1.csv" for feed in ("Customers", "Products", "Stores", "Orders", "OrderDetails"))
    ids = range(1, 301)
    landing = landing_of(
        spark, [(c, ts(1)), (p, ts(1)), (s, ts(1)), (o, ts(2)), (d, ts(3))],
        Customers=[cust(i, "Ada", c) for i in ids], Products=[prod(i, "2.00", p) for i in ids], Stores=[store(i, s) for i in ids],
        Orders=[order(i, i, i, 2, "2.00", o) for i in ids], OrderDetails=[line(i, i, 1, "2.00", d) for i in ids])
    cat = materialize(file_catalog(landing))
    histories = _histories(landing, cat)
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        found = rows_by_task(fact_as_loaded(cat, landing, histories))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(found) == 300 and len(found) > int(spark.conf.get("spark.sql.shuffle.partitions"))
