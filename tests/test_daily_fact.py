"""The change log of the point-in-time fact against the whole fact of every single day."""

import datetime as dt
import os
from dataclasses import replace

import pytest

from oracle import duck, rows_of
from retail_star.plans.daily_fact import  remaining
from retail_star.plans.expected_sql import POINT_IN_TIME_FACT
from retail_star.specs import FACT_COLUMNS, FACT_SCHEMA, FEEDS
from test_plans import plan_text


def facts_by_day(folder):
    """Each arrival day with the fact that the files up to it define."""
    con = duck(folder)
    con.execute("CREATE TABLE every_file AS SELECT * FROM landing_files")
    for spec in FEEDS:
        con.execute(f"CREATE TABLE every_{spec.table} AS SELECT * FROM {spec.table}")
        con.execute(f"CREATE OR REPLACE VIEW {spec.table} AS SELECT * FROM every_{spec.table} "
                    "WHERE source_file IN (SELECT file_path FROM landing_files)")
    for day, in con.execute("SELECT DISTINCT arrived_at::date AS day FROM every_file ORDER BY day").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW landing_files AS SELECT * FROM every_file WHERE arrived_at::date <= '{day}'")
        yield day, set(con.execute(f"SELECT {', '.join(FACT_COLUMNS)} FROM ({POINT_IN_TIME_FACT})").fetchall())


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def expected(folder):
    changes, before = [], set()
    for day, fact in facts_by_day(folder):
        changes += [(day, "insert", *row) for row in fact - before] + [(day, "delete", *row) for row in before - fact]
        before = fact
    return rows_of(changes), rows_of(before)


def test_remaining_rows_are_shuffled_once(spark):
    row = dict.fromkeys(FACT_COLUMNS) | {"orderid": 1, "date_key": "20240105"}
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA if f.name in row)
    names = [f.name for f in FACT_SCHEMA if f.name in row]
    steps = [(1, 1), (2, 1), (2, -1), (3, -1), (3, 1), (3, 1)]
    rows = spark.createDataFrame([(*[{**row, "orderid": i}[n] for n in names], step) for i, step in steps], f"{fields}, step int")
    found = remaining(rows)
    assert sorted((r.orderid, r.order_month) for r in found.collect()) == [(1, "202401"), (3, "202401")]
    assert plan_text(found).split("===")[0].count(") Exchange") == 2  # named in the tree and in the details
