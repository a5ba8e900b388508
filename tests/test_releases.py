"""Quarterly releases against the fact that the files known at each quarter's end define."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from retail_star.plans import expected_sql as sql
from retail_star.plans.releases import  fact_spans, release_tables
from retail_star.plans.warehouse import Warehouse
from retail_star.sources.landing import read_landing
from test_plans import plan_text

MIDDLE = dt.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_releases_take_their_rows_without_a_shuffle(spark, folder):
    warehouse = Warehouse(read_landing(spark, folder))
    tables = release_tables(warehouse.histories(), fact_spans(warehouse), dt.date(2022, 12, 31))
    assert len(tables) == 4 and all(rows.count() for rows in tables.values())
    assert not [table for table, rows in tables.items() if "Exchange" in plan_text(rows)]
