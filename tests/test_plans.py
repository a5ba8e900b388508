"""Physical plans stay on the JVM and never pair rows without a join key."""

import contextlib
import io
import os

import pytest

from retail_star import jobs

NAMES = ["feed_file_apply", "fact_load_point_in_time", "top_products", "monthly_revenue",
         "customer_state_revenue", "store_month_over_month", "dq_foreign_keys",
         "header_line_mismatch", "lines_before_order", "resent_files", "customer_history",
         "customer_history_changed_only", "late_revenue_share", "customer_cohorts"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_cross_product_or_python(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan contains {word}"


def test_report_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.monthly_revenue(spark, os.path.join(data_root, "sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for line in schemas:
        assert "lastmodified" not in line and "description" not in line
