"""Physical plan properties: joins, pushdown and pruning of the main jobs."""

from __future__ import annotations

from lexicart.plans import mention_jobs as M
from lexicart.plans import sales_jobs as S


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mention_join_is_a_broadcast_equi_join_without_python(spark, sf001):
    plan = plan_of(M.journal_diversity(spark, sf001))
    assert "BroadcastHashJoin" in plan
    for bad in ("NestedLoop", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_mention_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(M.journal_diversity(spark, sf001))
    assert "ReadSchema: struct<title:string,journal:string>" in plan
    assert "IsNotNull(journal)" in plan


def test_year_reports_push_the_date_suffix_into_the_scan(spark, sf001):
    plan = plan_of(S.daily_sales(spark, sf001))
    assert "StringEndsWith(date,/19)" in plan
    assert "ReadSchema: struct<date:string,prod_price:decimal(18,2),prod_qty:int>" in plan


def test_product_dimension_is_broadcast(spark, sf001):
    plan = plan_of(S.client_category_sales(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_limits_groups_before_the_shuffle(spark, sf001):
    plan = plan_of(S.top_clients_by_revenue(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
