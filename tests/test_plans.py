"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import datetime as dt
import tempfile

from tables import data_dir
from fixtures import write_tables
from vitrine.plans import reports as R
from vitrine.sources import lake as L


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_marts(spark):
    root = data_dir("sf0.001")
    for job in (R.channel_daily_revenue, R.product_revenue_ranking, R.category_revenue_share,
                R.market_position, R.customer_dimension, R.sales_fact_wide, R.check_suite):
        text = plan(job(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_only_needed_columns_are_read(spark):
    text = plan(R.channel_daily_revenue(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<data_venda:string,canal_venda:string,quantidade:bigint,preco_unitario:double>" in text


def test_global_rank_never_uses_a_single_partition_for_rows(spark):
    df = R.product_revenue_ranking(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    # Revenue is only ever ordered inside a value range, never across all rows.
    assert "windowspecdefinition(_vitrine_range#" in text
    assert "windowspecdefinition(vl_receita" not in text


def test_day_read_prunes_other_days(spark):
    lake = tempfile.mkdtemp(prefix="vitrine-lake-")
    for d in (1, 2, 3):
        L.write_day(spark.createDataFrame([(f"v{d}", 1)], "id_venda string, _id_remessa long"), lake, "vendas", dt.date(2025, 1, d))
    df = L.read_day(spark, lake, "vendas", dt.date(2025, 1, 2))
    assert [r.id_venda for r in df.collect()] == ["v2"]
    folders = {name.rsplit("/", 1)[0] for name in df.inputFiles()}
    assert [f.endswith("/vendas/ano=2025/mes=01/dia=02") for f in folders] == [True]


def test_results_do_not_depend_on_partitioning(spark):
    root = write_tables(spark, tempfile.mkdtemp(prefix="vitrine-tables-"))
    before = sorted(map(tuple, R.product_revenue_ranking(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, R.product_revenue_ranking(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_top_k_limits_each_task_before_the_shuffle(spark):
    df = R.top_products_per_category(spark, data_dir("sf0.001"))
    df.collect()
    text = plan(df)
    assert "WindowGroupLimit" in text and ", Partial" in text


def test_fixed_calendar_is_broadcast(spark):
    df = R.sales_fact_wide(spark, data_dir("sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in plan(df)
