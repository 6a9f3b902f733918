"""Invariants that hold on any tables, checked on the generated ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import data_dir
from vitrine.plans import reports as R


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_revenue_reconciles(spark, tables):
    root = data_dir(tables)
    rec = {r.nm_fonte: r for r in R.revenue_reconciliation(spark, root).collect()}
    assert rec["channel_daily_revenue"].vl_diferenca == 0
    assert rec["channel_daily_revenue"].qt_vendas == rec["vendas"].qt_vendas
    assert rec["product_revenue_ranking"].vl_receita == rec["category_revenue_share"].vl_receita
    orphans = {r.tp_orfao: r for r in R.orphan_sales_impact(spark, root).collect()}
    assert orphans["produto"].qt_vendas > 0 and orphans["cliente"].qt_vendas > 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_shares_sum_to_one_hundred(spark, tables):
    total = R.category_revenue_share(spark, data_dir(tables)).agg(F.sum("vl_pct_participacao")).first()[0]
    assert total == pytest.approx(100.0, rel=1e-9)


def test_rank_is_one_plus_products_with_more_revenue(spark):
    rk = R.product_revenue_ranking(spark, data_dir("sf0.01")).collect()
    by_rank = sorted(rk, key=lambda r: r.nr_rank_receita)
    assert by_rank[0].nr_rank_receita == 1
    for r in rk:
        assert r.nr_rank_receita == 1 + sum(1 for o in rk if o.vl_receita > r.vl_receita)


def test_every_sale_appears_in_the_wide_fact(spark):
    root = data_dir("odd")
    wide = R.sales_fact_wide(spark, root)
    sales = R.silver_sales(spark, root)
    assert wide.select("id_venda").distinct().count() == sales.select("id_venda").distinct().count()
    assert wide.count() >= sales.count()


def test_calendar_covers_every_sale_date(spark):
    root = data_dir("sf0.01")
    cal = R.calendar_dimension(spark, root)
    days = R.silver_sales(spark, root).select(F.to_date("dt_venda").alias("dt_data")).distinct()
    assert days.join(cal, "dt_data", "left_anti").count() == 0
    n, lo, hi = cal.agg(F.count("*"), F.min("dt_data"), F.max("dt_data")).first()
    assert n == (hi - lo).days + 1
