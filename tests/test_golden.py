"""Marts on the hand-made tables match values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from fixtures import frames
from vitrine.operators import conform as C
from vitrine.operators import marts as M


@pytest.fixture(scope="module")
def silver(spark):
    f = frames(spark)
    return {
        "c": C.conform_customers(f["clientes"]),
        "p": C.conform_products(f["produtos"]),
        "s": C.conform_sales(f["vendas"]),
        "q": C.conform_quotes(f["preco_competidores"]),
    }


def test_channel_revenue(silver):
    rows = {(r.cd_canal, r.dt_venda): r for r in M.channel_daily_revenue(silver["s"]).collect()}
    assert set(rows) == {
        ("ecommerce", dt.date(2025, 1, 1)),
        ("loja_fisica", dt.date(2025, 1, 1)),
        ("loja_fisica", dt.date(2025, 1, 3)),
    }
    e = rows[("ecommerce", dt.date(2025, 1, 1))]
    assert (e.qt_vendas, e.qt_itens, e.vl_receita, e.vl_ticket_medio) == (2, 17, D("500.0000"), 250.0)


def test_product_ranking_ties_share_a_rank(silver):
    rows = {r.id_produto: r for r in M.product_revenue_ranking(silver["s"], silver["p"]).collect()}
    assert set(rows) == {"p1", "p2", "p3"}
    assert [rows[p].nr_rank_receita for p in ("p1", "p2", "p3")] == [1, 1, 3]
    assert rows["p1"].vl_ticket_medio == 87.5 and rows["p1"].qt_itens == 5
    assert rows["p3"].nm_marca is None


def test_category_share(silver):
    rows = M.category_revenue_share(silver["s"], silver["p"]).collect()
    assert [r.cd_categoria for r in rows] == ["Áudio", "Cozinha"]
    assert rows[0].vl_receita == D("600.0000") and rows[0].vl_pct_participacao == pytest.approx(60.0)
    assert rows[1].vl_ticket_medio == pytest.approx(200.0)


def test_price_comparison_rounds_half_away_exactly(silver):
    rows = sorted(M.price_comparison(silver["q"], silver["p"]).collect(), key=lambda r: (r.id_produto, r.vl_preco_concorrente))
    got = [(r.id_produto, r.vl_diferenca, r.vl_pct_diferenca, r.flg_mais_caro, r.st_competitividade) for r in rows]
    assert got == [
        ("p1", D("20.0000"), D("25.00"), True, "acima_mercado"),
        ("p1", D("0.0000"), D("0.00"), False, "par_mercado"),
        ("p2", D("-9.9900"), D("-24.98"), False, "abaixo_mercado"),
        ("p3", D("5.0000"), D("5.00"), True, "acima_mercado"),
    ]


def test_market_position_boundary_is_competitive(silver):
    pos = M.market_position(M.price_comparison(silver["q"], silver["p"]))
    rows = {r.id_produto: r for r in pos.collect()}
    assert rows["p1"].st_posicao_mercado == "caro" and rows["p1"].vl_pct_diferenca_media == D("12.50")
    assert rows["p1"].vl_preco_medio_mercado == D("90.00") and rows["p1"].qt_concorrentes_mais_baratos == 1
    assert rows["p2"].st_posicao_mercado == "barato"
    assert rows["p3"].st_posicao_mercado == "competitivo"


def test_product_dimension_keeps_unquoted_products(silver):
    pos = M.market_position(M.price_comparison(silver["q"], silver["p"]))
    rows = {r.id_produto: r for r in M.product_dimension(silver["p"], pos).collect()}
    assert len(rows) == 4
    p4 = rows["p4"]
    assert all(getattr(p4, c) is None for c in M.MARKET_MEASURES)


def test_customer_dimension(silver):
    rows = {r.id_cliente: r for r in M.customer_dimension(silver["c"], silver["s"]).collect()}
    assert rows["c1"].qt_pedidos == 2 and rows["c1"].vl_receita_total == D("400.0000")
    assert rows["c1"].nr_dias_relacionamento == dt.timedelta(seconds=93600)
    assert rows["c2"].nr_dias_relacionamento == dt.timedelta(seconds=43200)
    c3 = rows["c3"]
    assert c3.qt_pedidos == 0 and c3.vl_receita_total is None and c3.dt_primeira_compra is None


def test_calendar_spot_checks(silver):
    cal = M.calendar_dimension(silver["s"])
    assert cal.count() == 1094
    rows = {r.dt_data: r for r in cal.where("dt_data in ('2025-01-05','2025-12-29','2027-01-01','2027-12-30')").collect()}
    r = rows[dt.date(2025, 1, 5)]
    assert (r.nm_mes, r.nr_semana, r.nr_dia_semana, r.nm_dia_semana, r.flg_fim_de_semana) == (
        "January  ", 1, 0, "Sunday   ", True)
    assert (r.nm_trimestre, r.nm_mes_ano) == ("T1/2025", "01/2025")
    assert rows[dt.date(2025, 12, 29)].nr_semana == 1
    assert rows[dt.date(2027, 1, 1)].nr_semana == 53 and rows[dt.date(2027, 1, 1)].nr_ano == 2027
    assert rows[dt.date(2027, 12, 30)].nm_dia_semana == "Thursday "


def test_calendar_widens_to_cover_sales(spark):
    sales = spark.createDataFrame([("2024-11-20 10:00:00",), ("2028-01-02 00:00:00",)], "data_venda string")
    cal = M.calendar_dimension(sales.selectExpr("CAST(data_venda AS TIMESTAMP_NTZ) AS dt_venda"))
    b = cal.agg({"dt_data": "min"}).first()[0], cal.agg({"dt_data": "max"}).first()[0]
    assert b == (dt.date(2024, 11, 20), dt.date(2028, 1, 2))


def test_bad_timestamp_fails_the_job(spark):
    f = frames(spark, {"vendas": [("v9", "yesterday-ish", "c1", "p1", "ecommerce", 1, 1.0)]})
    with pytest.raises(Exception):
        C.conform_sales(f["vendas"]).collect()


def test_zero_competitor_price_fails(spark):
    f = frames(spark, {"preco_competidores": [("p1", "Amazon", 0.0, "2025-01-01 06:00:00")]})
    with pytest.raises(Exception):
        M.price_comparison(C.conform_quotes(f["preco_competidores"]), C.conform_products(f["produtos"])).collect()


def test_repeated_product_row_doubles_its_revenue(spark):
    from fixtures import PRODUTOS

    f = frames(spark, {"produtos": PRODUTOS + [PRODUTOS[0]]})
    s, p = C.conform_sales(f["vendas"]), C.conform_products(f["produtos"])
    rows = {r.id_produto: r for r in M.product_revenue_ranking(s, p).collect()}
    assert rows["p1"].vl_receita == D("800.0000") and rows["p1"].qt_vendas == 4


def test_check_suite_counts_seeded_faults(spark):
    from fixtures import CLIENTES, PRODUTOS, VENDAS
    from vitrine.operators import quality as Q
    from vitrine.plans import reports as R
    import tempfile
    from fixtures import write_tables

    # Made-up faults: a repeated product, a variant category, an empty channel,
    # a sale of an unknown product and a repeated sale id.
    rows = {
        "produtos": PRODUTOS + [PRODUTOS[0], ("p5", "Vaso", "Audio", None, 10.0, "2024-01-01 00:00:00")],
        "vendas": VENDAS + [("v5", "2025-01-02 10:00:00", "c1", "p9", None, 1, 5.0), VENDAS[0]],
        "clientes": CLIENTES,
    }
    root = write_tables(spark, tempfile.mkdtemp(prefix="vitrine-tables-"), rows)
    report = {(r.nm_tabela, r.nm_coluna, r.nm_teste): (r.qt_falhas, r.st_resultado)
              for r in R.check_suite(spark, root).collect()}
    assert len(report) == 62
    assert report[("silver_produtos", "id_produto", "unique")] == (1, "fail")
    assert report[("silver_vendas", "id_venda", "unique")] == (1, "fail")
    assert report[("silver_produtos", "cd_categoria", "accepted_values")] == (1, "fail")
    assert report[("silver_vendas", "cd_canal", "not_null")] == (1, "fail")
    assert report[("silver_vendas", "cd_canal", "accepted_values")] == (0, "pass")
    assert report[("silver_vendas", "id_produto", "relationships")] == (1, "fail")
    assert report[("silver_vendas", "id_cliente", "relationships")] == (0, "pass")
    assert report[("silver_produtos", "nm_produto", "not_null")] == (0, "pass")
    assert report[("gold_ranking_produtos", "nr_rank_receita", "unique")][1] in ("pass", "warn")
    assert Q.declared_suite().checks[0].test == "not_null"
