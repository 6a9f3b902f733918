"""Estimates stay within their stated bounds, checked against exact answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tables import data_dir
from vitrine.operators import approx as X
from vitrine.operators import conform as C
from vitrine.operators import marts as M
from vitrine.sources import tables as T


def test_distinct_customers_within_five_percent(spark):
    # Made-up sales: groups from 1 to 20,000 distinct customers.
    rows = []
    for g, n in [("a", 1), ("b", 57), ("c", 99), ("d", 2500), ("e", 20000)]:
        rows += [(g, f"cus_{g}{i}", "2025-01-05 10:00:00") for i in range(n)]
        rows += [(g, f"cus_{g}0", "2025-01-06 10:00:00")] * 3
    sales = spark.createDataFrame(rows, "cd_canal string, id_cliente string, d string").selectExpr(
        "cd_canal", "id_cliente", "CAST(d AS TIMESTAMP_NTZ) AS dt_venda"
    )
    got = {r.cd_canal: r.qt_clientes_aprox for r in X.approx_distinct_customers_by_channel_month(sales).collect()}
    exact = {"a": 1, "b": 57, "c": 99, "d": 2500, "e": 20000}
    for g, n in exact.items():
        if n < 100:
            assert got[g] == n
        else:
            assert abs(got[g] - n) <= 0.05 * n


def test_distinct_customers_on_real_tables(spark):
    sales = C.conform_sales(T.sales(spark, data_dir("sf0.01")))
    approx = X.approx_distinct_customers_by_channel_month(sales)
    exact = sales.groupBy("cd_canal", F.trunc(F.to_date("dt_venda"), "month").alias("dt_mes")).agg(
        F.countDistinct("id_cliente").alias("n")
    )
    exact = exact.withColumnRenamed("cd_canal", "c").withColumnRenamed("dt_mes", "m")
    cond = approx["cd_canal"].eqNullSafe(exact["c"]) & (approx["dt_mes"] == exact["m"])
    for r in approx.join(exact, cond, "full").collect():
        assert r.n is not None and r.qt_clientes_aprox is not None
        if r.n < 100:
            assert r.qt_clientes_aprox == r.n
        else:
            assert abs(r.qt_clientes_aprox - r.n) <= 0.05 * r.n


def test_median_rank_condition(spark):
    quotes = C.conform_quotes(T.quotes(spark, data_dir("odd")))
    got = {r.id_produto: (r.qt_cotacoes, r.vl_mediana_aprox) for r in X.approx_quote_price_median(quotes).collect()}
    prices = {}
    for r in quotes.select("id_produto", F.col("vl_preco_concorrente").cast("double").alias("p")).collect():
        prices.setdefault(r.id_produto, []).append(r.p)
    for pid, ps in prices.items():
        ps.sort()
        n, m = got[pid]
        assert n == len(ps)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, p in enumerate(ps) if p == m]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark):
    rng = random.Random(7)
    # Made-up sales: three hot products, a long tail, returns and zero quantities.
    rows = []
    for i in range(30000):
        r = rng.random()
        pid = "hot1" if r < 0.2 else "hot2" if r < 0.3 else "hot3" if r < 0.33 else f"p{rng.randint(0, 3000)}"
        rows.append((pid, rng.choice([1, 1, 2, 3, 5, 0, -1])))
    df = spark.createDataFrame(rows, "id_produto string, qt_itens long").repartition(7)
    got = {r.id_produto: r.qt_itens_aprox for r in X.approx_top_products_by_units(df).collect()}
    exact = {}
    for pid, q in rows:
        if q > 0:
            exact[pid] = exact.get(pid, 0) + q
    units = sum(exact.values())
    for pid, n in exact.items():
        if n >= 0.01 * units:
            assert pid in got
        if n < 0.009 * units:
            assert pid not in got
    for pid, est in got.items():
        assert exact[pid] - 0.001 * units <= est <= exact[pid]


def test_full_sample_equals_exact(spark):
    root = data_dir("sf0.001")
    s, p = C.conform_sales(T.sales(spark, root)), C.conform_products(T.products(spark, root))
    est = {r.cd_categoria: r for r in X.sampled_category_revenue(s, p, fraction=1.0).collect()}
    for r in M.category_totals(s, p).collect():
        assert math.isclose(est[r.cd_categoria].vl_receita_estimada, float(r.vl_receita), rel_tol=1e-9)
        assert est[r.cd_categoria].vl_erro_padrao == 0.0


def test_sample_interval_covers_truth_mostly(spark):
    root = data_dir("sf0.01")
    s, p = C.conform_sales(T.sales(spark, root)), C.conform_products(T.products(spark, root))
    truth = {r.cd_categoria: float(r.vl_receita) for r in M.category_totals(s, p).collect()}
    covered = total = 0
    for seed in (1, 2, 3):
        for r in X.sampled_category_revenue(s, p, fraction=0.3, seed=seed).collect():
            total += 1
            covered += r.vl_ic95_inferior <= truth[r.cd_categoria] <= r.vl_ic95_superior
    assert covered / total >= 0.8
