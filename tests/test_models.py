"""Models recover known structure from made-up data and respect their definitions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tables import data_dir
from compare import assert_same_rows
from vitrine.operators import conform as C
from vitrine.operators import models as ML
from vitrine.plans import reference_sql
from vitrine.sources import tables as T


def test_elasticity_recovers_slope(spark):
    rng = random.Random(3)
    # Made-up sales with units = 20 * (paid / current) ** -1.5, plus a category with one price ratio.
    sales, products = [], [("a", "A", 10.0), ("b", "B", 10.0)]
    for i in range(400):
        ratio = rng.uniform(0.6, 1.4)
        q = max(1, round(20 * ratio ** -1.5))
        sales.append(("a", q, round(10.0 * ratio, 4)))
        sales.append(("b", rng.randint(1, 5), 10.0))
    s = spark.createDataFrame(sales, "id_produto string, qt_itens long, p double").selectExpr(
        "id_produto", "qt_itens", "CAST(p AS DECIMAL(18,4)) AS vl_preco_unitario"
    )
    p = spark.createDataFrame(products, "id_produto string, cd_categoria string, c double").selectExpr(
        "id_produto", "cd_categoria", "CAST(c AS DECIMAL(18,4)) AS vl_preco_atual"
    )
    got = {r.cd_categoria: r for r in ML.price_elasticity_by_category(s, p).collect()}
    assert abs(got["A"].vl_elasticidade + 1.5) < 0.1 and got["A"].qt_obs == 400
    assert got["B"].vl_elasticidade is None


def test_elasticity_matches_sql(spark):
    root = data_dir("odd")
    df = ML.price_elasticity_by_category(C.conform_sales(T.sales(spark, root)), C.conform_products(T.products(spark, root)))
    assert_same_rows(df, reference_sql.PRICE_ELASTICITY_BY_CATEGORY_SQL, root)


def test_segments_assign_each_customer_to_nearest_centre(spark):
    root = data_dir("sf0.01")
    s, c = C.conform_sales(T.sales(spark, root)), C.conform_customers(T.customers(spark, root))
    seg = ML.customer_segments_kmeans(s, c, k=4).cache()
    rfm = ML.customer_rfm(s, c)
    assert seg.count() == rfm.count()
    assert {r.nr_segmento for r in seg.select("nr_segmento").distinct().collect()} == {1, 2, 3, 4}
    rows = seg.collect()
    feats = np.array([[r.nr_recencia_dias, math.log1p(r.qt_compras), math.log1p(max(float(r.vl_gasto), 0.0))] for r in rows])
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    labels = np.array([r.nr_segmento for r in rows])
    centres = np.array([z[labels == k].mean(axis=0) for k in (1, 2, 3, 4)])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1) + 1
    assert (nearest == labels).mean() > 0.97
    spend = [np.mean([float(r.vl_gasto) for r in rows if r.nr_segmento == k]) for k in (1, 2, 3, 4)]
    assert spend[0] == max(spend)


def test_forecast_beats_mean_on_held_out_days(spark):
    rng = random.Random(11)
    start = dt.date(2025, 1, 1)
    # Made-up daily revenue: a trend, a weekly pattern and noise, for two channels.
    rows = []
    for ch, base in (("ecommerce", 1000.0), ("loja_fisica", 400.0)):
        for d in range(200):
            day = start + dt.timedelta(days=d)
            y = base + 3.0 * d + (250.0 if day.weekday() >= 5 else 0.0) + rng.gauss(0, 20)
            rows.append((ch, day, y))
    daily = spark.createDataFrame(rows, "cd_canal string, dt_venda date, vl_receita double")
    train, test = ML.backtest_split(daily, 14)
    fc = ML.daily_revenue_forecast(train, horizon=14)
    joined = fc.join(test, (fc.cd_canal == test.cd_canal) & (fc.dt_previsao == test.dt_venda)).collect()
    assert len(joined) == 28
    err = np.mean([abs(r.vl_receita_prevista - r.vl_receita) for r in joined])
    means = {r.cd_canal: r.m for r in train.groupBy("cd_canal").agg(F.avg("vl_receita").alias("m")).collect()}
    naive = np.mean([abs(means[r.cd_canal] - r.vl_receita) for r in joined])
    assert err < 0.2 * naive
    inside = np.mean([r.vl_limite_inferior <= r.vl_receita <= r.vl_limite_superior for r in joined])
    assert inside >= 0.8


def test_short_history_is_forecast_by_about_its_mean(spark):
    rows = [("novo", dt.date(2025, 1, 1) + dt.timedelta(days=d), 10.0 + d % 2) for d in range(6)]
    daily = spark.createDataFrame(rows, "cd_canal string, dt_venda date, vl_receita double")
    forecast = ML.daily_revenue_forecast(daily).collect()
    assert len(forecast) == 14
    assert all(9.5 < r.vl_receita_prevista < 11.5 for r in forecast)
