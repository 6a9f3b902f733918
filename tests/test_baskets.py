"""Recommendations: full lists for everybody, judged by purchases that came later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tables import data_dir
from vitrine.operators.baskets import ANONYMOUS, product_recommendations
from vitrine.plans import reports

SINCE = dt.datetime(2026, 3, 1)


def _found(past, later, customers, products):
    """Later purchases that the advice names, and those among the ten most popular products."""
    advice = product_recommendations(past, customers, products)
    nobody = customers.where(F.col("nm_cliente").isin(*ANONYMOUS)).select("id_cliente")
    bought = later.join(nobody, "id_cliente", "left_anti").select("id_cliente", "id_produto").distinct()
    top = past.groupBy("id_produto").count().orderBy(F.desc("count")).limit(10)
    return bought.join(advice, ["id_cliente", "id_produto"]).count(), bought.join(top, "id_produto").count()


def test_customers_without_tastes_are_advised_what_is_popular(spark):
    root = data_dir("sf0.01")
    sales = reports.silver_sales(spark, root)
    past, later = sales.where(F.col("dt_venda") < SINCE), sales.where(F.col("dt_venda") >= SINCE)
    found, popular = _found(past, later, reports.silver_customers(spark, root), reports.silver_products(spark, root))
    assert found > 0.95 * popular


def test_customers_with_tastes_are_advised_by_them(spark):
    # Made-up sales: each customer buys from one of ten categories with 20 products each.
    sales = spark.range(40_000).selectExpr(
        "CAST(id % 500 AS STRING) AS id_cliente",
        "concat(id % 10, '-', CAST(pow(pmod(xxhash64(id), 1000) / 1000, 2) * 20 AS INT)) AS id_produto",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(CAST(id / 100 AS INT)) AS dt_venda",
        "CAST(1 AS BIGINT) AS qt_itens",
    )
    products = sales.select("id_produto", F.substring("id_produto", 1, 1).alias("cd_categoria")).distinct()
    customers = sales.select("id_cliente", F.col("id_cliente").alias("nm_cliente")).distinct()
    split = F.lit(dt.datetime(2025, 12, 1))
    found, popular = _found(sales.where(F.col("dt_venda") < split), sales.where(F.col("dt_venda") >= split), customers, products)
    assert found > 4 * popular


def test_every_named_customer_gets_a_full_list(spark):
    times = "TIMESTAMP_NTZ '2026-01-01 10:00:00'"
    sales = spark.sql(
        f"""SELECT c AS id_cliente, p AS id_produto, {times} AS dt_venda, CAST(n AS BIGINT) AS qt_itens
        FROM VALUES ('ana', 'mug', 1), ('ana', 'cup', 1), ('ana', 'cup', 1), ('x', 'pan', 2), ('x', 'pan', 1),
                    ('unlisted', 'lamp', 1), ('ana', 'returned', -1) AS t(c, p, n)"""
    )
    customers = spark.createDataFrame(
        [("ana", "Ana"), ("ana", "Ana"), ("new", "Novo"), ("x", "CONSUMIDOR FINAL")], "id_cliente string, nm_cliente string"
    )
    products = spark.createDataFrame(
        [("mug", "Casa"), ("cup", "Casa"), ("pan", None), ("pan", "Cozinha")], "id_produto string, cd_categoria string"
    )
    rows = product_recommendations(sales, customers, products, k=3, habits=(0.3, 2.0)).orderBy("id_cliente", "nr_posicao").collect()
    lists = {}
    for r in rows:
        lists.setdefault(r.id_cliente, []).append(r.id_produto)
    assert set(lists) == {"ana", "new", "unlisted"} and all(len(set(v)) == 3 for v in lists.values())
    assert set(lists["ana"][:2]) == {"mug", "cup"} and lists["unlisted"][0] == "lamp"
    assert lists["new"][:2] == ["cup", "pan"]  # the most popular ones, anonymous sales included
    assert product_recommendations(sales.limit(0), customers, products).collect() == []
