"""Streaming jobs: restarts lose and repeat nothing, results equal the batch reports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tables import data_dir
from vitrine.operators import conform as C
from vitrine.operators import marts as M
from vitrine.plans import ingest as I
from vitrine.sources import tables as T
from vitrine.streaming import jobs as S


def land_in_stages(spark, table, stages=3):
    """Yield after each stage of files lands in a fresh source folder."""
    source = tempfile.mkdtemp(prefix="vitrine-src-")
    ordered = table.withColumn("_o", F.monotonically_increasing_id())
    n = table.count()
    chunk = F.floor(F.percent_rank().over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("_o")) * stages)
    parts = ordered.withColumn("_c", F.least(chunk, F.lit(stages - 1)).cast("int")).drop("_o").cache()
    assert parts.count() == n
    for k in range(stages):
        parts.where(F.col("_c") == k).drop("_c").coalesce(2).write.mode("append").parquet(source)
        yield source


@pytest.fixture(scope="module")
def sales(spark):
    return T.sales(spark, data_dir("odd")).cache()


def dirs():
    return tempfile.mkdtemp(prefix="vitrine-out-") + "/o", tempfile.mkdtemp(prefix="vitrine-ck-")


def test_bronze_append_is_exactly_once(spark, sales):
    out, ck = dirs()
    for source in land_in_stages(spark, sales):
        S.sales_to_bronze(spark, source, out, ck)
        S.sales_to_bronze(spark, source, out, ck)
    got = spark.read.parquet(out)
    assert got.drop("sistem_source", "inserted_at").exceptAll(sales).count() == 0
    assert sales.exceptAll(got.drop("sistem_source", "inserted_at")).count() == 0


def test_channel_daily_revenue_equals_batch(spark, sales):
    out, ck = dirs()
    for source in land_in_stages(spark, sales):
        S.channel_daily_revenue(spark, source, out, ck)
    got = S.read_channel_daily_revenue(spark, out)
    expected = M.channel_daily_revenue(C.conform_sales(sales))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_dedup_keeps_one_row_per_id(spark, sales):
    out, ck = dirs()
    for source in land_in_stages(spark, sales):
        S.sales_dedup(spark, source, out, ck)
    got = spark.read.parquet(out)
    assert got.count() == sales.select("id_venda").distinct().count()
    assert got.select("id_venda").distinct().count() == got.count()


def test_customer_totals_equal_batch(spark, sales):
    out, ck = dirs()
    for source in land_in_stages(spark, sales):
        S.customer_totals(spark, source, out, ck)
    got = S.read_customer_totals(spark, out)
    s = C.conform_sales(sales)
    expected = s.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("qt_vendas"), F.sum("vl_receita").cast("decimal(38,4)").alias("vl_receita"),
        F.min("dt_venda").alias("dt_primeira_compra"), F.max("dt_venda").alias("dt_ultima_compra"),
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_latest_quote_never_goes_back_in_time(spark):
    quotes = T.quotes(spark, data_dir("odd"))
    out, ck = dirs()
    for source in land_in_stages(spark, quotes.orderBy(F.col("data_coleta").desc())):
        S.latest_quote(spark, source, out, ck)
    got = {(r.id_produto, r.nm_concorrente): r for r in S.read_latest_quote(spark, out).collect()}
    q = C.conform_quotes(quotes).collect()
    best = {}
    for r in q:
        key = (r.id_produto, r.nm_concorrente)
        cur = best.get(key)
        cand = (r.dt_coleta, -r.vl_preco_concorrente)
        best[key] = (max(cur[0], cand), cur[1] + 1) if cur else (cand, 1)
    assert set(got) == set(best)
    for key, ((t, neg_p), n) in best.items():
        g = got[key]
        assert (g.dt_coleta, g.vl_preco_concorrente, g.qt_cotacoes) == (t, -neg_p, n)


def test_hourly_revenue_drops_only_late_rows(spark):
    # Made-up sales: hour 10 and 11 on time, then one sale three days late.
    rows = [
        ("v1", "2025-01-05 10:10:00", "c", "p", "ecommerce", 1, 10.0),
        ("v2", "2025-01-05 11:20:00", "c", "p", "ecommerce", 2, 10.0),
        ("v3", "2025-01-09 12:00:00", "c", "p", "ecommerce", 1, 5.0),
        ("v4", "2025-01-05 10:30:00", "c", "p", "ecommerce", 1, 99.0),
    ]
    schema = "id_venda string, data_venda string, id_cliente string, id_produto string, canal_venda string, quantidade long, preco_unitario double"
    source = tempfile.mkdtemp(prefix="vitrine-src-")
    out, ck = dirs()
    for batch in (rows[:2], rows[2:3], rows[3:]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        S.hourly_revenue(spark, source, out, ck, lateness="1 day")
    got = {str(r.dt_hora): (r.qt_vendas, float(r.vl_receita)) for r in S.read_hourly_revenue(spark, out).collect()}
    assert got == {"2025-01-05 10:00:00": (1, 10.0), "2025-01-05 11:00:00": (1, 20.0), "2025-01-09 12:00:00": (1, 5.0)}


def test_many_new_files_are_listed_by_few_tasks(spark, monkeypatch):
    landing, seen, cores = tempfile.mkdtemp(prefix="vitrine-src-"), [], spark.sparkContext.defaultParallelism
    for number in range(40 + cores):
        folder = f"{landing}/dt_carga=2025-01-02/id_remessa={number}"
        os.makedirs(folder)
        with open(f"{folder}/vendas.csv", "w") as file:
            file.write("a\n")
    monkeypatch.setattr(I, "daily_ingest", lambda *args, only: seen.extend(only))
    query = S.delivery_ingest(spark, landing, *dirs())
    assert seen == list(range(40 + cores))
    status = spark.sparkContext.statusTracker()
    stages = [i for job in status.getJobIdsForGroup(str(query.runId)) for i in status.getJobInfo(job).stageIds]
    listed = [found.numTasks for found in map(status.getStageInfo, stages) if found and found.name.startswith("start")]
    assert listed and max(listed) <= cores
