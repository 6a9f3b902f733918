"""Replacing tables while others read or write them."""

from __future__ import annotations

import datetime as dt

import pytest

from tables import data_dir
from vitrine.operators import contracts as K
from vitrine.plans import refresh as R
from vitrine.sources import bronze as B
from vitrine.sources import tables as T

WHEN = dt.datetime(2026, 1, 1)


def test_replacing_a_table_keeps_its_readers(spark):
    B.save_table(spark.range(5), "versions", "numbers")
    reader = spark.read.parquet(*spark.table("versions.numbers").inputFiles())
    B.save_table(spark.table("versions.numbers").filter("id < 3"), "versions", "numbers")
    assert spark.table("versions.numbers").count() == 3
    assert reader.count() == 5
    B.save_table(spark.range(2), "versions", "numbers", "append")
    assert sorted(r.id for r in spark.table("versions.numbers").collect()) == [0, 0, 1, 1, 2]
    B.save_table(spark.range(2).selectExpr("CAST(id AS STRING) AS name"), "versions", "numbers")
    assert spark.table("versions.numbers").columns == ["name"]
    with pytest.raises(FileExistsError):
        B.save_table(spark.range(1), "versions", "numbers", "fail")
    with pytest.raises(ValueError):
        B.save_table(spark.range(1), "versions", "numbers", "upsert")


def test_another_session_shares_the_warehouse(spark):
    """A catalog that knows nothing of the first one writes the same tables; neither loses files."""
    B.save_table(spark.range(5), "shared", "numbers")
    mine = spark.table("shared.numbers")
    spark.sql("DROP TABLE shared.numbers")  # what a new catalog sees: files, but no table
    B.save_table(spark.range(9), "shared", "numbers")
    assert spark.table("shared.numbers").count() == 9
    assert mine.count() == 5


def test_refresh_publishes_twelve_objects(spark):
    root = data_dir("sf0.001")
    layers = {k: f"twelve_{v}" for k, v in R.LAYERS.items()}
    for dataset in K.CONTRACTS:
        B.load_table(T.read_table(spark, root, dataset), f"bronze_{dataset}", layers["bronze"], "replace", WHEN)
    counts = {r.nm_objeto: r.qt_linhas for r in R.mart_refresh(spark, layers).collect()}
    assert len(counts) == 12
    for view, dataset in zip(["silver_clientes", "silver_produtos", "silver_vendas", "silver_competidores"], K.CONTRACTS):
        assert counts[view] == T.read_table(spark, root, dataset).count()
    sales = T.sales(spark, root)
    per_day = sales.selectExpr("canal_venda", "substring(data_venda, 1, 10)").distinct().count()
    assert counts["gold_preco_por_canal"] == per_day
    known = sales.join(T.products(spark, root), "id_produto")
    assert counts["gold_receita_por_categoria"] == known.select("categoria").distinct().count()
    assert counts["gold_bi_produtos"] == counts["silver_produtos"]
    assert counts["gold_bi_calendario"] >= 1094
    assert R.check_report(spark, layers).count() == 62
    again = {r.nm_objeto: r.qt_linhas for r in R.mart_refresh(spark, layers).collect()}
    assert again == counts
