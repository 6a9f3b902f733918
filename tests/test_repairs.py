"""Cases that once lost data or failed: odd paths, changed headers, large prices, short histories."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitrine.functions.money import percent_diff
from vitrine.operators.models import daily_revenue_forecast
from vitrine.plans.ingest import VIOLATIONS, Deliveries, IngestStopped, daily_ingest
from vitrine.plans.trusted import mend_channels
from vitrine.sources.deliveries import split_fields


def _deliver(root, day, number, name, text):
    folder = f"{root}/dt_carga={day}/id_remessa={number}"
    os.makedirs(folder)
    with open(f"{folder}/{name}", "w") as out:
        out.write(text)


def test_space_in_path_and_changed_header_keep_all_rows_and_columns(spark, scratch):
    root = f"{scratch}/landing zone"
    _deliver(root, "2025-01-01", 1, "devolucoes.csv", "a,b\n1,2\n")
    _deliver(root, "2025-01-02", 2, "devolucoes.csv", "a,c\n3,4\n5,6\n")
    spark.sql("DROP TABLE IF EXISTS bronze.bronze_devolucoes")
    daily_ingest(spark, root, f"{scratch}/lake", load_ts=dt.datetime(2025, 1, 3)).collect()
    rows = spark.table("bronze.bronze_devolucoes").select("a", "c").collect()
    assert sorted(map(tuple, rows)) == [("3", "4"), ("5", "6")]


def test_percentages_of_large_prices(spark):
    prices = spark.createDataFrame([("150000001.0000", "150000000.0000"), ("-0.1250", "100.0000")], "d string, b string")
    money = [F.col(c).cast("decimal(18,4)") for c in ("d", "b")]
    assert [str(r[0]) for r in prices.select(percent_diff(*money)).collect()] == ["100.00", "-0.13"]


def test_short_histories_are_forecast_by_their_mean(spark):
    daily = spark.createDataFrame([("x", dt.date(2025, 1, d), 10.0 * d) for d in (1, 2, 3)], "cd_canal string, dt_venda date, vl_receita double")
    rows = daily_revenue_forecast(daily, horizon=2).collect()
    assert all(abs(r.vl_receita_prevista - 20) < 1 for r in rows)


def test_fields_with_many_quotes(spark):
    line = '1,"' + '""' * 20_000 + ',",3'
    (row,) = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).collect()
    assert len(row[0]) == 3 and row[0][2] == "3"


def test_folders_without_files_are_an_empty_manifest(spark, scratch):
    os.makedirs(f"{scratch}/landing/dt_carga=2025-01-01/id_remessa=1")
    assert Deliveries(spark, f"{scratch}/landing").manifest().collect() == []
    assert daily_ingest(spark, f"{scratch}/landing", f"{scratch}/lake").collect() == []


def test_names_that_no_table_can_have_are_loaded(spark, scratch):
    _deliver(f"{scratch}/landing", "2025-01-01", 1, "notas-2025.csv", "a\n1\n")
    daily_ingest(spark, f"{scratch}/landing", f"{scratch}/lake").collect()
    tables = [t.name for t in spark.catalog.listTables("bronze") if t.name.startswith("bronze_notas_2025_")]
    assert [r.a for t in tables for r in spark.table(f"bronze.{t}").collect()] == ["1"]


def test_violations_are_reported_once_after_a_stop(spark, scratch):
    _deliver(f"{scratch}/landing", "2025-01-01", 1, "clientes.csv", "id_cliente\nc1\n")
    _deliver(f"{scratch}/landing", "2025-01-02", 2, "devolucoes.csv", "a\n1\n")
    with pytest.raises(IngestStopped):
        daily_ingest(spark, f"{scratch}/landing", f"{scratch}/lake", stop_after_writes=1)
    daily_ingest(spark, f"{scratch}/landing", f"{scratch}/lake").collect()
    reported = spark.read.parquet(f"{scratch}/lake/{VIOLATIONS}").drop("inserted_at")
    assert reported.count() == reported.distinct().count() > 0


def test_overwrite_off_refuses_two_deliveries_of_a_day(spark, scratch):
    _deliver(f"{scratch}/landing", "2025-01-01", 1, "devolucoes.csv", "a\n1\n")
    _deliver(f"{scratch}/landing", "2025-01-01", 2, "devolucoes.csv", "a\n2\n")
    with pytest.raises(FileExistsError):
        daily_ingest(spark, f"{scratch}/landing", f"{scratch}/lake", overwrite=False)


def test_sales_are_not_dealt_by_channel_to_mend_it(spark):
    rows = [("v1", "ecommerce"), ("v2", " Ecommerce"), ("v3", None), ("v4", "???")]
    sales, limit = spark.createDataFrame(rows, "id_venda string, cd_canal string"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for misspellings of unknown number
    try:
        mended = mend_channels(sales, ["ecommerce", "loja_fisica"])
        assert "SortMergeJoin" not in mended._jdf.queryExecution().executedPlan().toString()
        assert dict(map(tuple, mended.collect())) == {**dict(rows), "v2": "ecommerce"}
    finally:
        spark.conf.set(limit, before)
