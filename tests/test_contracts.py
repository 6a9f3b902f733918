"""Contracts supplied as data, plain folders, and ingests that resume by delivery."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from vitrine.operators import contracts as K
from vitrine.plans import ingest as I
from vitrine.sources import lake as L

DAY = dt.date(2025, 3, 1)

# All files below are made up for the tests.
VISITS = {
    "visitas": {
        "id": {"required": True},
        "quando": {"type": "timestamp", "required": True},
        "paga": {"type": "boolean"},
        "nota": {"type": "bigint"},
    }
}


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as out:
        out.write(text)


def test_contracts_are_read_from_files(spark, scratch):
    _write(scratch, "visitas.json", json.dumps(VISITS["visitas"]))
    found = K.read_contracts(spark, scratch)
    assert found == K.parse_contracts(VISITS)
    assert K.contract_schema("visitas", found).simpleString() == (
        "struct<id:string,quando:timestamp_ntz,paga:boolean,nota:bigint>"
    )
    with pytest.raises(ValueError, match="unknown type 'money'"):
        K.parse_contracts({"x": {"y": {"type": "money"}}})


def test_strict_times_and_booleans(spark):
    values = ["2025-01-31 10:00:00", " 2025-01-31T10:00:00 ", "2025-02-30 10:00:00", "2025-01-31", "2025-01-31 24:00:00",
              "True", " FALSE", "tRUE", "1", "yes"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    found = rows.select(K.conforms(F.col("v"), "timestamp").alias("t"), K.conforms(F.col("v"), "boolean").alias("b")).collect()
    assert [r.t for r in found] == [True, True] + [False] * 8
    assert [r.b for r in found] == [False] * 5 + [True, True] + [False] * 3


def test_plain_folder_with_own_contract_and_lake_name(spark, scratch):
    contracts, lake = K.parse_contracts(VISITS), f"{scratch}/lake"
    load = lambda folder, day: {
        r.nm_arquivo: (r.st_carga, r.flg_contrato, r.qt_linhas, r.nm_dataset_lago)
        for r in I.ingest_folder(spark, f"{scratch}/{folder}", day, lake, contracts, {"visitas": "idas"}).collect()
    }
    _write(f"{scratch}/a", "visitas.csv", "nota,id,paga,quando\n3,v1,True,2025-01-31T10:00:00\n,v2,,2025-01-31 11:00:00\n")
    _write(f"{scratch}/a", "livre.csv", "x\n1\n")
    assert load("a", DAY) == {"visitas.csv": ("carregado", True, 2, "idas"), "livre.csv": ("carregado", False, 1, "livre")}
    table = lambda: sorted(tuple(r) for r in spark.table("bronze.bronze_visitas").drop("inserted_at").collect())
    expected = [
        ("v1", dt.datetime(2025, 1, 31, 10), True, 3, "excel"),
        ("v2", dt.datetime(2025, 1, 31, 11), None, None, "excel"),
    ]
    assert table() == expected
    assert L.read_day(spark, lake, "idas", DAY).count() == 2

    _write(f"{scratch}/b", "visitas.csv", "id,quando,paga,nota\nv3,2025-02-30 10:00:00,maybe,1\n")
    _write(f"{scratch}/b", "livre.csv", "x\n1\n2\n")
    assert load("b", dt.date(2025, 3, 2)) == {
        "visitas.csv": ("rejeitado", True, 1, None), "livre.csv": ("bloqueado", False, 2, None)
    }
    assert table() == expected and L.snapshot_days(spark, lake, "idas") == [DAY]
    reported = spark.read.parquet(f"{lake}/{I.VIOLATIONS}").collect()
    assert {(r.nm_coluna, r.nm_regra) for r in reported} == {("quando", "tipo"), ("paga", "tipo")}
    os.makedirs(f"{scratch}/c")
    assert load("c", DAY) == {}
    with pytest.raises(ValueError):
        I.ingest_folder(spark, f"{scratch}/a", DAY, lake, contracts, {"visitas": "x", "livre": "x"})


@pytest.mark.parametrize("overwrite", [True, False])
def test_a_stopped_run_resumes_with_its_delivery(spark, scratch, overwrite):
    for i in range(1, 6):
        _write(f"{scratch}/landing/dt_carga=2025-01-0{i}/id_remessa={i}", "livre.csv", f"x\n{i}\n")
        _write(f"{scratch}/landing/dt_carga=2025-01-0{i}/id_remessa={i}", "outra.csv", f"y\n{i}\n")
    first, second = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 2)
    run = lambda when, **how: I.daily_ingest(
        spark, f"{scratch}/landing", f"{scratch}/lake", load_ts=when, overwrite=overwrite, **how
    )
    with pytest.raises(I.IngestStopped):
        run(first, stop_after_writes=5)  # in the third delivery, after the first of its two files
    report = run(second).collect()
    assert len(report) == 10 and {r.st_carga for r in report} == {"carregado"}
    entries = I.read_ledger(spark, f"{scratch}/lake").collect()
    assert {r.id_remessa for r in entries if r.inserted_at == first} == {1, 2}
    assert {r.id_remessa for r in entries if r.inserted_at == second} == {3, 4, 5}
    assert len(entries) == 10
    assert L.snapshot_days(spark, f"{scratch}/lake", "livre") == [dt.date(2025, 1, i) for i in range(1, 6)]
    assert [r.y for r in spark.table("bronze.bronze_outra").collect()] == ["5"]
