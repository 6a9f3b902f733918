"""Delivery folders: parsing, the contract gate and the daily ingest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from vitrine.operators import contracts as K
from vitrine.plans import ingest as I
from vitrine.sources import bronze as B
from vitrine.sources import deliveries as D
from vitrine.sources import lake as L

TS = dt.datetime(2026, 1, 2, 3, 4, 5)

# Every delivery below is made up for the tests.
VENDAS_HEADER = "id_venda,data_venda,id_cliente,id_produto,canal_venda,quantidade,preco_unitario"
CLIENTES_OK = [
    "id_cliente,nome_cliente,estado,pais,data_cadastro",
    'c1,"Lima, ""Dra."" Ana",SP,Brasil,2024-01-10 09:00:00',
    "c2,Bruno,NA,,2024-01-11 09:00:00",
]
VENDAS_OK = [
    VENDAS_HEADER,
    "v1,2025-01-01 10:00:00,c1,p1,ecommerce, 3,10.5",
    "v2,2025-01-01 11:00:00,c2,p1,,1,1e1",
]


def write_delivery(root, day, rid, files, crlf=False):
    folder = os.path.join(root, f"dt_carga={day}", f"id_remessa={rid}")
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            for line in lines:
                fh.write(line + ("\r" if crlf else "") + "\n")


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="vitrine-landing-")


@pytest.fixture()
def lake():
    return tempfile.mkdtemp(prefix="vitrine-lake-")


def test_parse_quotes_nulls_and_carriage_returns(spark, landing):
    write_delivery(landing, "2025-01-02", 1, {"clientes.csv": CLIENTES_OK}, crlf=True)
    parsed = D.parse_delivery_files(D.read_delivery_lines(spark, landing))
    rows = {r.nr_linha: r for r in parsed.collect()}
    assert rows[2].campos == ["c1", 'Lima, "Dra." Ana', "SP", "Brasil", "2024-01-10 09:00:00"]
    assert rows[3].campos == ["c2", "Bruno", None, None, "2024-01-11 09:00:00"]
    assert rows[2].cabecalho[-1] == "data_cadastro"
    fields = D.csv_fields(parsed).where("nr_linha = 2 AND nr_campo = 2").first()
    assert (fields.nm_coluna, fields.tx_valor) == ("nome_cliente", 'Lima, "Dra." Ana')


def test_lines_are_numbered_without_sorting_them(spark, landing):
    write_delivery(landing, "2025-01-02", 1, {"vendas.csv": VENDAS_OK})
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for files too large to broadcast
    try:
        lines = D.read_delivery_lines(spark, landing)
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert {r.nr_linha: r.tx_linha for r in lines.collect()} == dict(enumerate(VENDAS_OK, 1))
    finally:
        spark.conf.set(limit, before)


def test_the_lines_of_one_file_are_dealt_to_many_tasks(spark, landing):
    write_delivery(landing, "2025-01-02", 1, {"vendas.csv": VENDAS_OK[:1] + VENDAS_OK[1:] * 50})
    together = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(together)
    spark.conf.set(together, "false")  # so few lines would be put together again
    try:
        lines = I.Deliveries(spark, landing).lines
    finally:
        spark.conf.set(together, before)
    assert lines.count() == 101 and len(lines.inputFiles()) > 1


def test_manifest_counts_lines_and_bytes(spark, landing):
    write_delivery(landing, "2025-01-02", 1, {"vendas.csv": VENDAS_OK, "notes.txt": ["x"]})
    m = D.delivery_manifest(D.list_delivery_files(spark, landing), D.read_delivery_lines(spark, landing)).collect()
    assert len(m) == 1 and m[0].nm_arquivo == "vendas.csv"
    assert m[0].qt_linhas == 3
    assert m[0].qt_bytes == sum(len(x.encode()) + 1 for x in VENDAS_OK)


def test_gate_reports_every_violation(spark, landing):
    bad = [
        "id_venda,data_venda,id_cliente,id_produto,canal,quantidade,preco_unitario,extra",
        "NA,2025-01-01 10:00:00,c1,p1,x,1.5,R$ 10.00,e",
        "v2,2025-01-01 10:00:00,c1,p1,x,abc,12,50,e",
        "v3,2025-01-01 10:00:00,c1",
        "v4,2025-01-01 10:00:00,c1,p1,x,99999999999999999999, 2.5,e",
    ]
    write_delivery(landing, "2025-01-02", 1, {"vendas.csv": bad})
    batch = I.Deliveries(spark, landing)
    got = {(r.nm_coluna, r.nm_regra): r.qt_falhas for r in batch.violations().collect()}
    assert got == {
        (None, "campos"): 2,
        ("canal_venda", "coluna_ausente"): 1,
        ("canal", "coluna_extra"): 1,
        ("extra", "coluna_extra"): 1,
        ("id_venda", "nulo"): 1,
        ("quantidade", "tipo"): 1,
        ("preco_unitario", "tipo"): 1,
    }


def test_conforming_values(spark):
    df = spark.createDataFrame([(" 3",), ("+4",), ("1.5",), ("abc",), ("2,0",), ("1e3",), (".5",)], "v string")
    got = df.select("v", K.conforms(F.col("v"), "bigint").alias("b"), K.conforms(F.col("v"), "double").alias("d")).collect()
    assert {r.v: (r.b, r.d) for r in got} == {
        " 3": (True, True), "+4": (True, True), "1.5": (False, True), "abc": (False, False),
        "2,0": (False, False), "1e3": (False, True), ".5": (False, True),
    }


def ingest(spark, landing, lake, **kw):
    return {(r.id_remessa, r.nm_arquivo): r for r in I.daily_ingest(spark, landing, lake, load_ts=TS, **kw).collect()}


def test_invalid_file_blocks_its_delivery(spark, landing, lake):
    write_delivery(landing, "2025-01-02", 1, {"clientes.csv": CLIENTES_OK, "vendas.csv": VENDAS_OK})
    write_delivery(landing, "2025-01-03", 2, {"clientes.csv": CLIENTES_OK[:1] + ["c9,,SP,Brasil,2024-01-01 00:00:00"],
                                              "vendas.csv": VENDAS_OK, "devolucoes.csv": ["a,b", "1,2"]})
    rep = ingest(spark, landing, lake)
    assert rep[(1, "clientes.csv")].st_carga == "carregado"
    assert rep[(2, "clientes.csv")].st_carga == "rejeitado"
    assert rep[(2, "vendas.csv")].st_carga == "bloqueado"
    assert rep[(2, "devolucoes.csv")].st_carga == "bloqueado" and rep[(2, "devolucoes.csv")].flg_contrato is False
    assert not L.path_exists(spark, L.day_dir(lake, "vendas", dt.date(2025, 1, 3)))
    bronze = spark.table("bronze.bronze_vendas")
    assert bronze.count() == 2
    assert bronze.schema["quantidade"].dataType.simpleString() == "bigint"
    assert {r.inserted_at for r in bronze.collect()} == {TS}
    assert bronze.where("id_venda = 'v1'").first().quantidade == 3


def test_same_day_reload_replaces_only_that_day(spark, landing, lake):
    write_delivery(landing, "2025-01-02", 1, {"vendas.csv": VENDAS_OK})
    write_delivery(landing, "2025-01-03", 2, {"vendas.csv": VENDAS_OK})
    write_delivery(landing, "2025-01-03", 3, {"vendas.csv": VENDAS_OK[:2]})
    ingest(spark, landing, lake)
    snaps = {(r.nm_dataset, r.dt_carga): (r.id_remessa, r.qt_linhas) for r in I.lake_snapshots(spark, lake).collect()}
    assert snaps == {("vendas", dt.date(2025, 1, 2)): (1, 2), ("vendas", dt.date(2025, 1, 3)): (3, 1)}
    write_delivery(landing, "2025-01-03", 4, {"vendas.csv": VENDAS_OK[:1]})
    ingest(spark, landing, lake)
    snaps = {(r.nm_dataset, r.dt_carga): (r.id_remessa, r.qt_linhas) for r in I.lake_snapshots(spark, lake).collect()}
    assert snaps[("vendas", dt.date(2025, 1, 3))] == (4, 0)
    assert snaps[("vendas", dt.date(2025, 1, 2))] == (1, 2)
    listing = {r.nm_dataset: r.qt_linhas for r in I.lake_day_listing(spark, lake, dt.date(2025, 1, 3)).collect()}
    assert listing == {"vendas": 0}
    assert I.lake_day_listing(spark, lake, dt.date(2024, 1, 1)).count() == 0


def test_deliveries_that_store_nothing_are_entered_with_the_one_before(spark, landing, lake):
    write_delivery(landing, "2025-01-02", 1, {"vendas.csv": VENDAS_OK})
    for number in (2, 3, 4):  # the last one of the day replaces the others
        write_delivery(landing, "2025-01-03", number, {"vendas.csv": VENDAS_OK})
    assert {r.st_carga for r in ingest(spark, landing, lake).values()} == {I.LOADED}
    assert I.read_ledger(spark, lake).count() == 4
    assert len(I.read_ledger(spark, lake).inputFiles()) == 2
    assert sorted(os.listdir(f"{lake}/{I.STARTED}")) == ["1", "4"]


def test_overwrite_off_fails_on_existing_day(spark, landing, lake):
    write_delivery(landing, "2025-01-02", 1, {"vendas.csv": VENDAS_OK})
    ingest(spark, landing, lake)
    write_delivery(landing, "2025-01-02", 2, {"vendas.csv": VENDAS_OK})
    with pytest.raises(FileExistsError):
        ingest(spark, landing, lake, overwrite=False)


def _state(spark, lake):
    snaps = sorted(tuple(r) for r in I.lake_snapshots(spark, lake).collect())
    rows = sorted(tuple(r) for r in I.read_sales_snapshots(spark, lake).collect())
    bronze = sorted(tuple(r) for r in spark.table("bronze.bronze_vendas").drop("inserted_at").collect())
    return snaps, rows, bronze, sorted(tuple(r) for r in B.bronze_state(spark).collect())


def _three_deliveries(landing):
    write_delivery(landing, "2025-01-02", 1, {"clientes.csv": CLIENTES_OK, "vendas.csv": VENDAS_OK})
    write_delivery(landing, "2025-01-03", 2, {"vendas.csv": VENDAS_OK[:2]})
    write_delivery(landing, "2025-01-04", 3, {"clientes.csv": CLIENTES_OK[:2]})


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_rerun_after_stop_equals_uninterrupted_run(spark, landing, lake, stop):
    _three_deliveries(landing)
    ingest(spark, landing, lake)
    expected = _state(spark, lake)
    report = sorted(tuple(r) for r in I.ingest_report(spark, lake).collect())
    ingest(spark, landing, lake)
    assert _state(spark, lake) == expected
    other = tempfile.mkdtemp(prefix="vitrine-lake-")
    with pytest.raises(I.IngestStopped):
        ingest(spark, landing, other, stop_after_writes=stop)
    ingest(spark, landing, other)
    assert _state(spark, other) == expected
    assert sorted(tuple(r) for r in I.ingest_report(spark, other).collect()) == report


def test_reprocess_load_day(spark, landing, lake):
    _three_deliveries(landing)
    ingest(spark, landing, lake)
    state = {r.nm_tabela: (r.dt_carga, r.qt_linhas) for r in I.reprocess_load_day(spark, lake, dt.date(2025, 1, 2)).collect()}
    assert state["bronze_vendas"] == (dt.date(2025, 1, 2), 2)
    assert state["bronze_clientes"] == (dt.date(2025, 1, 2), 2)
    unchanged = {r.nm_tabela: r.dt_carga for r in I.reprocess_load_day(spark, lake, dt.date(2020, 1, 1)).collect()}
    assert unchanged["bronze_vendas"] == dt.date(2025, 1, 2)


def test_csv_to_parquet_writes_valid_files_only(spark, landing):
    write_delivery(landing, "2025-01-02", 1, {"vendas.csv": VENDAS_OK})
    write_delivery(landing, "2025-01-03", 2, {"vendas.csv": [VENDAS_HEADER, "v1,2025-01-01,c1,p1,x,abc,1"]})
    out = tempfile.mkdtemp(prefix="vitrine-out-") + "/vendas"
    rows = I.csv_to_parquet(spark, landing, out).collect()
    assert {r.id_remessa for r in rows} == {1}
    r = [x for x in rows if x.nr_linha == 3][0]
    assert (r.canal_venda, r.quantidade, r.preco_unitario) == (None, 1, 10.0)


def test_bronze_modes(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    B.load_table(df, "bronze_modes", "bronze", "replace", TS)
    B.load_table(df, "bronze_modes", "bronze", "append", TS)
    assert spark.table("bronze.bronze_modes").count() == 2
    with pytest.raises(Exception):
        B.load_table(df, "bronze_modes", "bronze", "fail", TS)
    B.load_table(df.withColumn("w", F.lit(1)), "bronze_modes", "bronze", "replace", TS)
    t = spark.table("bronze.bronze_modes")
    assert t.count() == 1 and t.columns == ["k", "v", "w", "sistem_source", "inserted_at"]


def test_more_deliveries_take_no_more_jobs(spark, landing):
    jobs = []
    for count in (2, 8):
        root, context = f"{landing}/{count}", spark.sparkContext
        for i in range(1, count + 1):
            write_delivery(root, f"2025-01-0{i}", i, {"vendas.csv": VENDAS_OK, "livre.csv": ["x", str(i)]})
        context.setJobGroup(f"ingest-{count}-{landing}", "deliveries loaded together")
        try:
            assert len(ingest(spark, root, f"{root}-lake")) == 2 * count
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"ingest-{count}-{landing}")))
        days = L.snapshot_days(spark, f"{root}-lake", "livre")
        assert [r.x for day in days for r in L.read_day(spark, f"{root}-lake", "livre", day).collect()] == [
            str(i) for i in range(1, count + 1)
        ]
    assert 0 < jobs[1] <= jobs[0] + 2


def test_files_of_many_deliveries_are_written_by_many_tasks(spark, landing, lake):
    for i in range(1, 13):
        write_delivery(landing, f"2025-01-{i:02d}", i, {"vendas.csv": VENDAS_OK})
    write_delivery(landing, "2025-01-20", 20, {"vendas.csv": [VENDAS_HEADER], "notas.csv": ["nr_linha,texto", "7,a"]})
    I.daily_ingest(spark, landing, lake, load_ts=TS)
    stored = {r.dt_carga: r.qt_linhas for r in I.lake_snapshots(spark, lake).where("nm_dataset = 'vendas'").collect()}
    assert stored == {**{dt.date(2025, 1, i): 2 for i in range(1, 13)}, dt.date(2025, 1, 20): 0}
    files = spark.read.parquet(f"{lake}/vendas").select(F.col("_metadata.file_name")).distinct().collect()
    assert len({r[0].split("-")[1] for r in files}) > 1  # the number of the task that wrote it


def test_a_started_delivery_is_noted_by_one_folder(spark, lake):
    for number in (1, 1):  # a resumed delivery is noted again
        L.mark(spark, f"{lake}/_iniciadas/{number}")
    assert os.path.isdir(f"{lake}/_iniciadas/1")
    with open(f"{lake}/_iniciadas/2", "w"):  # a note that was left as a file
        pass
    L.mark(spark, f"{lake}/_iniciadas/2")
    assert L.path_exists(spark, f"{lake}/_iniciadas/2")


def test_the_files_of_a_folder_are_loaded_at_the_same_time(spark, landing, lake, monkeypatch):
    write_delivery(landing, "2025-01-02", 1, {"vendas.csv": VENDAS_OK, "clientes.csv": CLIENTES_OK, "pedidos.csv": ["a", "1"]})
    both, load = threading.Barrier(2, timeout=60), I.load_bronze_from_lake

    def meeting(target, dataset, *args):
        if dataset != "pedidos":
            both.wait()  # fails unless the other file is loaded meanwhile
        return load(target, dataset, *args)

    monkeypatch.setattr(I, "load_bronze_from_lake", meeting)
    folder, day = f"{landing}/dt_carga=2025-01-02/id_remessa=1", dt.date(2025, 1, 2)
    # Sales take the place of the orders stored before them, as their lake name is the same.
    report = I.ingest_folder(spark, folder, day, lake, lake_names={"vendas": "pedidos"}, load_ts=TS)
    assert {r.st_carga for r in report.collect()} == {I.LOADED}
    assert L.read_day(spark, lake, "pedidos", day).count() == spark.table("bronze.bronze_vendas").count() == 2
    assert [r.a for r in spark.table("bronze.bronze_pedidos").collect()] == ["1"]
