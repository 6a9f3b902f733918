"""Daily ingest of delivery folders into the lake and bronze.

Deliveries take effect in order of load day, then delivery id. A delivery
is all or nothing: every file of every pending delivery is parsed and
checked against its contract before anything is written; a file with any
violation is rejected (``rejeitado``) and the other files of its delivery
are blocked (``bloqueado``). Files of valid deliveries are loaded
(``carregado``): each becomes its dataset's lake snapshot for the load day
(the last delivery of a day wins) and the last loaded file of a dataset
replaces its bronze table, read back from its lake snapshot. Files of
datasets without a contract load unchecked, all columns as text.

Contracts are data, found by dataset name, and each dataset can have a lake
name of its own. A plain folder of files is ingested by ``ingest_folder``.

Each delivered line is read twice, to number and to parse it, and all further
work uses the parsed rows. The files of all deliveries are then written at once, with
one job for each dataset, to a folder of the lake (``<lake>/_novas``), and the deliveries
take effect one by one as their files are moved to their days. Each leaves a
note when it begins (``<lake>/_iniciadas``) and an entry in the ledger
(``<lake>/_remessas``) when all its writes are done. So a stopped run goes on
with the delivery that it was writing, and a run with nothing new changes
nothing. Snapshots that a later pending delivery of the same day replaces, and
bronze tables that a later one fills, are written once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from vitrine.operators import contracts as K
from vitrine.operators import prices as P
from vitrine.session import COMMIT_BY_TASK, discard, stored
from vitrine.sources import bronze as B
from vitrine.sources import deliveries as D
from vitrine.sources import lake as L

LEDGER = "_remessas"
STARTED = "_iniciadas"
STAGED = "_novas"
#: The column that deals staged rows to one folder for each delivery.
_FOLDER = "_pasta"
_PART = "_trecho"
#: A file of more lines gets more than one task to write it.
TASK_LINES = 1_000_000
VIOLATIONS = "_violacoes"
LOADED, REJECTED, BLOCKED = "carregado", "rejeitado", "bloqueado"

_STATUS_SCHEMA = (
    "id_remessa long, dt_carga date, nm_arquivo string, st_carga string, flg_contrato boolean, "
    "qt_linhas long, nm_dataset_lago string"
)
_LEDGER_SCHEMA = _STATUS_SCHEMA + ", inserted_at timestamp_ntz"


class IngestStopped(RuntimeError):
    """Raised by a run told to stop after a number of writes."""


def read_ledger(spark: SparkSession, lake_root: str) -> DataFrame:
    path = f"{lake_root}/{LEDGER}"
    if not L.path_exists(spark, path):
        return spark.createDataFrame([], _LEDGER_SCHEMA)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(path)


def ingest_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per processed file: ``id_remessa, dt_carga, nm_arquivo, st_carga, flg_contrato, qt_linhas``."""
    latest = read_ledger(spark, lake_root).groupBy("id_remessa", "nm_arquivo").agg(
        F.max_by(F.struct("dt_carga", "st_carga", "flg_contrato", "qt_linhas"), "inserted_at").alias("_e")
    )
    return latest.select(
        "id_remessa", "_e.dt_carga", "nm_arquivo", "_e.st_carga", "_e.flg_contrato", "_e.qt_linhas"
    )


class Deliveries:
    """Parsed view of the delivery folders under a landing root, or of one plain folder.

    ``day``: the load day of a plain folder; ``pattern``: the names of the files wanted.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_root: str,
        skip: DataFrame | None = None,
        only: list[int] | None = None,
        contracts: K.Contracts = K.CONTRACTS,
        day: dt.date | None = None,
        pattern: str = D.CSV_FILES,
    ):
        self.contracts = contracts
        files = D.list_delivery_files(spark, landing_root, only, day, pattern)
        lines = D.read_delivery_lines(spark, landing_root, only, day, pattern)
        if skip is not None:
            files = files.join(skip, "id_remessa", "left_anti")
            lines = lines.join(skip, "id_remessa", "left_anti")
        self.files = files
        # Dealt out evenly: tasks that read whole files would parse and check very different numbers of lines.
        self.lines = stored(D.line_fields(lines.repartition("path", "nr_linha")), "delivery-lines")
        self.headers = self.lines.where(F.col("nr_linha") == 1).select("path", "id_remessa", "nm_arquivo", "cabecalho")
        self.parsed = D.under_headers(self.lines)

    def manifest(self) -> DataFrame:
        return D.delivery_manifest(self.files, self.lines)

    def violations(self) -> DataFrame:
        return K.gate_report(self.parsed, self.headers, self.contracts)

    def status(self, violations: DataFrame | None = None) -> DataFrame:
        """Per file: ``id_remessa, dt_carga, nm_arquivo, st_carga, flg_contrato, qt_linhas`` (data lines)."""
        v = self.violations() if violations is None else violations
        bad = v.select("id_remessa", "nm_arquivo").distinct().withColumn("_invalido", F.lit(True))
        per_file = self.manifest().join(bad, ["id_remessa", "nm_arquivo"], "left").withColumn(
            "_invalido", F.coalesce("_invalido", F.lit(False))
        )
        per_delivery = per_file.groupBy("id_remessa").agg(F.max(F.col("_invalido").cast("int")).alias("_algum"))
        st = (
            F.when(F.col("_invalido"), REJECTED).when(F.col("_algum") > 0, BLOCKED).otherwise(LOADED)
        )
        return per_file.join(per_delivery, "id_remessa").select(
            "id_remessa",
            "dt_carga",
            "nm_arquivo",
            st.alias("st_carga"),
            K.dataset_of(F.col("nm_arquivo")).isin(list(self.contracts)).alias("flg_contrato"),
            F.greatest(F.col("qt_linhas") - 1, F.lit(0)).cast("long").alias("qt_linhas"),
        )

    def rows_of(self, deliveries: list[int], file_name: str, header: list[str]) -> DataFrame:
        """The rows of a file of some deliveries as they are stored: typed by its contract, or as text under ``header``."""
        own = self.parsed.where(F.col("id_remessa").isin(deliveries) & (F.col("nm_arquivo") == file_name))
        dataset = _stem(file_name)
        typed = K.typed_rows(own, dataset, self.contracts) if dataset in self.contracts else K.text_rows(own, header)
        columns = [c for c in typed.columns if c not in ("id_remessa", "dt_carga", "nm_arquivo", "nr_linha")]
        return typed.select(*columns, F.col("id_remessa").alias(L.LINEAGE))

    def headers_of(self, files: list[Row]) -> dict[tuple[int, str], tuple[str, ...]]:
        """The columns of those ``files`` that have no contract, by delivery and name."""
        free = {r["nm_arquivo"] for r in files if _stem(r["nm_arquivo"]) not in self.contracts}
        found = self.headers.where(F.col("nm_arquivo").isin(list(free))).collect() if free else []
        return {(r["id_remessa"], r["nm_arquivo"]): tuple(r["cabecalho"]) for r in found}

    def stage(self, files: list[Row], root: str) -> dict[tuple[int, str], str]:
        """Write the rows of ``files`` under ``root``: one job for all files of a dataset with equal columns.

        Returns each file's folder by delivery and name.
        """
        headers, alike = self.headers_of(files), defaultdict(list)
        for r in files:
            alike[r["nm_arquivo"], headers.get((r["id_remessa"], r["nm_arquivo"]), ())].append(r)
        folders = {}
        for i, ((name, header), own) in enumerate(alike.items()):
            filled = [r["id_remessa"] for r in own if r["qt_linhas"]]
            rows = self.rows_of(filled, name, header)
            if filled:
                # Many small files need many tasks, and a large one is dealt by the parts that it was read in.
                tasks = sum(r["qt_linhas"] // TASK_LINES + 1 for r in own)
                most = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
                placed = rows.withColumns({_FOLDER: F.col(L.LINEAGE), _PART: F.spark_partition_id()})
                _write_folders(placed.repartition(min(tasks, most), _FOLDER, _PART).drop(_PART), f"{root}/{i}")
            empty = rows.sparkSession.createDataFrame([], rows.schema)
            for r in own:
                folders[r["id_remessa"], name] = f"{root}/{i}/{_FOLDER}={r['id_remessa']}"
                if not r["qt_linhas"]:  # no rows make no folder, but an empty day is stored too
                    empty.write.parquet(folders[r["id_remessa"], name])
        return folders


def _write_folders(rows: DataFrame, path: str) -> None:
    """Write ``rows`` with a folder for each delivery, by the tasks that hold them."""
    rows.write.mode("append").option(*COMMIT_BY_TASK).partitionBy(_FOLDER).parquet(path)


def _stem(file_name: str) -> str:
    return file_name[: -len(".csv")] if file_name.endswith(".csv") else file_name


@dataclass
class Target:
    """Where accepted files go and what is noted with them."""

    spark: SparkSession
    lake_root: str
    database: str = "bronze"
    load_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))
    source_label: str = B.SOURCE_LABEL
    contracts: K.Contracts = field(default_factory=lambda: K.CONTRACTS)
    lake_names: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        names = list(self.lake_names.values())
        if len(set(names)) < len(names) or any(not n or n.startswith(("_", ".")) or "/" in n for n in names):
            raise ValueError(f"lake names must differ and name plain folders: {', '.join(names)}")

    def lake_name(self, dataset: str) -> str:
        return self.lake_names.get(dataset, dataset)

    def refuse(self, status: list[tuple], violations: DataFrame) -> None:
        """Report violations, then enter the refused files in the ledger."""
        stamped = violations.withColumn("inserted_at", F.lit(self.load_ts).cast("timestamp_ntz"))
        if not stamped.isEmpty():
            stamped.write.mode("append").parquet(f"{self.lake_root}/{VIOLATIONS}")
        self._entries([(*row, None) for row in status]).coalesce(1).write.mode("append").parquet(
            f"{self.lake_root}/{LEDGER}"
        )

    def _entries(self, status: list[tuple]) -> DataFrame:
        return self.spark.createDataFrame([(*row, self.load_ts) for row in status], _LEDGER_SCHEMA)

    def stage_entries(self, turns: list[tuple[int, list[Row]]], root: str) -> None:
        """Write the ledger's entries for loaded files, to be entered turn by turn: one file for each turn."""
        rows = [
            (*r, self.lake_name(_stem(r["nm_arquivo"])), self.load_ts, number) for number, files in turns for r in files
        ]
        entries = self.spark.createDataFrame(rows, f"{_LEDGER_SCHEMA}, {_FOLDER} long")
        tasks = min(len(turns), int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        _write_folders(entries.repartition(tasks, _FOLDER), root)

    def enter(self, delivery: int, root: str) -> None:
        """Move the staged entries of a delivery's turn to the ledger."""
        L.move_files(self.spark, f"{root}/{_FOLDER}={delivery}", f"{self.lake_root}/{LEDGER}", f"remessa-{delivery}")


def _in_order(status: list[Row]) -> list[tuple[int, dt.date, list[Row]]]:
    """The loaded files by delivery, in the order in which deliveries take effect."""
    files = defaultdict(list)
    for r in status:
        if r["st_carga"] == LOADED:
            files[r["dt_carga"], r["id_remessa"]].append(r)
    return [(number, day, files[day, number]) for day, number in sorted(files)]


def _lasting(files: list[Row], newest: dict) -> list[Row]:
    """The files that no later delivery of the same day replaces."""
    return [r for r in files if newest[_stem(r["nm_arquivo"]), r["dt_carga"]] == r["id_remessa"]]


def _turns(deliveries: list[tuple[int, dt.date, list[Row]]], newest: dict) -> list[tuple[int, list[Row]]]:
    """The deliveries and their files in order, each with those after it that store nothing.

    Nothing is stored of a delivery if later ones of its day replace all its files.
    """
    turns: list[tuple[int, list[Row]]] = []
    for number, _, files in deliveries:
        if turns and not _lasting(files, newest):
            turns[-1][1].extend(files)
        else:
            turns.append((number, [*files]))
    return turns


def _load(target: Target, staged: dict, files: list[Row], newest: dict, tick: Callable[[], None]) -> None:
    """Store one delivery's staged files: each a snapshot, and bronze from those that are the newest of their dataset."""
    for r in sorted(_lasting(files, newest), key=lambda r: r["nm_arquivo"]):
        dataset, day, number = _stem(r["nm_arquivo"]), r["dt_carga"], r["id_remessa"]
        L.move_day(target.spark, staged[number, r["nm_arquivo"]], target.lake_root, target.lake_name(dataset), day)
        tick()
        if newest[dataset] == (day, number):
            load_bronze_from_lake(target, dataset, day, number)
            tick()


def _load_together(target: Target, batch: Deliveries, files: list[Row], root: str) -> None:
    """Store the files of one delivery at the same time, as small ones would mostly wait for one another.

    Nothing is stored before the rows of all files are written. Files that share a name in
    the lake follow each other.
    """
    newest, alike, staged = _newest(files), defaultdict(list), {}
    for r in files:
        alike[target.lake_name(_stem(r["nm_arquivo"]))].append(r)
    stage = lambda i, r: batch.stage([r], f"{root}/{i}")
    load = lambda own: _load(target, staged, own, newest, lambda: None)
    shared = inheritable_thread_target(target.spark)  # threads keep the job group and tags of the caller
    with ThreadPoolExecutor(8) as pool:
        for folders in pool.map(shared(stage), range(len(files)), files):
            staged.update(folders)
        list(pool.map(shared(load), alike.values()))


def _newest(status: list[Row]) -> dict:
    """The last loaded delivery of each dataset, and of each dataset and day."""
    newest: dict = {}
    for number, day, files in _in_order(status):
        for r in files:
            dataset = _stem(r["nm_arquivo"])
            newest[dataset, day], newest[dataset] = number, (day, number)
    return newest


def daily_ingest(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    database: str = "bronze",
    load_ts: dt.datetime | None = None,
    overwrite: bool = True,
    source_label: str = B.SOURCE_LABEL,
    stop_after_writes: int | None = None,
    only: list[int] | None = None,
    contracts: K.Contracts = K.CONTRACTS,
    lake_names: dict[str, str] | None = None,
) -> DataFrame:
    """Ingest every pending delivery; return the report of all processed files.

    ``only`` restricts the run to some delivery ids (their folders alone are
    listed and read); deliveries already in the ledger are always skipped.
    With ``overwrite`` off a day that is already stored fails the run before it
    writes anything, unless a stopped run of the same delivery left it.
    ``stop_after_writes`` stops the run after that many table or snapshot writes.
    """
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    target = Target(spark, lake_root, database, load_ts, source_label, contracts, lake_names or {})
    ledger = read_ledger(spark, lake_root)
    batch = Deliveries(spark, landing_root, ledger.select("id_remessa").distinct(), only, contracts)
    violations = stored(batch.violations(), "violations")
    status = batch.status(violations).collect()
    if status:
        _write_deliveries(target, batch, status, violations, ledger, overwrite, stop_after_writes)
    discard(batch.lines, violations)
    return ingest_report(spark, lake_root)


def _write_deliveries(
    target: Target,
    batch: Deliveries,
    status: list[Row],
    violations: DataFrame,
    ledger: DataFrame,
    overwrite: bool,
    stop_after_writes: int | None,
) -> None:
    deliveries = _in_order(status)
    started = lambda number: f"{target.lake_root}/{STARTED}/{number}"
    if not overwrite:
        _refuse_stored_days(target, deliveries, started)
    writes = 0

    def tick() -> None:
        nonlocal writes
        writes += 1
        if stop_after_writes is not None and writes >= stop_after_writes:
            raise IngestStopped(f"stopped after {writes} writes")

    # Earlier loads matter only where a delivery of an older or equal day arrives late.
    last = ledger.where(F.col("st_carga") == LOADED).groupBy("nm_arquivo", "dt_carga").agg(F.max("id_remessa"))
    before = [Row(nm_arquivo=r[0], dt_carga=r[1], id_remessa=r[2], st_carga=LOADED) for r in last.collect()]
    newest = _newest([*before, *status])
    refused = [r for r in status if r["st_carga"] != LOADED]
    if refused:  # nothing of theirs is written, so they are done at once
        target.refuse(refused, violations)
    loaded = [r for _, _, files in deliveries for r in files]
    if not loaded:
        return
    with _staging(target) as root:
        staged = batch.stage(_lasting(loaded, newest), f"{root}/arquivos")
        turns = _turns(deliveries, newest)
        target.stage_entries(turns, f"{root}/remessas")
        for number, files in turns:
            L.mark(target.spark, started(number))
            _load(target, staged, files, newest, tick)
            target.enter(number, f"{root}/remessas")


@contextmanager
def _staging(target: Target) -> Iterator[str]:
    """A new folder in the lake for files on their way, removed in the end."""
    root = f"{target.lake_root}/{STAGED}/{uuid.uuid4().hex}"
    try:
        yield root
    finally:
        L.remove_own(target.spark, root)


def _refuse_stored_days(target: Target, deliveries: list[tuple], started: Callable[[int], str]) -> None:
    """Fail if a delivery would replace a day that another one has stored or will store."""
    taken: set = set()
    for number, day, files in deliveries:
        resumed = L.path_exists(target.spark, started(number))
        for r in files:
            name = target.lake_name(_stem(r["nm_arquivo"]))
            if (name, day) in taken:
                raise FileExistsError(f"{name}: two deliveries for {day.isoformat()}")
            taken.add((name, day))
            if not resumed and L.path_exists(target.spark, L.day_dir(target.lake_root, name, day)):
                raise FileExistsError(f"{name}: snapshot already stored for {day.isoformat()}")


def ingest_folder(
    spark: SparkSession,
    folder: str,
    day: dt.date,
    lake_root: str,
    contracts: K.Contracts = K.CONTRACTS,
    lake_names: dict[str, str] | None = None,
    database: str = "bronze",
    load_ts: dt.datetime | None = None,
    source_label: str = B.SOURCE_LABEL,
) -> DataFrame:
    """Ingest a plain folder of CSV files as the load of ``day``.

    The folder is one delivery, with the rules of ``daily_ingest``, but each call loads it
    anew. ``lake_names`` maps datasets to the names they are stored under. Returns a row per
    file: ``dt_carga, nm_arquivo, st_carga, flg_contrato, qt_linhas, nm_dataset_lago`` (null
    unless it was loaded). A folder without CSV files gives none.
    """
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    target = Target(spark, lake_root, database, load_ts, source_label, contracts, lake_names or {})
    batch = Deliveries(spark, folder, contracts=contracts, day=day)
    violations = stored(batch.violations(), "violations")
    status = batch.status(violations).collect()
    loaded = [r for r in status if r["st_carga"] == LOADED]
    if loaded:
        with _staging(target) as root:
            _load_together(target, batch, loaded, root)
    elif status:
        stamped = violations.withColumn("inserted_at", F.lit(load_ts).cast("timestamp_ntz"))
        stamped.write.mode("append").parquet(f"{lake_root}/{VIOLATIONS}")
    discard(batch.lines, violations)
    stored_as = lambda r: target.lake_name(_stem(r["nm_arquivo"])) if r["st_carga"] == LOADED else None
    return spark.createDataFrame([(*r, stored_as(r)) for r in status], _STATUS_SCHEMA).drop("id_remessa")


def load_bronze_from_lake(target: Target, dataset: str, day: dt.date, delivery: int | None = None) -> int:
    """Replace ``bronze_<dataset>`` with one day's snapshot, checked again first.

    The partition columns and the lineage column are not kept. Returns the
    number of rows loaded.
    """
    spark = target.spark
    snap = L.read_day(spark, target.lake_root, target.lake_name(dataset), day)
    if delivery is None:
        found = snap.agg(F.max(L.LINEAGE)).first()[0]
        delivery = int(found) if found is not None else None
    rows = snap.drop(L.LINEAGE)
    if dataset in target.contracts:
        problems = K.schema_violations(rows, dataset, target.contracts).collect()
        if problems:
            raise ValueError(f"{dataset} snapshot of {day}: contract violations {problems}")
    (name,) = spark.range(1).select(D.bronze_table(F.lit(dataset))).first()
    table = B.load_table(rows, name, target.database, "replace", target.load_ts, target.source_label)
    n = spark.table(table).count()
    B.set_origin(spark, table, day, delivery, n)
    return n


def reprocess_load_day(
    spark: SparkSession,
    lake_root: str,
    day: dt.date,
    database: str = "bronze",
    load_ts: dt.datetime | None = None,
    source_label: str = B.SOURCE_LABEL,
    contracts: K.Contracts = K.CONTRACTS,
    lake_names: dict[str, str] | None = None,
) -> DataFrame:
    """Reload bronze from every dataset's snapshot of ``day``; other tables stay.

    A day without snapshots changes nothing. ``lake_names``: the names that the ingest
    stored datasets under. Returns the bronze state:
    ``nm_tabela, dt_carga, qt_linhas``.
    """
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    target = Target(spark, lake_root, database, load_ts, source_label, contracts, lake_names or {})
    datasets = {name: dataset for dataset, name in target.lake_names.items()}
    for name in L.list_datasets(spark, lake_root):
        if L.path_exists(spark, L.day_dir(lake_root, name, day)):
            load_bronze_from_lake(target, datasets.get(name, name), day)
    return B.bronze_state(spark, database).select("nm_tabela", "dt_carga", "qt_linhas")


def lake_snapshots(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake read back: ``nm_dataset, dt_carga, id_remessa, qt_linhas`` per stored day.

    Row counts and delivery ids come from the stored rows; a day stored
    empty takes its delivery id from the ledger.
    """
    parts = []
    for dataset in L.list_datasets(spark, lake_root):
        snaps = L.read_snapshots(spark, lake_root, dataset)
        parts.append(
            snaps.groupBy("dt_carga").agg(
                F.max(L.LINEAGE).alias("_id"), F.count(F.lit(1)).alias("_n")
            ).withColumn("nm_dataset", F.lit(dataset))
        )
    loaded = read_ledger(spark, lake_root).where(F.col("st_carga") == LOADED)
    name = F.coalesce("nm_dataset_lago", K.dataset_of(F.col("nm_arquivo")))
    winners = loaded.groupBy(name.alias("nm_dataset"), "dt_carga").agg(
        F.max("id_remessa").alias("id_remessa")
    )
    if not parts:
        return winners.select("nm_dataset", "dt_carga", "id_remessa", F.lit(0).cast("long").alias("qt_linhas")).limit(0)
    kept = parts[0]
    for p in parts[1:]:
        kept = kept.unionByName(p)
    return winners.join(kept, ["nm_dataset", "dt_carga"], "left").select(
        "nm_dataset",
        "dt_carga",
        F.coalesce(F.col("_id").cast("long"), F.col("id_remessa")).alias("id_remessa"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("qt_linhas"),
    )


def lake_day_listing(spark: SparkSession, lake_root: str, day: dt.date) -> DataFrame:
    """Datasets with a snapshot on ``day`` and their stored rows (only that day is read)."""
    parts = [
        L.read_day(spark, lake_root, ds, day).agg(F.count(F.lit(1)).alias("qt_linhas")).select(
            F.lit(ds).alias("nm_dataset"), "qt_linhas"
        )
        for ds in L.list_datasets(spark, lake_root)
        if L.path_exists(spark, L.day_dir(lake_root, ds, day))
    ]
    if not parts:
        return spark.createDataFrame([], "nm_dataset string, qt_linhas long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_sales_snapshots(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every stored sales snapshot with its load day (a sale appears once per day stored)."""
    cols = [f.name for f in K.CONTRACTS["vendas"]]
    if "vendas" not in L.list_datasets(spark, lake_root):
        schema = StructType([StructField("dt_carga", DateType())] + list(K.contract_schema("vendas").fields))
        return spark.createDataFrame([], schema)
    return L.read_snapshots(spark, lake_root, "vendas").select("dt_carga", *cols)


def csv_to_parquet(spark: SparkSession, landing_root: str, out_root: str, dataset: str = "vendas") -> DataFrame:
    """Write each valid ``<dataset>.csv`` as contract-typed Parquet; read them back.

    One output folder per delivery (``id_remessa=<id>``), written by every
    task that read part of the file; converting a delivery again replaces
    only its folder. Files with any violation write nothing. Columns: ``id_remessa, nr_linha`` and the
    contract columns.
    """
    batch = Deliveries(spark, landing_root, pattern=f"{dataset}.csv")
    bad = batch.violations().select("id_remessa", "nm_arquivo").distinct()
    target = batch.parsed.join(bad, ["id_remessa", "nm_arquivo"], "left_anti")
    cols = [f.name for f in K.CONTRACTS[dataset]]
    typed = K.typed_rows(target, dataset).select("id_remessa", "nr_linha", *cols)
    typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_remessa").parquet(
        out_root
    )
    schema = K.contract_schema(dataset).add("nr_linha", IntegerType()).add("id_remessa", LongType())
    back = spark.read.schema(schema).parquet(out_root)
    return back.select("id_remessa", "nr_linha", *cols)


def load_audit_summary(report: DataFrame, routing: DataFrame) -> DataFrame:
    """Per load day and dataset: files, loaded, rejected and blocked, and loaded data lines."""
    joined = report.join(routing.select("id_remessa", "nm_arquivo", "nm_dataset"), ["id_remessa", "nm_arquivo"])
    st = F.col("st_carga")
    return joined.groupBy("dt_carga", "nm_dataset").agg(
        F.count(F.lit(1)).alias("qt_arquivos"),
        F.count_if(st == LOADED).cast("long").alias("qt_carregados"),
        F.count_if(st == REJECTED).cast("long").alias("qt_rejeitados"),
        F.count_if(st == BLOCKED).cast("long").alias("qt_bloqueados"),
        F.coalesce(F.sum(F.when(st == LOADED, F.col("qt_linhas"))), F.lit(0)).cast("long").alias(
            "qt_linhas_carregadas"
        ),
    )


def product_history(spark: SparkSession, lake_root: str, dataset: str = "produtos") -> DataFrame:
    """Each product's prices over all stored days (see ``prices.product_price_history``)."""
    days = L.snapshot_days(spark, lake_root, dataset)
    if not days:
        snapshots = spark.createDataFrame([], "dt_carga date, id_produto string, preco_atual double")
    else:
        snapshots = L.read_snapshots(spark, lake_root, dataset).select("dt_carga", "id_produto", "preco_atual")
    return P.product_price_history(snapshots, days)
