"""Bronze tables, layer publication and the relational sink.

Bronze holds each dataset as delivered and typed by its contract, plus two
audit columns: ``sistem_source`` (the source label, ``excel`` by default)
and ``inserted_at`` (one timestamp per load, equal on every row). Which
delivery a bronze table holds is kept in its table properties.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE_LABEL = "excel"
MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}
_PROPS = ("vitrine.dt_carga", "vitrine.id_remessa", "vitrine.qt_linhas")


def add_audit_columns(df: DataFrame, load_ts: dt.datetime, source_label: str = SOURCE_LABEL) -> DataFrame:
    """The input columns, then ``sistem_source`` and ``inserted_at``."""
    return df.withColumns(
        {
            "sistem_source": F.lit(source_label),
            "inserted_at": F.lit(load_ts).cast("timestamp_ntz"),
        }
    )


def ensure_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def save_view(spark: SparkSession, database: str, view: str, query: str) -> None:
    """Define ``database.view`` by a query; those who read it meanwhile get the old or the new one.

    ``CREATE OR REPLACE`` would drop the view first, and readers would find none.
    """
    name = f"`{database}`.`{view}`"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {query}")
            return
        spark.sql(f"DROP TABLE {name}")  # its files stay: the table never owned them
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")


def _switch(spark: SparkSession, database: str, table: str, schema: StructType, folder: str) -> None:
    """Point ``database.table`` to the rows in ``folder``, creating the table if there is none."""
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(repr, _PROPS))})")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # its files stay: the table never owned them
    spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)


def save_table(df: DataFrame, database: str, table: str, mode: str = "replace") -> str:
    """Write ``df`` as table ``database.table``, stored in the database's folder.

    Every replacement is written to a folder of its own, and then the catalog switches to
    it. So a reader of the table never meets half-written or missing files, ``df`` may read
    the table it replaces, and sessions with different catalogs can share one warehouse.
    Folders of earlier versions stay for those who still read them.
    """
    spark = df.sparkSession
    ensure_namespace(spark, database)
    name = f"`{database}`.`{table}`"
    exists = spark.catalog.tableExists(name)
    if mode == "append" and exists:
        df.write.mode("append").format("parquet").saveAsTable(name)
        return name
    if mode == "fail" and exists:
        raise FileExistsError(f"table {database}.{table} exists")
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {', '.join(MODES)}")
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    folder = f"{location}/{table}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    _switch(spark, database, table, df.schema, folder)
    return name


def load_table(
    df: DataFrame,
    table: str,
    database: str = "bronze",
    mode: str = "replace",
    load_ts: dt.datetime | None = None,
    source_label: str = SOURCE_LABEL,
) -> str:
    """Write ``df`` with audit columns to ``database.table``.

    ``replace`` replaces rows and schema, ``append`` adds rows, ``fail``
    raises when the table exists and writes nothing.
    """
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    return save_table(add_audit_columns(df, load_ts, source_label), database, table, mode)


def set_origin(spark: SparkSession, table: str, day: dt.date, delivery: int | None, rows: int) -> None:
    """Record which load day and delivery a bronze table holds."""
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ("
        f"'vitrine.dt_carga' = '{day.isoformat()}', 'vitrine.id_remessa' = '{delivery or ''}', "
        f"'vitrine.qt_linhas' = '{rows}')"
    )


def bronze_state(spark: SparkSession, database: str = "bronze") -> DataFrame:
    """One row per bronze table loaded from the lake: ``nm_tabela, dt_carga, id_remessa, qt_linhas``."""
    rows = []
    if spark.catalog.databaseExists(database):
        for t in spark.catalog.listTables(database):
            if not t.name.startswith("bronze_"):
                continue
            props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{t.name}`").collect()}
            day = props.get(_PROPS[0])
            if not day:
                continue  # filled by another job, from no delivery
            rid = props.get(_PROPS[1])
            rows.append(
                (
                    t.name,
                    dt.date.fromisoformat(day),
                    int(rid) if rid else None,
                    int(props[_PROPS[2]]) if props.get(_PROPS[2]) else None,
                )
            )
    return spark.createDataFrame(rows, "nm_tabela string, dt_carga date, id_remessa long, qt_linhas long")


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "replace",
    properties: dict | None = None,
    num_partitions: int = 8,
    batch_size: int = 10000,
) -> None:
    """Send a table to an external relational database.

    ``replace`` truncates and refills the table instead of dropping it, so
    views that depend on it survive; ``append`` adds the rows. Writes run in
    ``num_partitions`` parallel connections with batched inserts.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("numPartitions", str(num_partitions))
    if mode == "replace":
        props["truncate"] = "true"
    df.write.jdbc(url, table, mode=MODES[mode], properties=props)


def import_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a table back from a relational database."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
