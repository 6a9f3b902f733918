"""Dated lake snapshots.

Each accepted file is stored as a full Parquet snapshot of its dataset for
its load day:

    <lake>/<dataset>/ano=YYYY/mes=MM/dia=DD/

A later delivery on the same day replaces that day's snapshot and leaves
every other day untouched; with overwrite off an existing day makes the write
fail. Each snapshot row carries ``_id_remessa``, the delivery it came from. A
one-day read opens that day's folder alone, so it lists and scans no other day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINEAGE = "_id_remessa"
PARTITIONS = ["ano", "mes", "dia"]


def day_dir(lake_root: str, dataset: str, day: dt.date) -> str:
    return f"{lake_root}/{dataset}/ano={day.year:04d}/mes={day.month:02d}/dia={day.day:02d}"


def _hadoop(spark: SparkSession, path: str):
    # Named as a whole, the class is found in one call to the JVM instead of one for each package.
    p = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def list_datasets(spark: SparkSession, lake_root: str) -> list[str]:
    """Dataset folders of the lake (folders starting with ``_`` hold bookkeeping)."""
    fs, p = _hadoop(spark, lake_root)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )


def write_day(rows: DataFrame, lake_root: str, dataset: str, day: dt.date, overwrite: bool = True) -> None:
    """Store ``rows`` as one day's snapshot, also if there are none; other days stay as they are.

    Every task writes its own rows, so one large file is written by many tasks at once.
    """
    folder = day_dir(lake_root, dataset, day)
    if not overwrite and path_exists(rows.sparkSession, folder):
        raise FileExistsError(f"{dataset}: snapshot already stored for {day.isoformat()}")
    rows.write.mode("overwrite").parquet(folder)


def move_day(spark: SparkSession, folder: str, lake_root: str, dataset: str, day: dt.date) -> None:
    """Make the rows that lie in ``folder`` one day's snapshot.

    The folder becomes the day's own. Where the day is stored already, its rows are written over it.
    """
    target = day_dir(lake_root, dataset, day)
    fs, p = _hadoop(spark, target)
    if fs.exists(p):
        write_day(spark.read.parquet(folder), lake_root, dataset, day)
        return
    fs.mkdirs(p.getParent())
    if not fs.rename(_hadoop(spark, folder)[1], p):
        raise OSError(f"{folder} could not be moved to {target}")


def move_files(spark: SparkSession, folder: str, target: str, name: str) -> None:
    """Move the Parquet files in ``folder`` to the folder ``target``, under new names that begin with ``name``."""
    fs, p = _hadoop(spark, target)
    fs.mkdirs(p)
    for status in fs.listStatus(_hadoop(spark, folder)[1]):
        if not fs.rename(status.getPath(), _hadoop(spark, f"{target}/{name}-{uuid.uuid4().hex}.parquet")[1]):
            raise OSError(f"{status.getPath()} could not be moved to {target}")


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a working folder that the caller has made in the same run."""
    fs, p = _hadoop(spark, folder)
    fs.delete(p, True)


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty folder as a note that something has begun; on a local disk it costs half as much as a file."""
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, so that only one session gets it."""
    fs, p = _hadoop(spark, path)
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def snapshot_days(spark: SparkSession, lake_root: str, dataset: str) -> list[dt.date]:
    """The days with a snapshot of ``dataset``, empty ones included, in order."""
    fs, p = _hadoop(spark, f"{lake_root}/{dataset}/ano=*/mes=*/dia=*")
    found = [s.getPath().toString().rsplit("/", 3)[1:] for s in fs.globStatus(p) or []]
    return sorted(dt.date(*(int(part.split("=")[1]) for part in parts)) for parts in found)


def read_snapshots(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    """Every stored day of a dataset, with ``dt_carga`` rebuilt from the folders."""
    df = spark.read.option("basePath", f"{lake_root}/{dataset}").parquet(f"{lake_root}/{dataset}")
    data_cols = [c for c in df.columns if c not in PARTITIONS]
    return df.select(
        F.make_date(F.col("ano").cast("int"), F.col("mes").cast("int"), F.col("dia").cast("int")).alias("dt_carga"),
        *data_cols,
    )


def read_day(spark: SparkSession, lake_root: str, dataset: str, day: dt.date) -> DataFrame:
    """One day's snapshot, with the columns that day's file had."""
    return spark.read.parquet(day_dir(lake_root, dataset, day))
