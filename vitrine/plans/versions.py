"""Publishing all marts together, as numbered versions that can be taken back.

A refresh writes the eight marts to folders of its own and then enters its number in a log.
The published names are views that show the version entered last, so one new entry switches
all of them at once, and an entry of an earlier number brings that version back without
building anything. A refresh that stops partway never reaches the log.

    <store>/<schema>/<mart>/nr_versao=N/   the rows of version N
    <store>/publicacoes/nr_troca=K/        which version became current, in order
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import refresh as R
from vitrine.sources import bronze as B
from vitrine.sources import lake as L

MARTS = [("gold", name) for name in R.GOLD_TABLES] + [("gold_bi", name) for name in R.BI_TABLES]


def _next_number(spark: SparkSession, store: str, what: str) -> int:
    """The next free number, taken by creating its file, which only one session can."""
    number = 1
    while not L.claim(spark, f"{store}/_numeros/{what}-{number}"):
        number += 1
    return number


def publish_version(spark: SparkSession, store: str, layers: dict = R.LAYERS) -> int:
    """Build all marts from bronze as a new version, make it current and return its number.

    The inputs are those that bronze holds at the start, also if it is loaded anew meanwhile.
    """
    R.ensure_bronze_tables(spark, layers["bronze"])
    silver = {name: spark.table(f"`{layers['silver']}`.`{name}`") for name in R.publish_silver(spark, layers)}
    version = _next_number(spark, store, "versao")

    def save(mart: DataFrame, layer: str, name: str) -> DataFrame:
        folder = f"{store}/{layers[layer]}/{name}/nr_versao={version}"
        mart.write.parquet(folder)
        return spark.read.schema(mart.schema).parquet(folder)

    R.build_marts(silver, save)
    make_current(spark, store, version, layers)
    return version


def make_current(spark: SparkSession, store: str, version: int, layers: dict = R.LAYERS) -> None:
    """Let the published names show ``version``, which must be complete."""
    for layer, name in MARTS:
        if not L.path_exists(spark, f"{store}/{layers[layer]}/{name}/nr_versao={version}/_SUCCESS"):
            raise ValueError(f"version {version} has no complete {name}")
    entry = f"{store}/publicacoes/nr_troca={_next_number(spark, store, 'troca')}"
    spark.range(1).select(F.lit(version).cast("long").alias("nr_versao")).coalesce(1).write.parquet(entry)
    open_published(spark, store, layers)


def open_published(spark: SparkSession, store: str, layers: dict = R.LAYERS) -> None:
    """Define the published names in this session's catalog; they follow every later switch."""
    for layer, name in MARTS:
        B.ensure_namespace(spark, layers[layer])
        marts = f"{store}/{layers[layer]}/{name}"
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(marts).columns if c != "nr_versao")
        query = (
            f"SELECT {columns} FROM parquet.`{marts}` "
            f"WHERE nr_versao = (SELECT max_by(nr_versao, nr_troca) FROM parquet.`{store}/publicacoes`)"
        )
        B.save_view(spark, layers[layer], name, query)


def published_versions(spark: SparkSession, store: str, layers: dict = R.LAYERS) -> DataFrame:
    """Every version that was ever current: its marts, their rows, and whether readers get it now."""
    log = spark.read.parquet(f"{store}/publicacoes")
    current = log.agg(F.max_by("nr_versao", "nr_troca")).scalar()
    versions = log.select("nr_versao").distinct()
    result = None
    for layer, name in MARTS:
        rows = spark.read.parquet(f"{store}/{layers[layer]}/{name}").groupBy(F.col("nr_versao").cast("long")).count()
        rows = versions.join(rows.toDF("nr_versao", "qt_linhas"), "nr_versao", "left").select(
            "nr_versao",
            F.lit(layers[layer]).alias("nm_schema"),
            F.lit(name).alias("nm_objeto"),
            F.coalesce("qt_linhas", F.lit(0)).alias("qt_linhas"),
            (F.col("nr_versao") == current).alias("flg_atual"),
        )
        result = rows if result is None else result.unionByName(rows)
    return result
