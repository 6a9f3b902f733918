"""Structured Streaming jobs over arriving files.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and started again any number of times without losing or repeating
input. Sinks are exactly-once:

* row sinks (bronze append, de-duplicated sales) use Spark's file sink,
  whose commit log makes a replayed micro-batch invisible twice;
* aggregate sinks run in update mode and write each micro-batch's changed
  groups to its own ``lote=<batch id>`` folder, replacing it when a batch is
  replayed. ``latest_rows`` reads the current value of every group as its
  row from the highest batch.

Jobs run with an ``availableNow`` trigger by default: they take everything
that has arrived, in as many micro-batches as the source limits allow, and
stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.money import REVENUE, ratio
from vitrine.operators import conform as C
from vitrine.operators import contracts as K
from vitrine.sources import bronze as B

BATCH = "lote"

#: What one micro-batch reads at most, so that catching up after a long stop goes in bounded steps.
BATCH_BYTES = 64 << 30


#: The most tasks that list files at the same time.
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _run(writer, checkpoint: str, available_now: bool = True, start: Callable | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = start(writer) if start else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def file_stream(spark: SparkSession, source_dir: str, dataset: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Arriving Parquet files of a contracted dataset, read with its contract schema.

    A micro-batch takes as many waiting files as ``batch_bytes`` hold, and one at least.
    """
    reader = spark.readStream.schema(K.contract_schema(dataset)).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(source_dir)


def _upsert_log(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")

    return write


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current value of every group of an update log: its row from the highest batch."""
    log = spark.read.parquet(out_dir)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- row sinks


def sales_to_bronze(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str,
    source_label: str = B.SOURCE_LABEL,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append arriving sales rows to the bronze sales folder with audit columns.

    ``inserted_at`` is the micro-batch's timestamp, which Spark records in
    its offset log, so a replayed batch writes the same value.
    """
    rows = file_stream(spark, source_dir, "vendas", batch_bytes).withColumns(
        {"sistem_source": F.lit(source_label), "inserted_at": F.current_timestamp().cast("timestamp_ntz")}
    )
    return _run(rows.writeStream.format("parquet").outputMode("append"), checkpoint, available_now,
                lambda w: w.start(table_dir))


def sales_dedup(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Emit each ``id_venda`` once, however late a re-sent copy arrives.

    The seen ids are streaming state in the checkpoint (use the RocksDB state
    store for large id sets).
    """
    rows = file_stream(spark, source_dir, "vendas", batch_bytes).dropDuplicates(["id_venda"])
    return _run(rows.writeStream.format("parquet").outputMode("append"), checkpoint, available_now,
                lambda w: w.start(out_dir))


# ---------------------------------------------------------------- aggregate sinks


def _aggregate(agg: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(_upsert_log(out_dir))
    return _run(writer, checkpoint, available_now)


def channel_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Channel daily revenue kept current; late rows update their day."""
    sales = C.conform_sales(file_stream(spark, source_dir, "vendas", batch_bytes))
    agg = sales.groupBy("cd_canal", F.to_date("dt_venda").alias("dt_venda")).agg(
        F.count(F.lit(1)).alias("qt_vendas"),
        F.sum("qt_itens").alias("qt_itens"),
        F.sum("vl_receita").cast(REVENUE).alias("vl_receita"),
    )
    return _aggregate(agg, out_dir, checkpoint, available_now)


def read_channel_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = latest_rows(spark, out_dir, ["cd_canal", "dt_venda"])
    return cur.select(
        "cd_canal", "dt_venda", "qt_vendas", "qt_itens", "vl_receita",
        ratio(F.col("vl_receita"), F.col("qt_vendas")).alias("vl_ticket_medio"),
    )


def customer_totals(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Running lifetime totals per customer id, known or not."""
    sales = C.conform_sales(file_stream(spark, source_dir, "vendas", batch_bytes))
    agg = sales.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("qt_vendas"),
        F.sum("vl_receita").cast(REVENUE).alias("vl_receita"),
        F.min("dt_venda").alias("dt_primeira_compra"),
        F.max("dt_venda").alias("dt_ultima_compra"),
    )
    return _aggregate(agg, out_dir, checkpoint, available_now)


def read_customer_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, out_dir, ["id_cliente"]).select(
        "id_cliente", "qt_vendas", "vl_receita", "dt_primeira_compra", "dt_ultima_compra"
    )


def latest_quote(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Latest quote per product and competitor; among quotes at that time, the lowest price.

    The order (time, then lowest price) is a ``max`` over the struct
    ``(dt_coleta, -price)``, so a late, older quote never wins.
    """
    quotes = C.conform_quotes(file_stream(spark, source_dir, "preco_competidores", batch_bytes))
    agg = quotes.groupBy("id_produto", "nm_concorrente").agg(
        F.max(F.struct(F.col("dt_coleta").alias("t"), (-F.col("vl_preco_concorrente")).alias("p"))).alias("_best"),
        F.count(F.lit(1)).alias("qt_cotacoes"),
    )
    return _aggregate(agg, out_dir, checkpoint, available_now)


def read_latest_quote(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = latest_rows(spark, out_dir, ["id_produto", "nm_concorrente"])
    return cur.select(
        "id_produto",
        "nm_concorrente",
        (-F.col("_best.p")).cast("decimal(18,4)").alias("vl_preco_concorrente"),
        F.col("_best.t").alias("dt_coleta"),
        "qt_cotacoes",
    )


def hourly_revenue(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    lateness: str = "1 day",
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Hourly revenue per channel; a sale older than the watermark (latest sale time
    seen minus ``lateness``) when it arrives is dropped, and hours behind the
    watermark are final.

    Event-time watermarks need a zoned timestamp: the sale time is read in
    the session time zone (UTC), which keeps its wall-clock hour.
    """
    sales = C.conform_sales(file_stream(spark, source_dir, "vendas", batch_bytes))
    timed = sales.withColumn("_t", F.col("dt_venda").cast("timestamp")).withWatermark("_t", lateness)
    agg = timed.groupBy("cd_canal", F.window("_t", "1 hour").alias("_w")).agg(
        F.count(F.lit(1)).alias("qt_vendas"),
        F.sum("vl_receita").cast(REVENUE).alias("vl_receita"),
    ).select(
        "cd_canal",
        F.col("_w.start").cast("timestamp_ntz").alias("dt_hora"),
        "qt_vendas",
        "vl_receita",
    )
    return _aggregate(agg, out_dir, checkpoint, available_now)


def read_hourly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, out_dir, ["cd_canal", "dt_hora"])


# ---------------------------------------------------------------- delivery folders


def delivery_ingest(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    checkpoint: str,
    database: str = "bronze",
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest delivery folders as they land, with the daily ingest's rules.

    The stream only tracks which CSV files are new; each micro-batch hands
    the deliveries they belong to to the daily ingest, which validates,
    blocks, and writes the lake and bronze exactly as in batch. Folders must
    land whole (written elsewhere, then renamed into the landing root). A
    replayed micro-batch finds its deliveries in the ingest ledger and
    changes nothing.
    """
    from vitrine.plans import ingest as I

    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(landing_root)
        .select(F.regexp_extract("path", r"id_remessa=([0-9]+)", 1).cast("long").alias("id_remessa"))
    )

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ids = sorted(r[0] for r in batch.distinct().collect() if r[0] is not None)
        if ids:
            I.daily_ingest(spark, landing_root, lake_root, database, only=ids)

    before = spark.conf.get(_LISTING)
    # A stream keeps the settings it starts with. By default each file is listed by a task of its own.
    spark.conf.set(_LISTING, str(spark.sparkContext.defaultParallelism))
    try:
        return _run(files.writeStream.foreachBatch(ingest), checkpoint, available_now)
    finally:
        spark.conf.set(_LISTING, before)
