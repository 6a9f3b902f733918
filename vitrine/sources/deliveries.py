"""Delivery folders of CSV files.

A landing root holds one folder per delivery, named by its load day and
delivery id:

    <root>/dt_carga=YYYY-MM-DD/id_remessa=<id>/<dataset>.csv

Spark's partition discovery turns the folder names into the ``dt_carga`` and
``id_remessa`` columns, so listing and reading every delivery is one scan.
A plain folder of CSV files, whose path tells neither, is read the same way when its
load day is given. Only files directly inside a delivery folder whose name ends in ``.csv``
(case-sensitive) are read. As everywhere in Spark, names that begin with ``_`` or
``.`` are hidden: such files are not part of a delivery.

Lines are numbered without reading any file whole: a large file is split
across tasks, every split counts its lines, the counts of earlier splits of
the same file are prefix-summed (one row per split), and each line adds its
position inside its split. Each field is then split out of its line with
Spark's own string functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Text that reads as null, in addition to the empty field (the usual
#: spreadsheet and dataframe null markers).
NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

CSV_FILES = "*.csv"
_FILE_COLUMNS = "id_remessa long, dt_carga date, nm_arquivo string, path string"


def _dated(df: DataFrame, day: dt.date | None) -> DataFrame:
    """A plain folder's files as delivery 0 of its load day."""
    return df if day is None else df.withColumns({"id_remessa": F.lit(0), "dt_carga": F.lit(day)})


def _partition_columns(df: DataFrame) -> list[Column]:
    return [F.col("id_remessa").cast("long").alias("id_remessa"), F.col("dt_carga").cast("date").alias("dt_carga")]


def _only(df: DataFrame, only: list[int] | None) -> DataFrame:
    """Keep the given deliveries; a filter on the folder column prunes the others unread."""
    return df if only is None else df.where(F.col("id_remessa").isin(list(only)))


def _has_deliveries(df: DataFrame) -> bool:
    """Whether any delivery folder holds a CSV file; without one the folder columns are unknown."""
    return {"id_remessa", "dt_carga"} <= set(df.columns)


def list_delivery_files(
    spark: SparkSession,
    root: str,
    only: list[int] | None = None,
    day: dt.date | None = None,
    pattern: str = CSV_FILES,
) -> DataFrame:
    """One row per CSV file: ``id_remessa, dt_carga, nm_arquivo, path, qt_bytes``.

    ``day``: the load day of a plain folder; ``pattern``: the names of the files wanted.

    File contents are not read: the binary-file source only lists the files
    when its ``content`` column is not selected.
    """
    files = _dated(spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(root), day)
    if not _has_deliveries(files):
        return spark.createDataFrame([], f"{_FILE_COLUMNS}, qt_bytes long")
    files = _only(files, only)
    return files.select(
        *_partition_columns(files),
        F.col("_metadata.file_name").alias("nm_arquivo"),
        F.col("_metadata.file_path").alias("path"),  # spelled as the line reader spells it
        F.col("length").alias("qt_bytes"),
    )


def read_delivery_lines(
    spark: SparkSession,
    root: str,
    only: list[int] | None = None,
    day: dt.date | None = None,
    pattern: str = CSV_FILES,
) -> DataFrame:
    """Every line of every delivery file, numbered from 1 within its file.

    Columns: ``id_remessa, dt_carga, nm_arquivo, path, nr_linha, tx_linha``.
    Lines are split on ``\\n`` only, so a carriage return stays in the text.
    """
    text = _dated(spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(root), day)
    if not _has_deliveries(text):
        return spark.createDataFrame([], f"{_FILE_COLUMNS}, nr_linha int, tx_linha string")
    raw = (
        _only(text, only)
        .select(
            "id_remessa",
            "dt_carga",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("nm_arquivo"),
            F.col("_metadata.file_block_start").alias("_inicio"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("tx_linha"),
        )
    )
    splits = raw.groupBy("path", "_inicio").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_primeiro")
    )
    earlier = Window.partitionBy("path").orderBy("_inicio").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_antes", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per split, as many as the driver lists anyway. Shuffled lines would leave large files to a few tasks.
    numbered = raw.join(F.broadcast(splits.drop("_n")), ["path", "_inicio"])
    return numbered.select(
        F.col("id_remessa").cast("long").alias("id_remessa"),
        F.col("dt_carga").cast("date").alias("dt_carga"),
        "nm_arquivo",
        "path",
        (F.col("_antes") + F.col("_seq") - F.col("_primeiro") + 1).cast("int").alias("nr_linha"),
        "tx_linha",
    )


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line (quotes still in place), trailing CR dropped.

    A comma followed by an even number of double quotes lies outside any quoted
    field. The line is cut at its quotes, those commas become newlines (which no
    line holds), and the rejoined line is split on them.
    """

    def separated(pieces: Column) -> Column:
        outside = lambda i: (F.size(pieces) - 1 - i) % 2 == 0
        marked = F.transform(
            pieces, lambda p, i: F.when(outside(i), F.replace(p, F.lit(","), F.lit("\n"))).otherwise(p)
        )
        return F.array_join(marked, '"')

    pieces = F.split(F.regexp_replace(line, "\r$", ""), '"', -1)
    return F.split(F.element_at(F.transform(F.array(pieces), separated), 1), "\n", -1)


def _unquote(f: Column) -> Column:
    """Remove surrounding double quotes and turn a doubled quote into one."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def field_values(line: Column) -> Column:
    """Parsed field values of a line: unquoted, with null tokens as null."""

    def value(f: Column) -> Column:
        text = _unquote(f)
        return F.when((text == "") | text.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)

    return F.transform(split_fields(line), value)


def header_names(line: Column) -> Column:
    """Column names of a header line: unquoted, never null."""
    return F.transform(split_fields(line), _unquote)


def line_fields(lines: DataFrame) -> DataFrame:
    """Each line split into its fields: names (``cabecalho``) in line 1, values (``campos``) elsewhere."""
    text, first = F.col("tx_linha"), F.col("nr_linha") == 1
    return lines.select(
        "id_remessa", "dt_carga", "nm_arquivo", "path", "nr_linha",
        F.when(first, header_names(text)).alias("cabecalho"),
        F.when(~first, field_values(text)).alias("campos"),
    )


def under_headers(fields: DataFrame) -> DataFrame:
    """Data lines with their file's header.

    Columns: ``id_remessa, dt_carga, nm_arquivo, nr_linha, cabecalho`` (the
    header names), ``campos`` (the parsed values) and ``nr_campos``. The
    header table has one row per file; adaptive execution broadcasts it when
    small, and otherwise splits a file key that holds most of the lines.
    """
    headers = fields.where(F.col("nr_linha") == 1).select("path", "cabecalho")
    return fields.where(F.col("nr_linha") > 1).drop("cabecalho").join(headers, "path").select(
        "id_remessa", "dt_carga", "nm_arquivo", "path", "nr_linha", "cabecalho", "campos",
        F.size("campos").cast("int").alias("nr_campos"),
    )


def parse_delivery_files(lines: DataFrame) -> DataFrame:
    """The data lines of delivered files, parsed, with their file's header."""
    return under_headers(line_fields(lines))


def csv_fields(parsed: DataFrame) -> DataFrame:
    """One row per data line and field: the long form of ``parse_delivery_files``.

    Field k pairs with header name k; fields beyond the header get a null
    ``nm_coluna``; missing fields give no row.
    """
    exploded = parsed.select(
        "id_remessa", "nm_arquivo", "nr_linha", "cabecalho", "nr_campos",
        F.posexplode("campos").alias("_pos", "tx_valor"),
    )
    return exploded.select(
        "id_remessa",
        "nm_arquivo",
        "nr_linha",
        (F.col("_pos") + 1).cast("int").alias("nr_campo"),
        F.try_element_at("cabecalho", (F.col("_pos") + 1).cast("int")).alias("nm_coluna"),
        "tx_valor",
        "nr_campos",
    )


def delivery_manifest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: ``id_remessa, dt_carga, nm_arquivo, qt_linhas`` (header included), ``qt_bytes``."""
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("qt_linhas"))
    return files.join(counts, "path", "left").select(
        "id_remessa", "dt_carga", "nm_arquivo",
        F.coalesce(F.col("qt_linhas"), F.lit(0)).cast("long").alias("qt_linhas"),
        F.col("qt_bytes").cast("long").alias("qt_bytes"),
    )


def bronze_table(dataset: Column) -> Column:
    """The bronze table of a dataset.

    Characters that no table name may hold become ``_``; a hash of the whole name then
    keeps ``notas-2025`` and ``notas_2025`` apart.
    """
    plain = F.regexp_replace(dataset, "[^A-Za-z0-9_]", "_")
    marked = F.concat(plain, F.lit("_"), F.lower(F.hex(F.crc32(F.encode(dataset, "UTF-8")))))
    return F.concat(F.lit("bronze_"), F.when(plain == dataset, dataset).otherwise(marked))


def dataset_routing(files: DataFrame, contracted: list[str]) -> DataFrame:
    """Map each delivered file to its dataset, bronze table and contract flag."""
    stem = F.regexp_replace("nm_arquivo", r"\.csv$", "")
    return files.select("id_remessa", "nm_arquivo").distinct().select(
        "id_remessa",
        "nm_arquivo",
        stem.alias("nm_dataset"),
        bronze_table(stem).alias("nm_tabela"),
        stem.isin(contracted).alias("flg_contrato"),
    )
