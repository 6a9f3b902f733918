"""Reading the accepted datasets.

Each dataset is one Parquet table ``<root>/<name>.parquet`` with the
contract's column types. Reads are lazy, so a job that needs two columns
scans only those two (the projection reaches the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS = "clientes"
PRODUCTS = "produtos"
SALES = "vendas"
QUOTES = "preco_competidores"
DELIVERY_LINES = "remessas"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One dataset of a tables folder as a DataFrame."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CUSTOMERS)


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRODUCTS)


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALES)


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, QUOTES)


def delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DELIVERY_LINES)
