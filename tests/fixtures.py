"""Small hand-made tables for exact expectations.

Every row here is made up for the tests. Together they cover a revenue tie,
a repeated product name, a null brand, a customer without sales, a product
without sales or quotes, one competitor quoted twice, a rounding tie and the
5% boundary of the market position.
"""

from __future__ import annotations

CLIENTES = [
    ("c1", "Ana Lima", "SP", "Brasil", "2024-01-10 09:00:00"),
    ("c2", "João Brás", "RJ", "Brasil", "2024-02-29 12:30:00"),
    ("c3", "Íris Melo", "MG", "Brasil", "2024-12-31 23:59:59"),
]
PRODUTOS = [
    ("p1", "Caneca", "Cozinha", "Alfa", 100.00, "2024-01-01 00:00:00"),
    ("p2", "Fone", "Áudio", "Beta", 30.01, "2024-01-01 00:00:00"),
    ("p3", "Fone", "Áudio", None, 105.00, "2024-01-01 00:00:00"),
    ("p4", "Tapete", "Casa", "Alfa", 20.00, "2024-01-01 00:00:00"),
]
VENDAS = [
    ("v1", "2025-01-01 23:00:00", "c1", "p1", "ecommerce", 1, 100.00),
    ("v2", "2025-01-03T01:00:00", "c1", "p1", "loja_fisica", 4, 75.00),
    ("v3", "2025-01-01 08:00:00", "c2", "p2", "ecommerce", 16, 25.00),
    ("v4", "2025-01-01 20:00:00", "c2", "p3", "loja_fisica", 2, 100.00),
]
PRECO_COMPETIDORES = [
    ("p1", "Amazon", 80.00, "2025-01-01 06:00:00"),
    ("p1", "Amazon", 100.00, "2025-01-02 06:00:00"),
    ("p2", "Shopee", 40.00, "2025-01-01 06:00:00"),
    ("p3", "Magalu", 100.00, "2025-01-01 06:00:00"),
]

SCHEMAS = {
    "clientes": "id_cliente string, nome_cliente string, estado string, pais string, data_cadastro string",
    "produtos": "id_produto string, nome_produto string, categoria string, marca string, preco_atual double, "
    "data_criacao string",
    "vendas": "id_venda string, data_venda string, id_cliente string, id_produto string, canal_venda string, "
    "quantidade long, preco_unitario double",
    "preco_competidores": "id_produto string, nome_concorrente string, preco_concorrente double, data_coleta string",
}
ROWS = {"clientes": CLIENTES, "produtos": PRODUTOS, "vendas": VENDAS, "preco_competidores": PRECO_COMPETIDORES}


def frames(spark, rows=None):
    """The four raw tables as DataFrames (optionally with replaced rows)."""
    rows = {**ROWS, **(rows or {})}
    return {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}


def write_tables(spark, folder, rows=None):
    """Write the four tables as ``<folder>/<name>.parquet``; return the folder."""
    for name, df in frames(spark, rows).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
