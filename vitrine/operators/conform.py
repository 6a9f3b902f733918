"""Silver layer: rename and type the bronze datasets.

Each conformed table keeps every input row, repeats included, and trims,
recases and fills nothing. Names follow the warehouse's prefixes (``id_``
key, ``nm_`` name, ``cd_`` code, ``sg_`` abbreviation, ``dt_`` time, ``qt_``
count, ``vl_`` amount). Times become ``TIMESTAMP_NTZ`` and prices exact
decimals; sales gain their revenue.

The definitions are SQL expression lists so that the same text drives both
the DataFrame path (``selectExpr``) and the persistent silver views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.functions.money import MONEY_SQL, REVENUE_SQL
from vitrine.functions.timestamps import TIMESTAMP_SQL

#: Output column -> SQL expression over the bronze columns, in output order.
SILVER_CUSTOMERS = [
    ("id_cliente", "id_cliente"),
    ("nm_cliente", "nome_cliente"),
    ("sg_estado", "estado"),
    ("nm_pais", "pais"),
    ("dt_cadastro", TIMESTAMP_SQL.format(col="data_cadastro")),
]

SILVER_PRODUCTS = [
    ("id_produto", "id_produto"),
    ("nm_produto", "nome_produto"),
    ("cd_categoria", "categoria"),
    ("nm_marca", "marca"),
    ("vl_preco_atual", MONEY_SQL.format(col="preco_atual")),
    ("dt_criacao", TIMESTAMP_SQL.format(col="data_criacao")),
]

SILVER_SALES = [
    ("id_venda", "id_venda"),
    ("id_cliente", "id_cliente"),
    ("id_produto", "id_produto"),
    ("dt_venda", TIMESTAMP_SQL.format(col="data_venda")),
    ("cd_canal", "canal_venda"),
    ("qt_itens", "quantidade"),
    ("vl_preco_unitario", MONEY_SQL.format(col="preco_unitario")),
    ("vl_receita", REVENUE_SQL.format(qty="quantidade", price="preco_unitario")),
]

SILVER_QUOTES = [
    ("id_produto", "id_produto"),
    ("nm_concorrente", "nome_concorrente"),
    ("vl_preco_concorrente", MONEY_SQL.format(col="preco_concorrente")),
    ("dt_coleta", TIMESTAMP_SQL.format(col="data_coleta")),
]

#: Silver view name -> (bronze dataset, column definitions).
SILVER_VIEWS = {
    "silver_clientes": ("clientes", SILVER_CUSTOMERS),
    "silver_produtos": ("produtos", SILVER_PRODUCTS),
    "silver_vendas": ("vendas", SILVER_SALES),
    "silver_competidores": ("preco_competidores", SILVER_QUOTES),
}


def _project(df: DataFrame, definition: list[tuple[str, str]]) -> DataFrame:
    return df.selectExpr(*[f"{expr} AS {name}" for name, expr in definition])


def view_sql(definition: list[tuple[str, str]], source_table: str) -> str:
    """``SELECT`` text of a silver definition over a bronze table."""
    cols = ",\n  ".join(f"{expr} AS {name}" for name, expr in definition)
    return f"SELECT\n  {cols}\nFROM {source_table}"


def conform_customers(clientes: DataFrame) -> DataFrame:
    """Customers: ``id_cliente, nm_cliente, sg_estado, nm_pais, dt_cadastro``."""
    return _project(clientes, SILVER_CUSTOMERS)


def conform_products(produtos: DataFrame) -> DataFrame:
    """Products with the current price as ``DECIMAL(18,4)``."""
    return _project(produtos, SILVER_PRODUCTS)


def conform_sales(vendas: DataFrame) -> DataFrame:
    """Sales with exact revenue ``vl_receita = qt_itens * vl_preco_unitario``."""
    return _project(vendas, SILVER_SALES)


def conform_quotes(preco_competidores: DataFrame) -> DataFrame:
    """Competitor quotes with the quoted price as ``DECIMAL(18,4)``."""
    return _project(preco_competidores, SILVER_QUOTES)
