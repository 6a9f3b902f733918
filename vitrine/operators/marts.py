"""Gold and BI marts over the conformed (silver) tables.

Joins of sales with a dimension first total the sales per key and then join
the totals: a hot product or the walk-in customer collapses to one row per
task during the map-side partial aggregation, so the join never sees a
skewed key, and the join input shrinks from sales to keys. This gives the
same result as joining sales row by row: a dimension row repeated n times
multiplies its key's totals by n, as a row join would.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.calendar import calendar_columns
from vitrine.functions.money import (
    REVENUE,
    ROUNDED,
    exact_mean,
    percent_diff,
    ratio,
    round_money,
    share_percent,
)
from vitrine.operators.ranking import global_rank_desc

#: Fixed calendar range of the date dimension: start included, end excluded.
CALENDAR_START = _dt.date(2025, 1, 1)
CALENDAR_END = _dt.date(2027, 12, 31)

PRODUCT_KEYS = ["id_produto", "nm_produto", "cd_categoria", "nm_marca", "vl_preco_atual"]
CUSTOMER_KEYS = ["id_cliente", "nm_cliente", "sg_estado", "nm_pais", "dt_cadastro"]
MARKET_KEYS = ["id_produto", "nm_produto", "cd_categoria", "vl_preco_atual"]
MARKET_MEASURES = [
    "qt_concorrentes",
    "vl_preco_medio_mercado",
    "vl_preco_minimo_mercado",
    "vl_preco_maximo_mercado",
    "vl_pct_diferenca_media",
    "qt_concorrentes_mais_baratos",
    "st_posicao_mercado",
]


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Per ``id_produto``: sales, items, revenue and the sum of unit prices."""
    return sales.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("qt_itens").alias("_itens"),
        F.sum("vl_receita").alias("_receita"),
        F.sum("vl_preco_unitario").alias("_preco"),
    )


def channel_daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, sales, items and mean sale value per channel and sale date.

    Every sale counts, including sales of unknown products; a null channel
    is its own group and channel text is compared exactly.
    """
    return (
        sales.groupBy("cd_canal", F.to_date("dt_venda").alias("dt_venda"))
        .agg(
            F.count(F.lit(1)).alias("qt_vendas"),
            F.sum("qt_itens").alias("qt_itens"),
            F.sum("vl_receita").cast(REVENUE).alias("vl_receita"),
        )
        .withColumn("vl_ticket_medio", ratio(F.col("vl_receita"), F.col("qt_vendas")))
    )


def product_revenue_ranking(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products by revenue with sales, items, mean unit price and global rank.

    Only products with sales appear; sales of unknown products drop out.
    ``nr_rank_receita`` is 1 + products with strictly larger revenue.
    """
    joined = products.select(*PRODUCT_KEYS).join(sales_by_product(sales), "id_produto")
    agg = joined.groupBy(*PRODUCT_KEYS).agg(
        F.sum("_n").alias("qt_vendas"),
        F.sum("_itens").alias("qt_itens"),
        F.sum("_receita").cast(REVENUE).alias("vl_receita"),
        ratio(F.sum("_preco"), F.sum("_n")).alias("vl_ticket_medio"),
    )
    return global_rank_desc(agg, "vl_receita", "nr_rank_receita").select(
        *PRODUCT_KEYS, "qt_vendas", "qt_itens", "vl_receita", "vl_ticket_medio", "nr_rank_receita"
    )


def category_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, items and revenue per category over sales of known products."""
    joined = products.select("id_produto", "cd_categoria").join(sales_by_product(sales), "id_produto")
    return joined.groupBy("cd_categoria").agg(
        F.sum("_n").alias("qt_vendas"),
        F.sum("_itens").alias("qt_itens"),
        F.sum("_receita").cast(REVENUE).alias("vl_receita"),
    )


def category_revenue_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and its percentage of all joined revenue.

    Rows come by descending revenue. A zero total fails the job.
    """
    by_cat = category_totals(sales, products)
    total = by_cat.select(F.sum("vl_receita")).scalar()
    return by_cat.select(
        "cd_categoria",
        "qt_vendas",
        "qt_itens",
        "vl_receita",
        ratio(F.col("vl_receita"), F.col("qt_vendas")).alias("vl_ticket_medio"),
        share_percent(F.col("vl_receita"), total).alias("vl_pct_participacao"),
    ).orderBy(F.col("vl_receita").desc_nulls_first())


def price_comparison(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Each quote of a known product against our current price.

    Every quote, however old, is compared with the current price. A zero
    competitor price fails the job.
    """
    ours = F.col("vl_preco_atual")
    theirs = F.col("vl_preco_concorrente")
    diff = (ours - theirs).cast("decimal(18,4)")
    joined = quotes.join(products.select(*MARKET_KEYS), "id_produto")
    return joined.select(
        "id_produto",
        "nm_produto",
        "cd_categoria",
        "nm_concorrente",
        "vl_preco_atual",
        "vl_preco_concorrente",
        diff.alias("vl_diferenca"),
        percent_diff(diff, theirs).alias("vl_pct_diferenca"),
        F.coalesce(ours > theirs, F.lit(False)).alias("flg_mais_caro"),
        F.when(ours > theirs, "acima_mercado")
        .when(ours < theirs, "abaixo_mercado")
        .otherwise("par_mercado")
        .alias("st_competitividade"),
        "dt_coleta",
    )


def position_label(gaps: Column, quotes: Column) -> Column:
    """The market position from the sum of the percentage gaps of some quotes."""
    return F.when(gaps > quotes * 5, "caro").when(gaps < quotes * -5, "barato").otherwise("competitivo")


def market_position(comparison: DataFrame) -> DataFrame:
    """Market price statistics and position per quoted product.

    ``st_posicao_mercado`` compares the exact mean percentage gap with +-5:
    above 5 is ``caro``, below -5 ``barato``, otherwise ``competitivo``.
    """
    agg = comparison.groupBy(*MARKET_KEYS).agg(
        F.count(F.lit(1)).alias("qt_concorrentes"),
        F.sum("vl_preco_concorrente").alias("_soma_preco"),
        F.min("vl_preco_concorrente").alias("_min"),
        F.max("vl_preco_concorrente").alias("_max"),
        F.sum("vl_pct_diferenca").alias("_soma_pct"),
        F.count_if("flg_mais_caro").alias("qt_concorrentes_mais_baratos"),
    )
    n = F.col("qt_concorrentes")
    pct_sum = F.col("_soma_pct")
    return agg.select(
        *MARKET_KEYS,
        "qt_concorrentes",
        round_money(exact_mean(F.col("_soma_preco"), n)).alias("vl_preco_medio_mercado"),
        round_money(F.col("_min")).alias("vl_preco_minimo_mercado"),
        round_money(F.col("_max")).alias("vl_preco_maximo_mercado"),
        round_money(exact_mean(pct_sum, n)).alias("vl_pct_diferenca_media"),
        F.col("qt_concorrentes_mais_baratos").cast("long").alias("qt_concorrentes_mais_baratos"),
        position_label(pct_sum, n).alias("st_posicao_mercado"),
    )


def product_dimension(products: DataFrame, position: DataFrame) -> DataFrame:
    """Every product row with its market measures (null when never quoted)."""
    measures = position.select("id_produto", *MARKET_MEASURES)
    return products.join(measures, "id_produto", "left").select(
        "id_produto", "nm_produto", "cd_categoria", "nm_marca", "vl_preco_atual", "dt_criacao",
        *MARKET_MEASURES,
    )


def customer_dimension(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers with lifetime orders, revenue, mean sale and purchase span.

    Sales are totalled per customer id before the join, so the walk-in
    customer's many sales never form a skewed join key.
    """
    per_customer = sales.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("vl_receita").alias("_receita"),
        F.min("dt_venda").alias("_primeira"),
        F.max("dt_venda").alias("_ultima"),
    )
    joined = customers.select(*CUSTOMER_KEYS).join(per_customer, "id_cliente", "left")
    agg = joined.groupBy(*CUSTOMER_KEYS).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("qt_pedidos"),
        F.sum("_receita").cast(REVENUE).alias("vl_receita_total"),
        ratio(F.sum("_receita"), F.sum("_n")).alias("vl_ticket_medio"),
        F.min("_primeira").alias("dt_primeira_compra"),
        F.max("_ultima").alias("dt_ultima_compra"),
    )
    return agg.withColumn(
        "nr_dias_relacionamento", F.col("dt_ultima_compra") - F.col("dt_primeira_compra")
    )


def calendar_range(spark: SparkSession, start: _dt.date, end_exclusive: _dt.date) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end_exclusive``."""
    bounds = spark.range(1).select(
        F.lit(start).alias("_ini"), F.date_sub(F.lit(end_exclusive), 1).alias("_fim")
    )
    return _calendar_from_bounds(bounds)


def _calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    days = bounds.where(F.col("_ini") <= F.col("_fim")).select(
        F.explode(F.sequence("_ini", "_fim", F.expr("INTERVAL 1 DAY"))).alias("_d")
    )
    return days.select(*calendar_columns(F.col("_d")))


def calendar_dimension(
    sales: DataFrame, start: _dt.date = CALENDAR_START, end_exclusive: _dt.date = CALENDAR_END
) -> DataFrame:
    """Calendar over the fixed range, widened to cover every sale date.

    Sale dates are the date part of ``dt_venda``; only their minimum and
    maximum are needed, so the sales scan reduces to two values.
    """
    d = F.to_date("dt_venda")
    bounds = sales.agg(F.min(d).alias("_min"), F.max(d).alias("_max")).select(
        F.least(F.lit(start), F.col("_min")).alias("_ini"),
        F.greatest(F.date_sub(F.lit(end_exclusive), 1), F.col("_max")).alias("_fim"),
    )
    return _calendar_from_bounds(bounds)


__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "ROUNDED",
    "calendar_dimension",
    "calendar_range",
    "category_revenue_share",
    "category_totals",
    "channel_daily_revenue",
    "customer_dimension",
    "market_position",
    "price_comparison",
    "product_dimension",
    "product_revenue_ranking",
    "sales_by_product",
]
