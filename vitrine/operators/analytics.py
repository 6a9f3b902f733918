"""Reports built on the conformed tables and the marts.

They answer the business questions behind the marts: which channels,
categories and products earn most, where our prices sit against the
market, how customers buy over time, and whether revenue reconciles across
the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import month_start
from vitrine.functions.money import REVENUE, ratio, revenue, share_percent
from vitrine.operators import marts as M
from vitrine.operators.ranking import top_k_within


def _default_calendar(sales: DataFrame) -> DataFrame:
    """The fixed-range calendar: 1,094 rows, a proven bound, so it may be broadcast."""
    return F.broadcast(M.calendar_range(sales.sparkSession, M.CALENDAR_START, M.CALENDAR_END))


def sales_fact_wide(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale with its product, customer and calendar attributes.

    Left joins keep every sale; a sale matching k product rows and m customer
    rows gives k x m rows. Sales is the preserved side of each outer join, so
    adaptive execution may split a hot product or customer key.
    """
    cal = _default_calendar(sales).select("dt_data", "nr_ano", "nr_mes", "flg_fim_de_semana")
    prod = products.select("id_produto", "nm_produto", "cd_categoria", "nm_marca")
    cust = customers.select("id_cliente", "nm_cliente", "sg_estado")
    joined = (
        sales.join(prod, "id_produto", "left")
        .join(cust, "id_cliente", "left")
        .join(cal, F.to_date(sales["dt_venda"]) == cal["dt_data"], "left")
    )
    return joined.select(
        "id_venda", "dt_venda", "cd_canal", "qt_itens", "vl_preco_unitario", "vl_receita",
        "id_produto", "nm_produto", "cd_categoria", "nm_marca",
        "id_cliente", "nm_cliente", "sg_estado",
        "dt_data", "nr_ano", "nr_mes", "flg_fim_de_semana",
    )


def category_performance(share: DataFrame, position: DataFrame) -> DataFrame:
    """Category revenue and share with counts of dear, cheap and competitive products."""
    st = F.col("st_posicao_mercado")
    counts = position.groupBy(F.col("cd_categoria").alias("_cat")).agg(
        F.count_if(st == "caro").cast("long").alias("qt_caro"),
        F.count_if(st == "barato").cast("long").alias("qt_barato"),
        F.count_if(st == "competitivo").cast("long").alias("qt_competitivo"),
    )
    joined = share.join(counts, share["cd_categoria"].eqNullSafe(counts["_cat"]), "left")
    return joined.select(
        "cd_categoria", "qt_vendas", "vl_receita", "vl_pct_participacao",
        "qt_caro", "qt_barato", "qt_competitivo",
    ).orderBy(F.col("vl_receita").desc_nulls_first())


def customer_channel_monthly_ticket(sales: DataFrame) -> DataFrame:
    """Sales, revenue and mean sale value per customer, channel and month."""
    return (
        sales.groupBy("id_cliente", "cd_canal", month_start("dt_venda").alias("dt_mes"))
        .agg(
            F.count(F.lit(1)).alias("qt_vendas"),
            F.sum("vl_receita").cast(REVENUE).alias("vl_receita"),
        )
        .withColumn("vl_ticket_medio", ratio(F.col("vl_receita"), F.col("qt_vendas")))
    )


def channel_comparison_by_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Online and store revenue side by side per month, category and product.

    Sales are totalled per product and month before joining the products.
    """
    canal = F.col("cd_canal")
    per_product_month = sales.groupBy("id_produto", month_start("dt_venda").alias("dt_mes")).agg(
        F.sum(F.when(canal == "ecommerce", F.col("vl_receita"))).alias("_ecom"),
        F.sum(F.when(canal == "loja_fisica", F.col("vl_receita"))).alias("_loja"),
        F.sum("vl_receita").alias("_total"),
    )
    joined = products.select("id_produto", "cd_categoria").join(per_product_month, "id_produto")
    return joined.groupBy("dt_mes", "cd_categoria", "id_produto").agg(
        F.sum("_ecom").cast(REVENUE).alias("vl_receita_ecommerce"),
        F.sum("_loja").cast(REVENUE).alias("vl_receita_loja_fisica"),
        F.sum("_total").cast(REVENUE).alias("vl_receita_total"),
    )


def overpriced_products_sales(dimension: DataFrame, ranking: DataFrame) -> DataFrame:
    """Products priced above the market (``caro``) with their sales and rank."""
    dear = dimension.where(F.col("st_posicao_mercado") == "caro").select(
        "id_produto", "nm_produto", "vl_preco_atual", "vl_preco_medio_mercado", "vl_pct_diferenca_media"
    )
    sold = ranking.select("id_produto", "qt_vendas", "vl_receita", "nr_rank_receita")
    return dear.join(sold, "id_produto", "left")


def revenue_reconciliation(
    sales: DataFrame,
    channel: DataFrame,
    ranking: DataFrame,
    share: DataFrame,
    customer: DataFrame,
) -> DataFrame:
    """Total revenue of the sales table and of each revenue mart, side by side.

    ``vl_diferenca`` is each source's revenue minus the sales table's; it is
    non-zero only through unknown keys and repeated dimension rows.
    """

    def total(df: DataFrame, name: str, count_col: str | None, rev_col: str) -> DataFrame:
        n = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
        return df.agg(
            F.lit(name).alias("nm_fonte"),
            n.cast("long").alias("qt_vendas"),
            F.sum(rev_col).cast(REVENUE).alias("vl_receita"),
        )

    parts = [
        total(sales, "vendas", None, "vl_receita"),
        total(channel, "channel_daily_revenue", "qt_vendas", "vl_receita"),
        total(ranking, "product_revenue_ranking", "qt_vendas", "vl_receita"),
        total(share, "category_revenue_share", "qt_vendas", "vl_receita"),
        total(customer, "customer_dimension", "qt_pedidos", "vl_receita_total"),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    # Five rows: a window without partitioning is a fixed, tiny single task.
    base = F.max(F.when(F.col("nm_fonte") == "vendas", F.col("vl_receita"))).over(Window.partitionBy())
    return union.withColumn("vl_diferenca", (F.col("vl_receita") - base).cast(REVENUE))


def competitor_undercut_summary(comparison: DataFrame) -> DataFrame:
    """Per competitor: quotes, products quoted, quotes below our price, mean gap."""
    return comparison.groupBy("nm_concorrente").agg(
        F.count(F.lit(1)).alias("qt_cotacoes"),
        F.countDistinct("id_produto").alias("qt_produtos"),
        F.count_if("flg_mais_caro").cast("long").alias("qt_mais_barato"),
        ratio(F.sum("vl_pct_diferenca"), F.count("vl_pct_diferenca")).alias("vl_pct_diferenca_media"),
    )


def top_products_per_category(ranking: DataFrame, k: int = 10) -> DataFrame:
    """Products ranked by revenue within their category, rank at most ``k`` (ties kept)."""
    ranked = top_k_within(ranking, "cd_categoria", "vl_receita", "nr_rank_categoria", k)
    return ranked.select(
        "cd_categoria", "id_produto", "nm_produto", "vl_preco_atual", "vl_receita", "nr_rank_categoria"
    )


def weekend_channel_revenue(channel: DataFrame) -> DataFrame:
    """Revenue per channel on weekends against weekdays (null: outside the calendar)."""
    cal = _default_calendar(channel).select("dt_data", "flg_fim_de_semana")
    joined = channel.join(cal, channel["dt_venda"] == cal["dt_data"], "left")
    return (
        joined.groupBy("cd_canal", "flg_fim_de_semana")
        .agg(
            F.sum("qt_vendas").cast("long").alias("qt_vendas"),
            F.sum("vl_receita").cast(REVENUE).alias("vl_receita"),
        )
        .withColumn("vl_ticket_medio", ratio(F.col("vl_receita"), F.col("qt_vendas")))
    )


def customer_first_purchase_cohorts(sales: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase: active customers and revenue per later month.

    Sales are first reduced to one row per customer and month, so the window
    that finds each customer's first month sees at most one row per month
    for even the busiest customer.
    """
    per_month = sales.groupBy("id_cliente", month_start("dt_venda").alias("dt_mes")).agg(
        F.sum("vl_receita").alias("_receita")
    )
    first = F.min("dt_mes").over(Window.partitionBy("id_cliente"))
    with_cohort = per_month.withColumn("dt_coorte", first)
    months = (F.year("dt_mes") - F.year("dt_coorte")) * 12 + (F.month("dt_mes") - F.month("dt_coorte"))
    return (
        with_cohort.groupBy("dt_coorte", "dt_mes")
        .agg(
            F.count(F.lit(1)).alias("qt_clientes"),
            F.sum("_receita").cast(REVENUE).alias("vl_receita"),
        )
        .select("dt_coorte", "dt_mes", months.cast("int").alias("nr_meses"), "qt_clientes", "vl_receita")
    )


def orphan_sales_impact(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose customer or product is unknown, and the revenue they carry.

    Sales are first totalled per customer id and per product id (map-side
    partial aggregation), so only one row per key meets the anti-join with
    the dimension's keys; the number of orphan ids is then a plain count.
    """
    total = sales.select(F.sum("vl_receita")).scalar()
    zero = F.lit(0).cast(REVENUE)

    def kind(name: str, key: str, dimension: DataFrame) -> DataFrame:
        per_key = sales.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum("vl_receita").alias("_r"))
        known = dimension.select(key).where(F.col(key).isNotNull())
        orphans = per_key.where(F.col(key).isNotNull()).join(known, key, "left_anti")
        return orphans.agg(
            F.lit(name).alias("tp_orfao"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("qt_vendas"),
            F.count(F.lit(1)).cast("long").alias("qt_ids"),
            F.coalesce(F.sum("_r"), zero).cast(REVENUE).alias("vl_receita"),
        )

    rows = kind("cliente", "id_cliente", customers).unionByName(kind("produto", "id_produto", products))
    pct = F.try_divide(F.lit(100.0) * F.col("vl_receita").cast("double"), total.cast("double"))
    return rows.withColumn("vl_pct_receita", F.coalesce(pct, F.lit(0.0)))


def duplicate_sale_ids(raw_sales: DataFrame) -> DataFrame:
    """Sale ids delivered more than once, and whether the copies disagree.

    Works on the delivered (unconformed) sales. Identical rows are grouped
    first (grouping compares nulls as equal), so each distinct version of a
    sale becomes one row with its count; grouping those by ``id_venda``
    gives the rows and versions per id without a distinct aggregate.
    """
    cols = ["id_venda", "data_venda", "id_cliente", "id_produto", "canal_venda", "quantidade", "preco_unitario"]
    versions = raw_sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    agg = versions.groupBy("id_venda").agg(
        F.sum("_n").alias("qt_linhas"),
        F.count(F.lit(1)).alias("qt_versoes"),
        F.max(revenue("quantidade", "preco_unitario")).alias("_receita"),
    )
    return agg.where(F.col("qt_linhas") > 1).select(
        "id_venda",
        F.col("qt_linhas").cast("long").alias("qt_linhas"),
        "qt_versoes",
        (F.col("qt_versoes") > 1).alias("flg_conflito"),
        F.when(F.col("qt_versoes") == 1, (F.col("qt_linhas") - 1) * F.col("_receita"))
        .cast(REVENUE)
        .alias("vl_receita_excedente"),
    )


__all__ = [
    "category_performance",
    "channel_comparison_by_month",
    "competitor_undercut_summary",
    "customer_channel_monthly_ticket",
    "customer_first_purchase_cohorts",
    "duplicate_sale_ids",
    "orphan_sales_impact",
    "overpriced_products_sales",
    "revenue_reconciliation",
    "sales_fact_wide",
    "share_percent",
    "top_products_per_category",
    "weekend_channel_revenue",
]


def returns_by_category_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Returns (negative quantities) against sales per month and category.

    Sales are totalled per product and month first, then joined to the
    products (a repeated product row counts its sales again; unknown products
    drop). ``vl_taxa_devolucao`` is units returned over units sold, null
    when nothing was sold.
    """
    q, rev = F.col("qt_itens"), F.col("vl_receita")
    per_product = sales.groupBy("id_produto", month_start("dt_venda").alias("dt_mes")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(q < 0).alias("_dev"),
        F.sum(F.when(q > 0, q)).alias("_vend"),
        F.sum(F.when(q < 0, -q)).alias("_itens_dev"),
        F.sum(F.when(q > 0, rev)).alias("_bruta"),
        F.sum(F.when(q < 0, -rev)).alias("_estorno"),
    )
    joined = products.select("id_produto", "cd_categoria").join(per_product, "id_produto")
    agg = joined.groupBy("dt_mes", "cd_categoria").agg(
        F.sum("_n").cast("long").alias("qt_vendas"),
        F.sum("_dev").cast("long").alias("qt_devolucoes"),
        F.coalesce(F.sum("_vend"), F.lit(0)).cast("long").alias("qt_itens_vendidos"),
        F.coalesce(F.sum("_itens_dev"), F.lit(0)).cast("long").alias("qt_itens_devolvidos"),
        F.coalesce(F.sum("_bruta"), F.lit(0)).cast(REVENUE).alias("vl_receita_bruta"),
        F.coalesce(F.sum("_estorno"), F.lit(0)).cast(REVENUE).alias("vl_estorno"),
    )
    return agg.withColumn(
        "vl_taxa_devolucao",
        F.when(F.col("qt_itens_vendidos") > 0, F.col("qt_itens_devolvidos") / F.col("qt_itens_vendidos")),
    )
