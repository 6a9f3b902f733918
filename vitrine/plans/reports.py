"""Batch reports over a folder of accepted datasets.

Each function takes a session and the folder holding ``clientes``,
``produtos``, ``vendas`` and ``preco_competidores`` (one Parquet table each)
and returns a lazy DataFrame. They compose the silver conformers, the marts
and the reports, so a user can run any of them on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import analytics as A
from vitrine.operators import approx as X
from vitrine.operators import baskets as K
from vitrine.operators import conform as C
from vitrine.operators import marts as M
from vitrine.operators import models as ML
from vitrine.operators import prices as P
from vitrine.operators import quality as Q
from vitrine.plans import trusted as S
from vitrine.sources import tables as T


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_customers(T.customers(spark, root))


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_products(T.products(spark, root))


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_sales(T.sales(spark, root))


def silver_quotes(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_quotes(T.quotes(spark, root))


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four conformed tables under their silver view names."""
    return {
        "silver_clientes": silver_customers(spark, root),
        "silver_produtos": silver_products(spark, root),
        "silver_vendas": silver_sales(spark, root),
        "silver_competidores": silver_quotes(spark, root),
    }


# ------------------------------------------------------------------ marts


def channel_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return M.channel_daily_revenue(silver_sales(spark, root))


def product_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    return M.product_revenue_ranking(silver_sales(spark, root), silver_products(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return M.category_revenue_share(silver_sales(spark, root), silver_products(spark, root))


def price_comparison(spark: SparkSession, root: str) -> DataFrame:
    return M.price_comparison(silver_quotes(spark, root), silver_products(spark, root))


def market_position(spark: SparkSession, root: str) -> DataFrame:
    return M.market_position(price_comparison(spark, root))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.product_dimension(silver_products(spark, root), market_position(spark, root))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_dimension(silver_customers(spark, root), silver_sales(spark, root))


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.calendar_dimension(silver_sales(spark, root).select("dt_venda"))


def gold_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight marts under their published table names."""
    return {
        "gold_preco_por_canal": channel_daily_revenue(spark, root),
        "gold_ranking_produtos": product_revenue_ranking(spark, root),
        "gold_receita_por_categoria": category_revenue_share(spark, root),
        "gold_competidores": price_comparison(spark, root),
        "gold_bi_competidores": market_position(spark, root),
        "gold_bi_produtos": product_dimension(spark, root),
        "gold_bi_clientes": customer_dimension(spark, root),
        "gold_bi_calendario": calendar_dimension(spark, root),
    }


# ------------------------------------------------------------------ reports


def sales_fact_wide(spark: SparkSession, root: str) -> DataFrame:
    return A.sales_fact_wide(silver_sales(spark, root), silver_products(spark, root), silver_customers(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return A.category_performance(category_revenue_share(spark, root), market_position(spark, root))


def customer_channel_monthly_ticket(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_channel_monthly_ticket(silver_sales(spark, root))


def channel_comparison_by_month(spark: SparkSession, root: str) -> DataFrame:
    return A.channel_comparison_by_month(silver_sales(spark, root), silver_products(spark, root))


def overpriced_products_sales(spark: SparkSession, root: str) -> DataFrame:
    return A.overpriced_products_sales(product_dimension(spark, root), product_revenue_ranking(spark, root))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_reconciliation(
        silver_sales(spark, root),
        channel_daily_revenue(spark, root),
        product_revenue_ranking(spark, root),
        category_revenue_share(spark, root),
        customer_dimension(spark, root),
    )


def competitor_undercut_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.competitor_undercut_summary(price_comparison(spark, root))


def market_price_at_sale(spark: SparkSession, root: str) -> DataFrame:
    return P.market_price_at_sale(silver_sales(spark, root), silver_quotes(spark, root))


def demand_above_market(spark: SparkSession, root: str) -> DataFrame:
    return P.demand_above_market(silver_sales(spark, root), silver_products(spark, root), silver_quotes(spark, root))


def mistyped_quote_impact(spark: SparkSession, root: str) -> DataFrame:
    return P.mistyped_quote_impact(price_comparison(spark, root))


def trusted_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the trusted and the quarantine table of sales; read both back together."""
    sales, customers, products = silver_sales(spark, root), silver_customers(spark, root), silver_products(spark, root)
    trusted, quarantine = S.load_trusted_sales(sales, customers, products)
    return spark.table(quarantine).unionByName(spark.table(trusted), allowMissingColumns=True)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return A.top_products_per_category(product_revenue_ranking(spark, root))


def weekend_channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    return A.weekend_channel_revenue(channel_daily_revenue(spark, root))


def customer_first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_first_purchase_cohorts(silver_sales(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return K.products_bought_together(silver_sales(spark, root), silver_customers(spark, root))


def duplicate_sale_ids(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_sale_ids(T.sales(spark, root))


def orphan_sales_impact(spark: SparkSession, root: str) -> DataFrame:
    return A.orphan_sales_impact(silver_sales(spark, root), silver_customers(spark, root), silver_products(spark, root))


# ------------------------------------------------------------------ checks


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(silver_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(silver_tables(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_accepted_values(silver_tables(spark, root))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_relationships(silver_tables(spark, root))


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    tables = {**silver_tables(spark, root), **gold_tables(spark, root)}
    return Q.run_suite(tables, Q.declared_suite())


def label_variant_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.label_variant_report(check_accepted_values(spark, root))


# ------------------------------------------------------------------ estimates and models


def approx_distinct_customers_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct_customers_by_channel_month(silver_sales(spark, root))


def approx_quote_price_median(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_quote_price_median(silver_quotes(spark, root))


def approx_top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_top_products_by_units(silver_sales(spark, root))


def sampled_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return X.sampled_category_revenue(silver_sales(spark, root), silver_products(spark, root))


def price_elasticity_by_category(spark: SparkSession, root: str) -> DataFrame:
    return ML.price_elasticity_by_category(silver_sales(spark, root), silver_products(spark, root))


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return ML.customer_segments_kmeans(silver_sales(spark, root), silver_customers(spark, root))


def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ML.daily_revenue_forecast(channel_daily_revenue(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    sales, customers, products = silver_sales(spark, root), silver_customers(spark, root), silver_products(spark, root)
    return K.product_recommendations(sales, customers, products)


def returns_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    return A.returns_by_category_month(silver_sales(spark, root), silver_products(spark, root))
