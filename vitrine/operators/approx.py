"""Approximate answers with stated error bounds.

* Distinct customers per channel and month: an HLL sketch per group
  (``hll_sketch_agg``, log2 K = 14: relative standard error about 0.8%,
  and exact counts while a group holds few distinct values). Sketches merge
  map-side, so a hot group costs one sketch per task.
* Median quote per product: ``percentile_approx`` with accuracy 10,000,
  whose rank error is at most n / 10,000.
* Products selling the most units: a weighted Misra-Gries summary per
  partition (at most ``k`` counters, never over-counting, under-counting by
  at most the partition's units / (k + 1)); partition summaries are summed
  per product, so the total under-count stays below U / (k + 1).
* Category revenue from a Bernoulli sample of sales: the Horvitz-Thompson
  estimate with its standard error and a 95% interval.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import month_start

HLL_LG_K = 14


def approx_distinct_customers_by_channel_month(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``cd_canal, dt_mes, qt_clientes_aprox``: estimated distinct buying customers."""
    return sales.groupBy("cd_canal", month_start("dt_venda").alias("dt_mes")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", lg_k)).cast("double").alias("qt_clientes_aprox")
    )


def approx_quote_price_median(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``id_produto, qt_cotacoes, vl_mediana_aprox`` over every quote, repeats counted."""
    return quotes.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("qt_cotacoes"),
        F.percentile_approx("vl_preco_concorrente", 0.5, accuracy).cast("double").alias("vl_mediana_aprox"),
    )


_SUMMARY_SCHEMA = "id_produto string, qt long, total boolean"


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        units = 0
        for pdf in batches:
            pdf = pdf[pdf["qt_itens"] > 0]
            if pdf.empty:
                continue
            units += int(pdf["qt_itens"].sum())
            counters = counters.add(pdf.groupby("id_produto")["qt_itens"].sum(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"id_produto": counters.index.astype(object), "qt": counters.values, "total": False})
        yield pd.concat(
            [out, pd.DataFrame({"id_produto": [None], "qt": [units], "total": [True]})], ignore_index=True
        )

    return summarise


def approx_top_products_by_units(sales: DataFrame, support: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """``id_produto, qt_itens_aprox`` for products whose positive units may reach ``support`` of all.

    Every product at or above ``support`` x U appears, none below
    (``support`` - ``epsilon``) x U does, and each estimate lies between
    exact - ``epsilon`` x U and exact (U = all positive units).
    """
    k = int(2 / epsilon)
    parts = sales.select("id_produto", "qt_itens").mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)
    units = parts.where("total").agg(F.sum("qt")).scalar()
    merged = parts.where(~F.col("total")).groupBy("id_produto").agg(F.sum("qt").alias("qt_itens_aprox"))
    return merged.where(F.col("qt_itens_aprox") >= F.lit(support - epsilon) * units).select(
        "id_produto", F.col("qt_itens_aprox").cast("long").alias("qt_itens_aprox")
    )


def sampled_category_revenue(
    sales: DataFrame, products: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Revenue per category estimated from a Bernoulli sample of sales.

    Each sale is kept with probability ``fraction``. A sale whose product has
    m rows in a category adds m x revenue to it, as in the exact report. For
    each category: the sampled sales, the estimate sum / fraction, its
    standard error sqrt((1 - fraction) / fraction^2 x sum of squares) and a
    normal 95% interval.
    """
    sample = sales.sample(withReplacement=False, fraction=fraction, seed=seed)
    y = F.col("vl_receita").cast("double")
    per_product = sample.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_s"), F.sum(y * y).alias("_s2")
    )
    copies = products.groupBy("id_produto", "cd_categoria").agg(F.count(F.lit(1)).alias("_m"))
    joined = copies.join(per_product, "id_produto")
    f = float(fraction)
    agg = joined.groupBy("cd_categoria").agg(
        F.sum(F.col("_m") * F.col("_n")).alias("qt_vendas_amostra"),
        (F.sum(F.col("_m") * F.col("_s")) / f).alias("vl_receita_estimada"),
        F.sqrt(F.sum(F.col("_m") * F.col("_m") * F.col("_s2")) * ((1 - f) / (f * f))).alias("vl_erro_padrao"),
    )
    return agg.select(
        "cd_categoria",
        F.col("qt_vendas_amostra").cast("long"),
        "vl_receita_estimada",
        "vl_erro_padrao",
        (F.col("vl_receita_estimada") - 1.96 * F.col("vl_erro_padrao")).alias("vl_ic95_inferior"),
        (F.col("vl_receita_estimada") + 1.96 * F.col("vl_erro_padrao")).alias("vl_ic95_superior"),
        F.lit(f).alias("pc_amostra"),
    )
