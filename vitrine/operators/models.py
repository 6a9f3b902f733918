"""Statistical models over the conformed sales.

* Price elasticity per category: the least-squares slope of log units on
  the log of the paid price relative to the current price, with Spark's
  ``regr_slope`` (one-pass, mergeable moments).
* Customer segments: k-means (Spark ML) on standardised recency, frequency
  and spend of each customer's purchases.
* Daily revenue forecast per channel: a linear trend plus day-of-week
  effects, fitted by least squares per channel. Each channel's series has
  one row per day, so its size is bounded by the calendar, not by sales.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import REVENUE


def price_elasticity_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``cd_categoria, qt_obs, vl_elasticidade`` (null when the price ratio never varies)."""
    joined = sales.select("id_produto", "qt_itens", "vl_preco_unitario").join(
        products.select("id_produto", "cd_categoria", "vl_preco_atual"), "id_produto"
    )
    used = joined.where(
        (F.col("qt_itens") > 0) & (F.col("vl_preco_unitario") > 0) & (F.col("vl_preco_atual") > 0)
    )
    x = F.ln(F.col("vl_preco_unitario").cast("double") / F.col("vl_preco_atual").cast("double"))
    y = F.ln(F.col("qt_itens").cast("double"))
    return used.groupBy("cd_categoria").agg(
        F.count(F.lit(1)).alias("qt_obs"), F.regr_slope(y, x).alias("vl_elasticidade")
    )


def customer_rfm(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency (days before the last sale in the data), frequency and spend per known customer."""
    per_customer = sales.groupBy("id_cliente").agg(
        F.max("dt_venda").alias("_ultima"),
        F.count(F.lit(1)).alias("qt_compras"),
        F.sum("vl_receita").cast(REVENUE).alias("vl_gasto"),
    )
    last_sale = sales.select(F.max("dt_venda")).scalar()
    known = customers.select("id_cliente").distinct()
    return per_customer.join(known, "id_cliente").select(
        "id_cliente",
        F.datediff(F.to_date(last_sale), F.to_date("_ultima")).cast("int").alias("nr_recencia_dias"),
        "qt_compras",
        "vl_gasto",
    )


def customer_segments_kmeans(sales: DataFrame, customers: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """``id_cliente, nr_recencia_dias, qt_compras, vl_gasto, nr_segmento``.

    Features are recency, log(1 + purchases) and log(1 + spend, floored at
    0), scaled to unit variance. Segments are numbered 1..k by descending
    mean spend of their centre, so the numbering does not depend on the
    order k-means found them in.
    """
    rfm = customer_rfm(sales, customers)
    feats = rfm.select(
        "*",
        F.col("nr_recencia_dias").cast("double").alias("_r"),
        F.log1p(F.col("qt_compras").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("vl_gasto").cast("double"), F.lit(0.0))).alias("_m"),
    )
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="_c", maxIter=50).fit(scaled)
    centres = model.clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: -float(centres[i][2]))
    relabel = F.create_map(*[x for rank, i in enumerate(order, 1) for x in (F.lit(i), F.lit(rank))])
    return model.transform(scaled).select(
        "id_cliente", "nr_recencia_dias", "qt_compras", "vl_gasto",
        F.element_at(relabel, F.col("_c")).cast("int").alias("nr_segmento"),
    )


_FORECAST_SCHEMA = (
    "cd_canal string, dt_previsao date, vl_receita_prevista double, "
    "vl_limite_inferior double, vl_limite_superior double"
)


def _fit_and_forecast(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt_venda")
        days = pd.to_datetime(pdf["dt_venda"])
        t0 = days.iloc[0]
        t = ((days - t0).dt.days).to_numpy(dtype=float)
        dow = days.dt.dayofweek.to_numpy()
        y = pdf["vl_receita"].astype(float).to_numpy()

        def design(tt: np.ndarray, dd: np.ndarray) -> np.ndarray:
            return np.column_stack([tt / 28] + [(dd == d).astype(float) for d in range(7)])

        X = design(t, dow)
        centre, mean = X.mean(axis=0), y.mean()
        # Every effect is drawn towards zero as if by one more day that shows none.
        inner = (X - centre).T @ (X - centre) + np.eye(X.shape[1])
        beta = np.linalg.solve(inner, (X - centre).T @ (y - mean))
        resid = y - mean - (X - centre) @ beta
        sigma = float(np.sqrt(np.sum(resid**2) / max(len(y) - X.shape[1], 1)))
        last = days.iloc[-1]
        future = pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D")
        tf = ((future - t0).days).to_numpy(dtype=float)
        pred = mean + (design(tf, future.dayofweek.to_numpy()) - centre) @ beta
        return pd.DataFrame(
            {
                "cd_canal": pdf["cd_canal"].iloc[0],
                "dt_previsao": [d.date() for d in future],
                "vl_receita_prevista": pred,
                "vl_limite_inferior": pred - 1.96 * sigma,
                "vl_limite_superior": pred + 1.96 * sigma,
            }
        )

    return fit


def daily_revenue_forecast(daily: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast the next ``horizon`` days of revenue per channel from its daily totals.

    ``daily`` has one row per channel and day (``cd_canal, dt_venda,
    vl_receita``). The trend and the weekdays' effects are fitted with a penalty that
    fades as days add up, so a short history is forecast by about its mean. The interval is +-1.96 residual standard deviations.
    """
    series = daily.select("cd_canal", "dt_venda", F.col("vl_receita").cast("double").alias("vl_receita"))
    return series.groupBy("cd_canal").applyInPandas(_fit_and_forecast(horizon), _FORECAST_SCHEMA)


def backtest_split(daily: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    """Split a daily series per channel into training days and the last ``holdout_days`` days."""
    last = F.max("dt_venda").over(Window.partitionBy("cd_canal"))
    marked = daily.withColumn("_limite", F.date_sub(last, holdout_days))
    train = marked.where(F.col("dt_venda") <= F.col("_limite")).drop("_limite")
    test = marked.where(F.col("dt_venda") > F.col("_limite")).drop("_limite")
    return train, test


__all__ = [
    "backtest_split",
    "customer_rfm",
    "customer_segments_kmeans",
    "daily_revenue_forecast",
    "price_elasticity_by_category",
]
