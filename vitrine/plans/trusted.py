"""Splitting sales into a trusted table and a quarantine.

Channel names that are accepted ones misspelt are put right and repeated rows become one.
What then fails a declared check of the sales goes to the quarantine with its reasons; the
rest is the trusted table, in which no sale id occurs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators import quality as Q
from vitrine.session import discard, stored
from vitrine.sources import bronze as B

CHANNEL = ("silver_vendas", "cd_canal")
TRUSTED, QUARANTINE = "vendas_confiaveis", "vendas_quarentena"


def mend_channels(sales: DataFrame, accepted: list[str]) -> DataFrame:
    """``sales`` with each misspelt channel replaced by the accepted one it most likely means."""
    rejected = Q.rejected_values(sales, *CHANNEL, accepted)
    meant = Q.label_variant_report(rejected, {CHANNEL: accepted}).where("tx_sugestao IS NOT NULL")
    meant = meant.select(F.col("tx_valor").alias("cd_canal"), "tx_sugestao")
    # One row per misspelling: a shuffle by channel would leave all sales to a few tasks.
    mended = sales.join(F.broadcast(meant), "cd_canal", "left")
    return mended.withColumn("cd_canal", F.coalesce("tx_sugestao", "cd_canal")).select(*sales.columns)


def _unknown(sales: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """The distinct keys of ``sales`` that ``parents`` lacks."""
    return sales.select(key).distinct().join(parents.select(key), key, "left_anti")


def judge_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame, accepted: list[str] | None = None
) -> DataFrame:
    """Each distinct sale row with ``tx_motivos``: the checks it fails, joined by commas, or null.

    Conflicting versions of a sale all fail ``unique``, since none is known to be right.
    Keys are looked up once each, not once per sale, so a popular customer costs nothing.
    """
    accepted = accepted or Q.SILVER_ACCEPTED[CHANNEL]
    # Both the distinct rows and the versions of a sale group within its id: one shuffle.
    rows = mend_channels(sales, accepted).repartition("id_venda").distinct()
    versions = F.count("id_venda").over(Window.partitionBy("id_venda"))
    rows = rows.withColumn("_versoes", versions)
    for key, parents in (("id_cliente", customers), ("id_produto", products)):
        unknown = _unknown(sales, key, parents).withColumn(f"_sem_{key}", F.lit(True))
        rows = rows.join(unknown, key, "left")
    empty = F.lit(False)
    for name in sales.columns:
        if name != "dt_venda":
            empty |= F.col(name).isNull()
    reasons = F.concat_ws(
        ",",
        F.when(empty, "not_null"),
        F.when(F.col("_versoes") > 1, "unique"),
        F.when(~F.col("cd_canal").isin(accepted), "accepted_values"),
        F.when(F.col("_sem_id_cliente") | F.col("_sem_id_produto"), "relationships"),
    )
    return rows.select(*sales.columns, F.when(reasons != "", reasons).alias("tx_motivos"))


def load_trusted_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    database: str = "silver",
    accepted: list[str] | None = None,
) -> tuple[str, str]:
    """Replace the trusted and the quarantine table; returns their names. All inputs are conformed."""
    judged = stored(judge_sales(sales, customers, products, accepted), "judged-sales")
    trusted = B.save_table(judged.where("tx_motivos IS NULL").drop("tx_motivos"), database, TRUSTED)
    quarantine = B.save_table(judged.where("tx_motivos IS NOT NULL"), database, QUARANTINE)
    discard(judged)
    return trusted, quarantine
