"""Publishing the silver, gold and BI layers, and the full mart refresh.

Silver objects are persistent views over the bronze tables, defined by the
same SQL expression lists the DataFrame conformers use. Gold and BI objects
are tables, each rebuilt in full from the published versions of its
inputs, in dependency order:

    bronze_*                  -> silver_* (views)
    silver_vendas             -> gold_preco_por_canal
    silver_vendas + produtos  -> gold_ranking_produtos, gold_receita_por_categoria
    silver_competidores + ... -> gold_competidores -> gold_bi_competidores
    silver_produtos + bi_comp -> gold_bi_produtos
    silver_clientes + vendas  -> gold_bi_clientes
    silver_vendas             -> gold_bi_calendario

The refresh then runs the declared data checks over the published objects
and stores their report; a failing check is reported and never stops the
refresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import conform as C
from vitrine.operators import contracts as K
from vitrine.operators import marts as M
from vitrine.operators import quality as Q
from vitrine.sources import bronze as B
from vitrine.session import stored

LAYERS = {"bronze": "bronze", "silver": "silver", "gold": "gold", "gold_bi": "gold_bi", "checks": "dq"}


def _q(db: str, name: str) -> str:
    return f"`{db}`.`{name}`"


def ensure_bronze_tables(spark: SparkSession, bronze: str = "bronze") -> None:
    """Create an empty bronze table for any contracted dataset never loaded."""
    B.ensure_namespace(spark, bronze)
    for dataset in K.CONTRACTS:
        if not spark.catalog.tableExists(f"{bronze}.bronze_{dataset}"):
            empty = spark.createDataFrame([], K.contract_schema(dataset))
            B.load_table(empty, f"bronze_{dataset}", bronze, "replace")


def publish_silver(spark: SparkSession, layers: dict = LAYERS) -> list[str]:
    B.ensure_namespace(spark, layers["silver"])
    names = []
    for view, (dataset, definition) in C.SILVER_VIEWS.items():
        source = _q(layers["bronze"], f"bronze_{dataset}")
        B.save_view(spark, layers["silver"], view, C.view_sql(definition, source))
        names.append(view)
    return names


def build_marts(silver: dict[str, DataFrame], save: Callable[[DataFrame, str, str], DataFrame]) -> None:
    """Build the eight marts in dependency order.

    ``save`` takes a mart, its layer and its name, stores it and returns it as stored.
    """
    sales, products, customers = (silver[f"silver_{name}"] for name in ("vendas", "produtos", "clientes"))
    save(M.channel_daily_revenue(sales), "gold", "gold_preco_por_canal")
    save(M.product_revenue_ranking(sales, products), "gold", "gold_ranking_produtos")
    save(M.category_revenue_share(sales, products), "gold", "gold_receita_por_categoria")
    comparison = save(M.price_comparison(silver["silver_competidores"], products), "gold", "gold_competidores")
    position = save(M.market_position(comparison), "gold_bi", "gold_bi_competidores")
    save(M.product_dimension(products, position), "gold_bi", "gold_bi_produtos")
    save(M.customer_dimension(customers, sales), "gold_bi", "gold_bi_clientes")
    save(M.calendar_dimension(sales.select("dt_venda")), "gold_bi", "gold_bi_calendario")


def publish_marts(spark: SparkSession, layers: dict = LAYERS) -> None:
    """Rebuild the eight mart tables from the published silver views."""
    silver = {view: spark.table(_q(layers["silver"], view)) for view in C.SILVER_VIEWS}
    build_marts(silver, lambda mart, layer, name: spark.table(B.save_table(mart, layers[layer], name)))


GOLD_TABLES = ["gold_preco_por_canal", "gold_ranking_produtos", "gold_receita_por_categoria", "gold_competidores"]
BI_TABLES = ["gold_bi_competidores", "gold_bi_produtos", "gold_bi_clientes", "gold_bi_calendario"]


def published_objects(spark: SparkSession, layers: dict = LAYERS) -> dict[str, DataFrame]:
    objs = {v: spark.table(_q(layers["silver"], v)) for v in C.SILVER_VIEWS}
    objs.update({t: spark.table(_q(layers["gold"], t)) for t in GOLD_TABLES})
    objs.update({t: spark.table(_q(layers["gold_bi"], t)) for t in BI_TABLES})
    return objs


def object_counts(spark: SparkSession, layers: dict = LAYERS) -> DataFrame:
    """One row per published object: ``nm_schema, nm_objeto, qt_linhas``."""
    parts = []
    for layer, names in (("silver", list(C.SILVER_VIEWS)), ("gold", GOLD_TABLES), ("gold_bi", BI_TABLES)):
        db = layers[layer]
        for name in names:
            parts.append(
                spark.table(_q(db, name)).agg(F.count(F.lit(1)).alias("qt_linhas")).select(
                    F.lit(db).alias("nm_schema"), F.lit(name).alias("nm_objeto"), "qt_linhas"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_layers(spark: SparkSession, layers: dict = LAYERS) -> DataFrame:
    """Publish silver views and mart tables over the bronze tables; return row counts.

    The counts are stored, so they stay readable when bronze is loaded anew.
    """
    ensure_bronze_tables(spark, layers["bronze"])
    publish_silver(spark, layers)
    publish_marts(spark, layers)
    return stored(object_counts(spark, layers), "object-counts")


def mart_refresh(spark: SparkSession, layers: dict = LAYERS, suite: Q.Suite | None = None) -> DataFrame:
    """Full rebuild of the twelve objects, then the data checks; returns row counts.

    The check report is stored as ``<checks>.check_suite`` and never stops
    the refresh.
    """
    counts = publish_layers(spark, layers)
    report = Q.run_suite(published_objects(spark, layers), suite or Q.declared_suite())
    B.ensure_namespace(spark, layers["checks"])
    B.save_table(report, layers["checks"], "check_suite")
    return counts


def check_report(spark: SparkSession, layers: dict = LAYERS) -> DataFrame:
    return spark.table(_q(layers["checks"], "check_suite"))
