"""What customers buy together, and what each of them is likely to buy next.

A basket is the set of products that one customer bought on one day. Anonymous counter sales
share one customer id, which stands for many people, so they form no baskets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import discard, stored

ANONYMOUS = ("CONSUMIDOR FINAL",)
NO_CATEGORY = ""

#: The weights that ``fit_habits`` compares: (repeat, prior).
HABITS = list(product((0.01, 0.1, 0.3, 0.6), (2.0, 10.0, 50.0, 250.0, 1000.0, 10000.0)))


def basket_items(sales: DataFrame, customers: DataFrame, anonymous: Sequence[str] = ANONYMOUS) -> DataFrame:
    """The distinct ``id_cliente, dt_compra, id_produto`` of purchases by known people; returns are left out."""
    nobody = customers.where(F.col("nm_cliente").isin(*anonymous)).select("id_cliente").distinct()
    bought = sales.where("qt_itens > 0").join(nobody, "id_cliente", "left_anti")
    return bought.select("id_cliente", F.to_date("dt_venda").alias("dt_compra"), "id_produto").distinct()


def products_bought_together(
    sales: DataFrame, customers: DataFrame, anonymous: Sequence[str] = ANONYMOUS
) -> DataFrame:
    """Every two products that share a basket, with how many they share and how far above chance that is.

    A lift of 1 is what independent purchases would give. Pairs are made inside baskets only, so
    their number follows from what single customers buy in a day, not from how popular a product is.
    """
    items = stored(basket_items(sales, customers, anonymous), "basket-items")
    basket = ["id_cliente", "dt_compra"]
    first, second = (items.withColumnRenamed("id_produto", f"id_produto_{side}") for side in "ab")
    pairs = first.join(second, basket).where("id_produto_a < id_produto_b")
    pairs = pairs.groupBy("id_produto_a", "id_produto_b").agg(F.count(F.lit(1)).alias("qt_cestas"))
    alone = items.groupBy("id_produto").agg(F.count(F.lit(1)).alias("qt"))
    for side in "ab":
        pairs = pairs.join(alone.toDF(f"id_produto_{side}", f"qt_cestas_{side}"), f"id_produto_{side}")
    baskets = items.select(*basket).distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    expected = F.col("qt_cestas_a").cast("double") * F.col("qt_cestas_b")
    return pairs.select(
        "id_produto_a", "id_produto_b", "qt_cestas", "qt_cestas_a", "qt_cestas_b",
        (F.col("qt_cestas") * baskets / expected).alias("vl_lift"),
    )


def _popularity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """How often each product sells, anonymous sales included: ``id_produto, cd_categoria, qt, qt_categoria, pct``."""
    sold = sales.where("qt_itens > 0").groupBy("id_produto").agg(F.count(F.lit(1)).alias("qt"))
    labels = products.groupBy("id_produto").agg(F.min("cd_categoria").alias("cd_categoria"))
    known = sold.join(labels, "id_produto", "left").fillna(NO_CATEGORY, "cd_categoria")
    categories = known.groupBy("cd_categoria").agg(F.sum("qt").alias("qt_categoria"))
    total = categories.agg(F.sum("qt_categoria")).scalar()
    return known.join(categories, "cd_categoria").withColumn("pct", F.col("qt") / total)


def _histories(items: DataFrame, popular: DataFrame) -> DataFrame:
    """Each customer's products with purchases of it (``n``), of its category and of anything."""
    counts = items.groupBy("id_cliente", "id_produto").agg(F.count(F.lit(1)).alias("n"))
    totals = {
        "n_total": F.sum("n").over(Window.partitionBy("id_cliente")),
        "n_categoria": F.sum("n").over(Window.partitionBy("id_cliente", "cd_categoria")),
    }
    return counts.join(popular, "id_produto").withColumns(totals)


def _chance(repeat: float, prior: float) -> Column:
    """The chance that a customer's next purchase is a product, from the counts in its row."""
    habit = F.col("n_total") / (F.col("n_total") + prior)
    again = F.try_divide("n", "n_total")
    category = F.try_divide("n_categoria", "n_total") * F.col("qt") / F.col("qt_categoria")
    own = repeat * F.coalesce(again, F.lit(0.0)) + (1 - repeat) * F.coalesce(category, F.lit(0.0))
    return habit * own + (1 - habit) * F.col("pct")


def fit_habits(
    sales: DataFrame, customers: DataFrame, products: DataFrame, days: int = 60, anonymous: Sequence[str] = ANONYMOUS
) -> tuple[float, float]:
    """The weights ``repeat`` and ``prior`` under which the last ``days`` follow best from all before.

    Every purchase of those days counts; all weights are compared in one pass over them.
    """
    since = F.date_sub(sales.select(F.to_date(F.max("dt_venda"))).scalar(), days)
    popular = _popularity(sales.where(F.to_date("dt_venda") < since), products)
    items = stored(basket_items(sales, customers, anonymous), "basket-items")
    past = stored(_histories(items.where(F.col("dt_compra") < since), popular), "past-purchases")
    later = items.where(F.col("dt_compra") >= since).join(popular, "id_produto")
    known = later.join(past.select("id_cliente", "id_produto", "n"), ["id_cliente", "id_produto"], "left")
    tastes = past.select("id_cliente", "cd_categoria", "n_categoria").distinct()
    totals = past.select("id_cliente", "n_total").distinct()
    known = known.join(tastes, ["id_cliente", "cd_categoria"], "left").join(totals, "id_cliente", "left")
    known = known.fillna(0, ["n", "n_categoria", "n_total"])
    fits = known.agg(*[F.sum(F.log(_chance(*weights))) for weights in HABITS]).first()
    discard(items, past)
    return max(zip(fits, HABITS), key=lambda fit: -math.inf if fit[0] is None else fit[0])[1]


def product_recommendations(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    k: int = 10,
    habits: tuple[float, float] | None = None,
    anonymous: Sequence[str] = ANONYMOUS,
) -> DataFrame:
    """The ``k`` products each customer most likely buys next, with their chances.

    The chance of a product mixes three habits: buying the same again, buying from the categories
    one knows, and buying what everybody buys. The last counts like ``prior`` purchases and so
    decides for new customers. How much each habit tells is learned from the sales themselves
    (``fit_habits``), unless ``habits`` gives (repeat, prior).

    A customer's best products are among those bought before, the ``k`` most popular of each
    category bought from, and the ``k`` most popular of all: any other is beaten by ``k`` of these.
    So each customer meets a few dozen candidates, however many products there are.
    """
    chance = _chance(*(habits or fit_habits(sales, customers, products, anonymous=anonymous))).alias("vl_chance")
    popular = stored(_popularity(sales, products), "product-popularity")
    own = stored(_histories(basket_items(sales, customers, anonymous), popular), "purchases-by-customer")

    best = F.row_number().over(Window.partitionBy("cd_categoria").orderBy(F.desc("qt"), "id_produto"))
    leaders = popular.withColumn("_nr", best).where(F.col("_nr") <= k).drop("_nr")
    hits = leaders.orderBy(F.desc("qt"), "id_produto").limit(k)
    hits = hits.agg(F.collect_list(F.struct("id_produto", "qt", "qt_categoria", "pct"))).scalar()
    tastes = own.select("id_cliente", "cd_categoria", "n_categoria", "n_total").distinct()
    nobody = customers.where(F.col("nm_cliente").isin(*anonymous)).select("id_cliente")
    listed = customers.select("id_cliente").join(nobody, "id_cliente", "left_anti").withColumn("n_total", F.lit(0))
    everyone = listed.unionByName(own.select("id_cliente", "n_total"))
    everyone = everyone.groupBy("id_cliente").agg(F.max("n_total").alias("n_total"))

    candidates = (
        own.unionByName(tastes.join(leaders, "cd_categoria"), allowMissingColumns=True)
        .unionByName(everyone.select("*", F.inline(hits)), allowMissingColumns=True)
        .select("id_cliente", "id_produto", chance)
    )
    # A product proposed several times has its whole chance in the proposal that knows most.
    chances = candidates.groupBy("id_cliente", "id_produto").agg(F.max("vl_chance").alias("vl_chance"))
    place = F.row_number().over(Window.partitionBy("id_cliente").orderBy(F.desc("vl_chance"), "id_produto"))
    ranked = chances.withColumn("nr_posicao", place).where(F.col("nr_posicao") <= k)
    return ranked.select("id_cliente", "nr_posicao", "id_produto", "vl_chance")
