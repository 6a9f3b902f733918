"""Data-quality checks over built tables.

A check inspects a table that already exists and passes when it finds no
offending rows. Four kinds are declared:

* ``not_null``: rows where the column is null;
* ``unique``: non-null values held by more than one row;
* ``accepted_values``: distinct non-null values outside a list (exact
  comparison: case, spaces, accents and Unicode form all matter);
* ``relationships``: child rows whose non-null key has no parent row.

All not-null, accepted-values and relationship counts of one table come
from a single aggregate, and the suite's per-check results are unioned into
one DataFrame, so a whole suite runs as one Spark job.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Accepted values of the labelled silver columns (defaults; parameters).
CATEGORIES = [
    "Acessórios", "Áudio", "Beleza", "Casa", "Cozinha", "Eletrônicos",
    "Esporte", "Games", "Informática", "Moda", "Tênis",
]
CHANNELS = ["ecommerce", "loja_fisica"]
COMPETITORS = ["Bazar Norte", "Loja Veloz", "Mercado Sol", "Ponto Azul"]
PRICE_STATUSES = ["abaixo_mercado", "acima_mercado", "par_mercado"]

SILVER_NOT_NULL = {
    "silver_clientes": ["id_cliente", "nm_cliente", "sg_estado", "nm_pais", "dt_cadastro"],
    "silver_produtos": ["id_produto", "nm_produto", "cd_categoria", "vl_preco_atual"],
    "silver_vendas": [
        "id_venda", "id_cliente", "id_produto", "cd_canal", "qt_itens", "vl_preco_unitario", "vl_receita",
    ],
    "silver_competidores": ["id_produto", "nm_concorrente", "vl_preco_concorrente", "dt_coleta"],
}
SILVER_UNIQUE = [
    ("silver_clientes", "id_cliente"),
    ("silver_produtos", "id_produto"),
    ("silver_vendas", "id_venda"),
]
SILVER_ACCEPTED = {
    ("silver_produtos", "cd_categoria"): CATEGORIES,
    ("silver_vendas", "cd_canal"): CHANNELS,
    ("silver_competidores", "nm_concorrente"): COMPETITORS,
}
#: (child table, child column, parent table, parent column)
SILVER_RELATIONSHIPS = [
    ("silver_vendas", "id_cliente", "silver_clientes", "id_cliente"),
    ("silver_vendas", "id_produto", "silver_produtos", "id_produto"),
    ("silver_competidores", "id_produto", "silver_produtos", "id_produto"),
]


@dataclass(frozen=True)
class Check:
    """One declared check. ``warn`` reports failures as a warning."""

    table: str
    column: str
    test: str
    values: tuple = ()
    parent: tuple | None = None
    warn: bool = False


@dataclass
class Suite:
    checks: list[Check] = field(default_factory=list)

    def not_null(self, table: str, *columns: str) -> "Suite":
        self.checks += [Check(table, c, "not_null") for c in columns]
        return self

    def unique(self, table: str, column: str, warn: bool = False) -> "Suite":
        self.checks.append(Check(table, column, "unique", warn=warn))
        return self

    def accepted(self, table: str, column: str, values: list[str]) -> "Suite":
        self.checks.append(Check(table, column, "accepted_values", values=tuple(values)))
        return self

    def related(self, table: str, column: str, parent: str, parent_column: str) -> "Suite":
        self.checks.append(Check(table, column, "relationships", parent=(parent, parent_column)))
        return self


def declared_suite(
    categories: list[str] = CATEGORIES,
    channels: list[str] = CHANNELS,
    competitors: list[str] = COMPETITORS,
) -> Suite:
    """The 62 checks declared on the silver views and the marts.

    Rank uniqueness is only a warning: revenue ties legitimately share a rank.
    """
    s = Suite()
    for table, cols in SILVER_NOT_NULL.items():
        s.not_null(table, *cols)
    for table, col in SILVER_UNIQUE:
        s.unique(table, col)
    accepted = {
        ("silver_produtos", "cd_categoria"): categories,
        ("silver_vendas", "cd_canal"): channels,
        ("silver_competidores", "nm_concorrente"): competitors,
    }
    for (table, col), values in accepted.items():
        s.accepted(table, col, values)
    for child, col, parent, pcol in SILVER_RELATIONSHIPS:
        s.related(child, col, parent, pcol)
    s.not_null("gold_preco_por_canal", "cd_canal", "dt_venda", "qt_vendas", "vl_receita")
    s.accepted("gold_preco_por_canal", "cd_canal", channels)
    s.not_null("gold_ranking_produtos", "id_produto", "nm_produto", "cd_categoria", "vl_receita", "nr_rank_receita")
    s.unique("gold_ranking_produtos", "id_produto")
    s.unique("gold_ranking_produtos", "nr_rank_receita", warn=True)
    s.not_null("gold_receita_por_categoria", "cd_categoria", "vl_receita", "vl_pct_participacao")
    s.unique("gold_receita_por_categoria", "cd_categoria")
    s.not_null("gold_competidores", "id_produto", "nm_concorrente", "flg_mais_caro", "st_competitividade")
    s.accepted("gold_competidores", "st_competitividade", PRICE_STATUSES)
    s.not_null("gold_bi_produtos", "id_produto", "nm_produto", "cd_categoria")
    s.unique("gold_bi_produtos", "id_produto")
    s.not_null("gold_bi_clientes", "id_cliente", "nm_cliente")
    s.unique("gold_bi_clientes", "id_cliente")
    s.not_null("gold_bi_calendario", "dt_data", "nr_ano", "nr_mes", "flg_fim_de_semana")
    s.unique("gold_bi_calendario", "dt_data")
    return s


# ---------------------------------------------------------------- single checks


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``(nm_tabela, nm_coluna, qt_falhas)``: nulls per column, one pass over ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(
        f"'{table}' AS nm_tabela", f"stack({len(columns)}, {stack}) AS (nm_coluna, qt_falhas)"
    )


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """``(nm_tabela, nm_coluna, tx_valor, qt_linhas)`` for values in more than one row."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.cast("string").alias("tx_valor"))
        .agg(F.count(F.lit(1)).alias("qt_linhas"))
        .where(F.col("qt_linhas") > 1)
        .select(F.lit(table).alias("nm_tabela"), F.lit(column).alias("nm_coluna"), "tx_valor", "qt_linhas")
    )


def rejected_values(df: DataFrame, table: str, column: str, values: list[str]) -> DataFrame:
    """``(nm_tabela, nm_coluna, tx_valor, qt_linhas)`` for values outside ``values``.

    The filter runs before the grouping, so only offending rows shuffle.
    """
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.cast("string").alias("tx_valor"))
        .agg(F.count(F.lit(1)).alias("qt_linhas"))
        .select(F.lit(table).alias("nm_tabela"), F.lit(column).alias("nm_coluna"), "tx_valor", "qt_linhas")
    )


def orphan_rows(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``(nm_tabela, nm_coluna, tx_valor)``: one row per child row without a parent."""
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull())
    c = child.select(F.col(column).alias("_ck")).where(F.col("_ck").isNotNull())
    missing = c.join(keys, c["_ck"] == keys["_pk"], "left_anti")
    return missing.select(
        F.lit(table).alias("nm_tabela"), F.lit(column).alias("nm_coluna"), F.col("_ck").cast("string").alias("tx_valor")
    )


# ---------------------------------------------------------------- silver reports


def check_not_null(silver: dict[str, DataFrame]) -> DataFrame:
    """Nulls in each column the silver tables declare not null (20 rows)."""
    parts = [null_counts(silver[t], t, cols) for t, cols in SILVER_NOT_NULL.items()]
    return _union(parts)


def check_unique(silver: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values of the silver tables."""
    return _union([repeated_values(silver[t], t, c) for t, c in SILVER_UNIQUE])


def check_accepted_values(
    silver: dict[str, DataFrame], lists: dict[tuple[str, str], list[str]] | None = None
) -> DataFrame:
    """Distinct values of the labelled silver columns outside their lists."""
    lists = lists or SILVER_ACCEPTED
    return _union([rejected_values(silver[t], t, c, v) for (t, c), v in lists.items()])


def check_relationships(silver: dict[str, DataFrame]) -> DataFrame:
    """Child rows of the silver tables whose key has no parent row."""
    parts = [orphan_rows(silver[ch], ch, col, silver[pa], pcol) for ch, col, pa, pcol in SILVER_RELATIONSHIPS]
    return _union(parts)


def _table_pass(df: DataFrame, table: str, checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, accepted-values and relationship checks of one table in one pass.

    Each parent's distinct keys are left-joined with a flag (one row per key,
    so the child's rows never multiply); one aggregate then counts nulls,
    distinct rejected values and rows without a parent for every check.
    """
    rows = df
    aggs = []
    for i, ch in enumerate(checks):
        c = F.col(ch.column)
        if ch.test == "not_null":
            aggs.append(F.count_if(c.isNull()).alias(f"_r{i}"))
        elif ch.test == "accepted_values":
            rejected = F.when(c.isNotNull() & ~c.isin(list(ch.values)), c)
            aggs.append(F.count_distinct(rejected).alias(f"_r{i}"))
        elif ch.test == "relationships":
            parent, pcol = ch.parent
            keys = (
                tables[parent]
                .select(F.col(pcol).alias(f"_k{i}"))
                .where(F.col(f"_k{i}").isNotNull())
                .distinct()
                .withColumn(f"_ok{i}", F.lit(True))
            )
            rows = rows.join(keys, rows[ch.column] == keys[f"_k{i}"], "left")
            aggs.append(F.count_if(c.isNotNull() & F.col(f"_ok{i}").isNull()).alias(f"_r{i}"))
    agg = rows.agg(*aggs)
    stack = ", ".join(
        f"'{ch.column}', '{ch.test}', CAST(`_r{i}` AS BIGINT), {str(ch.warn).lower()}" for i, ch in enumerate(checks)
    )
    return agg.selectExpr(
        f"'{table}' AS nm_tabela", f"stack({len(checks)}, {stack}) AS (nm_coluna, nm_teste, qt_falhas, _warn)"
    )


def run_suite(tables: dict[str, DataFrame], suite: Suite) -> DataFrame:
    """Run every check of ``suite`` over ``tables``; one row per check.

    ``qt_falhas`` counts offending rows (not_null, relationships) or values
    (unique, accepted_values). ``st_resultado`` is ``pass`` at zero, else
    ``fail``, or ``warn`` for a warning check. All checks run even when some
    fail, and all run in one job: per table, one pass answers its not-null,
    accepted-values and relationship checks, and each uniqueness check is
    one grouping of its key.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for ch in suite.checks:
        if ch.test == "unique":
            found = repeated_values(tables[ch.table], ch.table, ch.column)
            parts.append(
                found.agg(F.count(F.lit(1)).alias("qt_falhas")).select(
                    F.lit(ch.table).alias("nm_tabela"),
                    F.lit(ch.column).alias("nm_coluna"),
                    F.lit(ch.test).alias("nm_teste"),
                    "qt_falhas",
                    F.lit(ch.warn).alias("_warn"),
                )
            )
        else:
            by_table.setdefault(ch.table, []).append(ch)
    for table, checks in by_table.items():
        parts.append(_table_pass(tables[table], table, checks, tables))
    result = _union(parts)
    status = F.when(F.col("qt_falhas") == 0, "pass").when(F.col("_warn"), "warn").otherwise("fail")
    return result.select(
        "nm_tabela", "nm_coluna", "nm_teste", F.col("qt_falhas").cast("long").alias("qt_falhas"),
        status.alias("st_resultado"),
    )


# ---------------------------------------------------------------- label variants


def normalise_label(text: str | None) -> str | None:
    """NFKD, combining marks removed, lower case, outer spaces trimmed, inner runs of spaces made one."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return re.sub(" +", " ", bare.lower().strip(" "))


@F.pandas_udf(StringType())
def _normalise_udf(values: pd.Series) -> pd.Series:
    return values.map(normalise_label)


def label_variant_report(
    rejected: DataFrame, lists: dict[tuple[str, str], list[str]] | None = None
) -> DataFrame:
    """Rejected label values with the accepted value they most likely mean.

    ``tx_sugestao`` is the accepted value of the same list that equals the
    rejected one after normalisation, or null when none or several match.
    Only distinct rejected values reach Python; the accepted lists are
    parameters, so their normalised forms are a small fixed table.
    """
    lists = lists or SILVER_ACCEPTED
    spark: SparkSession = rejected.sparkSession
    rows = [(t, c, normalise_label(v), v) for (t, c), vals in lists.items() for v in vals]
    lookup = (
        spark.createDataFrame(rows, "t string, c string, norma string, sugestao string")
        .groupBy("t", "c", "norma")
        .agg(F.count(F.lit(1)).alias("n"), F.first("sugestao").alias("sugestao"))
    )
    keyed = rejected.withColumn("_norma", _normalise_udf(F.col("tx_valor")))
    joined = keyed.join(
        F.broadcast(lookup),
        (keyed["nm_tabela"] == lookup["t"]) & (keyed["nm_coluna"] == lookup["c"]) & (keyed["_norma"] == lookup["norma"]),
        "left",
    )
    return joined.select(
        "nm_tabela", "nm_coluna", "tx_valor", "qt_linhas",
        F.when(F.col("n") == 1, F.col("sugestao")).alias("tx_sugestao"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
