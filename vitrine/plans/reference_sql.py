"""Independent SQL statements of what the batch reports return.

Each constant is a complete DuckDB query over the delivered tables registered
as views under their own names (``clientes``, ``produtos``, ``vendas``,
``preco_competidores``). They restate the reports' definitions in plain SQL,
row by row and without any of the Spark jobs' shortcuts (no
pre-aggregation before joins, ordinary ``RANK()``), so the tests can compare
the distributed plans against them.

DuckDB divides decimals in floating point, so rounded percentages use exact
integer arithmetic: for amounts ``d`` and ``c > 0`` in ten-thousandths, the
percentage in hundredths rounded half away from zero is
``sign(d) * ((|d| * 20000 + c) // (2 * c))``.
"""

from __future__ import annotations

_MONEY = "CAST(CAST({c} AS VARCHAR) AS DECIMAL(18,4))"

SILVER_CTES = f"""
sv AS (
  SELECT id_venda, id_cliente, id_produto,
         CAST(data_venda AS TIMESTAMP) AS dt_venda,
         canal_venda AS cd_canal,
         quantidade AS qt_itens,
         {_MONEY.format(c="preco_unitario")} AS vl_preco_unitario,
         CAST(CAST(quantidade AS DECIMAL(20,0)) * {_MONEY.format(c="preco_unitario")} AS DECIMAL(38,4)) AS vl_receita
  FROM vendas),
sp AS (
  SELECT id_produto, nome_produto AS nm_produto, categoria AS cd_categoria, marca AS nm_marca,
         {_MONEY.format(c="preco_atual")} AS vl_preco_atual,
         CAST(data_criacao AS TIMESTAMP) AS dt_criacao
  FROM produtos),
sc AS (
  SELECT id_cliente, nome_cliente AS nm_cliente, estado AS sg_estado, pais AS nm_pais,
         CAST(data_cadastro AS TIMESTAMP) AS dt_cadastro
  FROM clientes),
sq AS (
  SELECT id_produto, nome_concorrente AS nm_concorrente,
         {_MONEY.format(c="preco_concorrente")} AS vl_preco_concorrente,
         CAST(data_coleta AS TIMESTAMP) AS dt_coleta
  FROM preco_competidores)"""

_PRICE_COMPARISON_CTES = """
pc0 AS (
  SELECT q.id_produto, p.nm_produto, p.cd_categoria, q.nm_concorrente, p.vl_preco_atual,
         q.vl_preco_concorrente, q.dt_coleta,
         CAST((p.vl_preco_atual - q.vl_preco_concorrente) * 10000 AS HUGEINT) AS d4,
         CAST(q.vl_preco_concorrente * 10000 AS HUGEINT) AS c4
  FROM sq q JOIN sp p ON q.id_produto = p.id_produto),
pc AS (
  SELECT id_produto, nm_produto, cd_categoria, nm_concorrente, vl_preco_atual, vl_preco_concorrente,
         CAST(vl_preco_atual - vl_preco_concorrente AS DECIMAL(18,4)) AS vl_diferenca,
         CAST(CAST(sign(d4) * ((abs(d4) * 20000 + c4) // (2 * c4)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
           AS vl_pct_diferenca,
         COALESCE(vl_preco_atual > vl_preco_concorrente, false) AS flg_mais_caro,
         CASE WHEN vl_preco_atual > vl_preco_concorrente THEN 'acima_mercado'
              WHEN vl_preco_atual < vl_preco_concorrente THEN 'abaixo_mercado'
              ELSE 'par_mercado' END AS st_competitividade,
         dt_coleta
  FROM pc0)"""

_MARKET_POSITION_CTES = """
mp0 AS (
  SELECT id_produto, nm_produto, cd_categoria, vl_preco_atual,
         COUNT(*) AS n,
         CAST(SUM(vl_preco_concorrente) * 10000 AS HUGEINT) AS s4,
         MIN(vl_preco_concorrente) AS mn, MAX(vl_preco_concorrente) AS mx,
         CAST(SUM(vl_pct_diferenca) * 100 AS HUGEINT) AS p2,
         COUNT(*) FILTER (WHERE flg_mais_caro) AS baratos
  FROM pc GROUP BY ALL),
mp AS (
  SELECT id_produto, nm_produto, cd_categoria, vl_preco_atual,
         CAST(n AS BIGINT) AS qt_concorrentes,
         CAST(CAST(sign(s4) * ((2 * abs(s4) + 100 * n) // (200 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
           AS vl_preco_medio_mercado,
         CAST(ROUND(mn, 2) AS DECIMAL(18,2)) AS vl_preco_minimo_mercado,
         CAST(ROUND(mx, 2) AS DECIMAL(18,2)) AS vl_preco_maximo_mercado,
         CAST(CAST(sign(p2) * ((2 * abs(p2) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
           AS vl_pct_diferenca_media,
         CAST(baratos AS BIGINT) AS qt_concorrentes_mais_baratos,
         CASE WHEN p2 > 500 * n THEN 'caro' WHEN p2 < -500 * n THEN 'barato' ELSE 'competitivo' END
           AS st_posicao_mercado
  FROM mp0)"""

_RANKING_CTES = """
rk0 AS (
  SELECT p.id_produto, p.nm_produto, p.cd_categoria, p.nm_marca, p.vl_preco_atual,
         COUNT(*) AS qt_vendas, CAST(SUM(s.qt_itens) AS BIGINT) AS qt_itens,
         CAST(SUM(s.vl_receita) AS DECIMAL(38,4)) AS vl_receita,
         AVG(CAST(s.vl_preco_unitario AS DOUBLE)) AS vl_ticket_medio
  FROM sv s JOIN sp p ON s.id_produto = p.id_produto
  GROUP BY p.id_produto, p.nm_produto, p.cd_categoria, p.nm_marca, p.vl_preco_atual),
rk AS (
  SELECT *, CAST(RANK() OVER (ORDER BY vl_receita DESC) AS BIGINT) AS nr_rank_receita FROM rk0)"""

_SHARE_CTES = """
cs0 AS (
  SELECT p.cd_categoria, COUNT(*) AS qt_vendas, CAST(SUM(s.qt_itens) AS BIGINT) AS qt_itens,
         CAST(SUM(s.vl_receita) AS DECIMAL(38,4)) AS vl_receita
  FROM sv s JOIN sp p ON s.id_produto = p.id_produto GROUP BY p.cd_categoria),
cs AS (
  SELECT cd_categoria, qt_vendas, qt_itens, vl_receita,
         CAST(vl_receita AS DOUBLE) / qt_vendas AS vl_ticket_medio,
         100.0 * CAST(vl_receita AS DOUBLE) / SUM(CAST(vl_receita AS DOUBLE)) OVER () AS vl_pct_participacao
  FROM cs0)"""

_CHANNEL_CTES = """
cd AS (
  SELECT cd_canal, CAST(dt_venda AS DATE) AS dt_venda, COUNT(*) AS qt_vendas,
         CAST(SUM(qt_itens) AS BIGINT) AS qt_itens,
         CAST(SUM(vl_receita) AS DECIMAL(38,4)) AS vl_receita,
         CAST(SUM(vl_receita) AS DOUBLE) / COUNT(*) AS vl_ticket_medio
  FROM sv GROUP BY 1, 2)"""

_CUSTOMER_CTES = """
cu AS (
  SELECT c.id_cliente, c.nm_cliente, c.sg_estado, c.nm_pais, c.dt_cadastro,
         COUNT(s.id_venda) AS qt_pedidos,
         CAST(SUM(s.vl_receita) AS DECIMAL(38,4)) AS vl_receita_total,
         AVG(CAST(s.vl_receita AS DOUBLE)) AS vl_ticket_medio,
         MIN(s.dt_venda) AS dt_primeira_compra,
         MAX(s.dt_venda) AS dt_ultima_compra,
         MAX(s.dt_venda) - MIN(s.dt_venda) AS nr_dias_relacionamento
  FROM sc c LEFT JOIN sv s ON c.id_cliente = s.id_cliente
  GROUP BY c.id_cliente, c.nm_cliente, c.sg_estado, c.nm_pais, c.dt_cadastro)"""

_CALENDAR_PARTS = """
  SELECT dt_data,
         CAST(year(dt_data) AS INTEGER) AS nr_ano,
         CAST(quarter(dt_data) AS INTEGER) AS nr_trimestre,
         CAST(month(dt_data) AS INTEGER) AS nr_mes,
         rpad(monthname(dt_data), 9, ' ') AS nm_mes,
         CAST(week(dt_data) AS INTEGER) AS nr_semana,
         CAST(day(dt_data) AS INTEGER) AS nr_dia,
         CAST(dayofweek(dt_data) AS INTEGER) AS nr_dia_semana,
         rpad(dayname(dt_data), 9, ' ') AS nm_dia_semana,
         dayofweek(dt_data) IN (0, 6) AS flg_fim_de_semana,
         'T' || quarter(dt_data) || '/' || year(dt_data) AS nm_trimestre,
         strftime(dt_data, '%m/%Y') AS nm_mes_ano"""

_DEFAULT_CALENDAR_CTE = f"""
cal AS (
  WITH days AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2027-12-30', INTERVAL 1 DAY)) AS DATE)
      AS dt_data)
  {_CALENDAR_PARTS} FROM days)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CONFORM_SALES_SQL = _with(SILVER_CTES) + "\nSELECT * FROM sv"
CONFORM_PRODUCTS_SQL = _with(SILVER_CTES) + "\nSELECT * FROM sp"
CONFORM_CUSTOMERS_SQL = _with(SILVER_CTES) + "\nSELECT * FROM sc"
CONFORM_QUOTES_SQL = _with(SILVER_CTES) + "\nSELECT * FROM sq"

CHANNEL_DAILY_REVENUE_SQL = _with(SILVER_CTES, _CHANNEL_CTES) + "\nSELECT * FROM cd"

PRODUCT_REVENUE_RANKING_SQL = _with(SILVER_CTES, _RANKING_CTES) + "\nSELECT * FROM rk"

CATEGORY_REVENUE_SHARE_SQL = _with(SILVER_CTES, _SHARE_CTES) + "\nSELECT * FROM cs ORDER BY vl_receita DESC"

PRICE_COMPARISON_SQL = _with(SILVER_CTES, _PRICE_COMPARISON_CTES) + "\nSELECT * FROM pc"

MARKET_POSITION_SQL = _with(SILVER_CTES, _PRICE_COMPARISON_CTES, _MARKET_POSITION_CTES) + "\nSELECT * FROM mp"

PRODUCT_DIMENSION_SQL = _with(SILVER_CTES, _PRICE_COMPARISON_CTES, _MARKET_POSITION_CTES) + """
SELECT p.id_produto, p.nm_produto, p.cd_categoria, p.nm_marca, p.vl_preco_atual, p.dt_criacao,
       m.qt_concorrentes, m.vl_preco_medio_mercado, m.vl_preco_minimo_mercado, m.vl_preco_maximo_mercado,
       m.vl_pct_diferenca_media, m.qt_concorrentes_mais_baratos, m.st_posicao_mercado
FROM sp p LEFT JOIN mp m ON p.id_produto = m.id_produto"""

CUSTOMER_DIMENSION_SQL = _with(SILVER_CTES, _CUSTOMER_CTES) + "\nSELECT * FROM cu"

CALENDAR_DIMENSION_SQL = f"""
WITH b AS (
  SELECT LEAST(DATE '2025-01-01', MIN(CAST(CAST(data_venda AS TIMESTAMP) AS DATE))) AS lo,
         GREATEST(DATE '2027-12-30', MAX(CAST(CAST(data_venda AS TIMESTAMP) AS DATE))) AS hi
  FROM vendas),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
    AS dt_data FROM b)
{_CALENDAR_PARTS} FROM days"""

SALES_FACT_WIDE_SQL = _with(SILVER_CTES, _DEFAULT_CALENDAR_CTE) + """
SELECT s.id_venda, s.dt_venda, s.cd_canal, s.qt_itens, s.vl_preco_unitario, s.vl_receita,
       s.id_produto, p.nm_produto, p.cd_categoria, p.nm_marca,
       s.id_cliente, c.nm_cliente, c.sg_estado,
       k.dt_data, k.nr_ano, k.nr_mes, k.flg_fim_de_semana
FROM sv s
LEFT JOIN sp p ON s.id_produto = p.id_produto
LEFT JOIN sc c ON s.id_cliente = c.id_cliente
LEFT JOIN cal k ON CAST(s.dt_venda AS DATE) = k.dt_data"""

CATEGORY_PERFORMANCE_SQL = _with(
    SILVER_CTES, _SHARE_CTES, _PRICE_COMPARISON_CTES, _MARKET_POSITION_CTES
) + """,
cnt AS (
  SELECT cd_categoria,
         COUNT(*) FILTER (WHERE st_posicao_mercado = 'caro') AS qt_caro,
         COUNT(*) FILTER (WHERE st_posicao_mercado = 'barato') AS qt_barato,
         COUNT(*) FILTER (WHERE st_posicao_mercado = 'competitivo') AS qt_competitivo
  FROM mp GROUP BY cd_categoria)
SELECT s.cd_categoria, s.qt_vendas, s.vl_receita, s.vl_pct_participacao,
       CAST(c.qt_caro AS BIGINT) AS qt_caro, CAST(c.qt_barato AS BIGINT) AS qt_barato,
       CAST(c.qt_competitivo AS BIGINT) AS qt_competitivo
FROM cs s LEFT JOIN cnt c ON s.cd_categoria IS NOT DISTINCT FROM c.cd_categoria
ORDER BY s.vl_receita DESC"""

CUSTOMER_CHANNEL_MONTHLY_TICKET_SQL = _with(SILVER_CTES) + """
SELECT id_cliente, cd_canal, CAST(date_trunc('month', dt_venda) AS DATE) AS dt_mes,
       COUNT(*) AS qt_vendas, CAST(SUM(vl_receita) AS DECIMAL(38,4)) AS vl_receita,
       CAST(SUM(vl_receita) AS DOUBLE) / COUNT(*) AS vl_ticket_medio
FROM sv GROUP BY 1, 2, 3"""

CHANNEL_COMPARISON_BY_MONTH_SQL = _with(SILVER_CTES) + """
SELECT CAST(date_trunc('month', s.dt_venda) AS DATE) AS dt_mes, p.cd_categoria, p.id_produto,
       CAST(SUM(s.vl_receita) FILTER (WHERE s.cd_canal = 'ecommerce') AS DECIMAL(38,4)) AS vl_receita_ecommerce,
       CAST(SUM(s.vl_receita) FILTER (WHERE s.cd_canal = 'loja_fisica') AS DECIMAL(38,4)) AS vl_receita_loja_fisica,
       CAST(SUM(s.vl_receita) AS DECIMAL(38,4)) AS vl_receita_total
FROM sv s JOIN sp p ON s.id_produto = p.id_produto
GROUP BY 1, 2, 3"""

OVERPRICED_PRODUCTS_SALES_SQL = _with(
    SILVER_CTES, _PRICE_COMPARISON_CTES, _MARKET_POSITION_CTES, _RANKING_CTES
) + """
SELECT p.id_produto, p.nm_produto, p.vl_preco_atual, m.vl_preco_medio_mercado, m.vl_pct_diferenca_media,
       r.qt_vendas, r.vl_receita, r.nr_rank_receita
FROM sp p JOIN mp m ON p.id_produto = m.id_produto
LEFT JOIN rk r ON p.id_produto = r.id_produto
WHERE m.st_posicao_mercado = 'caro'"""

REVENUE_RECONCILIATION_SQL = _with(
    SILVER_CTES, _CHANNEL_CTES, _RANKING_CTES, _SHARE_CTES, _CUSTOMER_CTES
) + """,
t AS (
  SELECT 'vendas' AS nm_fonte, CAST(COUNT(*) AS BIGINT) AS qt_vendas,
         CAST(SUM(vl_receita) AS DECIMAL(38,4)) AS vl_receita FROM sv
  UNION ALL SELECT 'channel_daily_revenue', CAST(SUM(qt_vendas) AS BIGINT), CAST(SUM(vl_receita) AS DECIMAL(38,4)) FROM cd
  UNION ALL SELECT 'product_revenue_ranking', CAST(SUM(qt_vendas) AS BIGINT), CAST(SUM(vl_receita) AS DECIMAL(38,4)) FROM rk
  UNION ALL SELECT 'category_revenue_share', CAST(SUM(qt_vendas) AS BIGINT), CAST(SUM(vl_receita) AS DECIMAL(38,4)) FROM cs
  UNION ALL SELECT 'customer_dimension', CAST(SUM(qt_pedidos) AS BIGINT), CAST(SUM(vl_receita_total) AS DECIMAL(38,4))
            FROM cu)
SELECT nm_fonte, qt_vendas, vl_receita,
       CAST(vl_receita - (SELECT vl_receita FROM t WHERE nm_fonte = 'vendas') AS DECIMAL(38,4)) AS vl_diferenca
FROM t"""

COMPETITOR_UNDERCUT_SUMMARY_SQL = _with(SILVER_CTES, _PRICE_COMPARISON_CTES) + """
SELECT nm_concorrente, COUNT(*) AS qt_cotacoes, COUNT(DISTINCT id_produto) AS qt_produtos,
       COUNT(*) FILTER (WHERE flg_mais_caro) AS qt_mais_barato,
       AVG(CAST(vl_pct_diferenca AS DOUBLE)) AS vl_pct_diferenca_media
FROM pc GROUP BY nm_concorrente"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _with(SILVER_CTES, _RANKING_CTES) + """,
t AS (
  SELECT cd_categoria, id_produto, nm_produto, vl_preco_atual, vl_receita,
         CAST(RANK() OVER (PARTITION BY cd_categoria ORDER BY vl_receita DESC) AS BIGINT) AS nr_rank_categoria
  FROM rk)
SELECT * FROM t WHERE nr_rank_categoria <= 10"""

WEEKEND_CHANNEL_REVENUE_SQL = _with(SILVER_CTES, _CHANNEL_CTES, _DEFAULT_CALENDAR_CTE) + """
SELECT d.cd_canal, k.flg_fim_de_semana, CAST(SUM(d.qt_vendas) AS BIGINT) AS qt_vendas,
       CAST(SUM(d.vl_receita) AS DECIMAL(38,4)) AS vl_receita,
       CAST(SUM(d.vl_receita) AS DOUBLE) / SUM(d.qt_vendas) AS vl_ticket_medio
FROM cd d LEFT JOIN cal k ON d.dt_venda = k.dt_data
GROUP BY 1, 2"""

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = _with(SILVER_CTES) + """,
f AS (SELECT id_cliente, CAST(date_trunc('month', MIN(dt_venda)) AS DATE) AS dt_coorte FROM sv GROUP BY 1),
m AS (SELECT s.id_cliente, f.dt_coorte, CAST(date_trunc('month', s.dt_venda) AS DATE) AS dt_mes, s.vl_receita
      FROM sv s JOIN f ON s.id_cliente = f.id_cliente)
SELECT dt_coorte, dt_mes,
       CAST((year(dt_mes) - year(dt_coorte)) * 12 + month(dt_mes) - month(dt_coorte) AS INTEGER) AS nr_meses,
       COUNT(DISTINCT id_cliente) AS qt_clientes, CAST(SUM(vl_receita) AS DECIMAL(38,4)) AS vl_receita
FROM m GROUP BY 1, 2"""

DUPLICATE_SALE_IDS_SQL = """
WITH d AS (
  SELECT id_venda, COUNT(*) AS qt_linhas,
         COUNT(DISTINCT (id_venda, data_venda, id_cliente, id_produto, canal_venda, quantidade, preco_unitario))
           AS qt_versoes,
         MAX(CAST(CAST(quantidade AS DECIMAL(20,0)) * CAST(CAST(preco_unitario AS VARCHAR) AS DECIMAL(18,4))
             AS DECIMAL(38,4))) AS r
  FROM vendas GROUP BY id_venda HAVING COUNT(*) > 1)
SELECT id_venda, qt_linhas, qt_versoes, qt_versoes > 1 AS flg_conflito,
       CAST(CASE WHEN qt_versoes = 1 THEN (qt_linhas - 1) * r END AS DECIMAL(38,4)) AS vl_receita_excedente
FROM d"""

ORPHAN_SALES_IMPACT_SQL = _with(SILVER_CTES) + """,
o AS (
  SELECT s.*, s.id_cliente NOT IN (SELECT id_cliente FROM sc WHERE id_cliente IS NOT NULL) AS oc,
         s.id_produto NOT IN (SELECT id_produto FROM sp WHERE id_produto IS NOT NULL) AS op
  FROM sv s),
tot AS (SELECT SUM(vl_receita) AS t FROM sv)
SELECT 'cliente' AS tp_orfao, CAST(COUNT(*) FILTER (WHERE oc) AS BIGINT) AS qt_vendas,
       CAST(COUNT(DISTINCT id_cliente) FILTER (WHERE oc) AS BIGINT) AS qt_ids,
       CAST(COALESCE(SUM(vl_receita) FILTER (WHERE oc), 0) AS DECIMAL(38,4)) AS vl_receita,
       COALESCE(100.0 * CAST(SUM(vl_receita) FILTER (WHERE oc) AS DOUBLE) / (SELECT CAST(t AS DOUBLE) FROM tot), 0.0)
         AS vl_pct_receita
FROM o
UNION ALL
SELECT 'produto', CAST(COUNT(*) FILTER (WHERE op) AS BIGINT),
       CAST(COUNT(DISTINCT id_produto) FILTER (WHERE op) AS BIGINT),
       CAST(COALESCE(SUM(vl_receita) FILTER (WHERE op), 0) AS DECIMAL(38,4)),
       COALESCE(100.0 * CAST(SUM(vl_receita) FILTER (WHERE op) AS DOUBLE) / (SELECT CAST(t AS DOUBLE) FROM tot), 0.0)
FROM o"""

_NULL_COUNT = "SELECT '{t}' AS nm_tabela, '{c}' AS nm_coluna, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS qt_falhas FROM {v}"

_SILVER_VIEWS = {
    "silver_clientes": ("sc", ["id_cliente", "nm_cliente", "sg_estado", "nm_pais", "dt_cadastro"]),
    "silver_produtos": ("sp", ["id_produto", "nm_produto", "cd_categoria", "vl_preco_atual"]),
    "silver_vendas": (
        "sv",
        ["id_venda", "id_cliente", "id_produto", "cd_canal", "qt_itens", "vl_preco_unitario", "vl_receita"],
    ),
    "silver_competidores": ("sq", ["id_produto", "nm_concorrente", "vl_preco_concorrente", "dt_coleta"]),
}

CHECK_NOT_NULL_SQL = _with(SILVER_CTES) + "\n" + "\nUNION ALL\n".join(
    _NULL_COUNT.format(t=t, c=c, v=v) for t, (v, cols) in _SILVER_VIEWS.items() for c in cols
)

CHECK_UNIQUE_SQL = _with(SILVER_CTES) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS nm_tabela, '{c}' AS nm_coluna, CAST({c} AS VARCHAR) AS tx_valor, COUNT(*) AS qt_linhas "
    f"FROM {v} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t, v, c in [("silver_clientes", "sc", "id_cliente"), ("silver_produtos", "sp", "id_produto"),
                    ("silver_vendas", "sv", "id_venda")]
)

_ACCEPTED = [
    ("silver_produtos", "sp", "cd_categoria",
     ["Acessórios", "Áudio", "Beleza", "Casa", "Cozinha", "Eletrônicos", "Esporte", "Games", "Informática",
      "Moda", "Tênis"]),
    ("silver_vendas", "sv", "cd_canal", ["ecommerce", "loja_fisica"]),
    ("silver_competidores", "sq", "nm_concorrente", ["Bazar Norte", "Loja Veloz", "Mercado Sol", "Ponto Azul"]),
]

CHECK_ACCEPTED_VALUES_SQL = _with(SILVER_CTES) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS nm_tabela, '{c}' AS nm_coluna, {c} AS tx_valor, COUNT(*) AS qt_linhas FROM {v} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(x) for x in vals)}) GROUP BY {c}"
    for t, v, c, vals in _ACCEPTED
)

CHECK_RELATIONSHIPS_SQL = _with(SILVER_CTES) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS nm_tabela, '{c}' AS nm_coluna, {c} AS tx_valor FROM {v} x "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pv} y WHERE y.{pc} = x.{c})"
    for t, v, c, pv, pc in [
        ("silver_vendas", "sv", "id_cliente", "sc", "id_cliente"),
        ("silver_vendas", "sv", "id_produto", "sp", "id_produto"),
        ("silver_competidores", "sq", "id_produto", "sp", "id_produto"),
    ]
)

PRICE_ELASTICITY_BY_CATEGORY_SQL = _with(SILVER_CTES) + """
SELECT p.cd_categoria, COUNT(*) AS qt_obs,
       regr_slope(ln(CAST(s.qt_itens AS DOUBLE)),
                  ln(CAST(s.vl_preco_unitario AS DOUBLE) / CAST(p.vl_preco_atual AS DOUBLE))) AS vl_elasticidade
FROM sv s JOIN sp p ON s.id_produto = p.id_produto
WHERE s.qt_itens > 0 AND s.vl_preco_unitario > 0 AND p.vl_preco_atual > 0
GROUP BY p.cd_categoria"""

RETURNS_BY_CATEGORY_MONTH_SQL = _with(SILVER_CTES) + """
SELECT CAST(date_trunc('month', s.dt_venda) AS DATE) AS dt_mes, p.cd_categoria,
       COUNT(*) AS qt_vendas,
       COUNT(*) FILTER (WHERE s.qt_itens < 0) AS qt_devolucoes,
       CAST(COALESCE(SUM(s.qt_itens) FILTER (WHERE s.qt_itens > 0), 0) AS BIGINT) AS qt_itens_vendidos,
       CAST(COALESCE(-SUM(s.qt_itens) FILTER (WHERE s.qt_itens < 0), 0) AS BIGINT) AS qt_itens_devolvidos,
       CAST(COALESCE(SUM(s.vl_receita) FILTER (WHERE s.qt_itens > 0), 0) AS DECIMAL(38,4)) AS vl_receita_bruta,
       CAST(COALESCE(-SUM(s.vl_receita) FILTER (WHERE s.qt_itens < 0), 0) AS DECIMAL(38,4)) AS vl_estorno,
       CASE WHEN COALESCE(SUM(s.qt_itens) FILTER (WHERE s.qt_itens > 0), 0) > 0
            THEN CAST(COALESCE(-SUM(s.qt_itens) FILTER (WHERE s.qt_itens < 0), 0) AS DOUBLE)
                 / SUM(s.qt_itens) FILTER (WHERE s.qt_itens > 0) END AS vl_taxa_devolucao
FROM sv s JOIN sp p ON s.id_produto = p.id_produto
GROUP BY 1, 2"""

#: Query name -> SQL, for the reports that SQL can state exactly.
MARKET_PRICE_AT_SALE_SQL = f"""
WITH {SILVER_CTES},
sales AS (SELECT *, row_number() OVER () AS nr FROM sv),
latest AS (
  SELECT nr, nm_concorrente, min(vl_preco_concorrente) AS price
  FROM (SELECT s.nr, q.nm_concorrente, q.vl_preco_concorrente,
               rank() OVER (PARTITION BY s.nr, q.nm_concorrente ORDER BY q.dt_coleta DESC) AS newest
        FROM sales s JOIN sq q ON s.id_produto = q.id_produto AND q.dt_coleta <= s.dt_venda)
  WHERE newest = 1 GROUP BY nr, nm_concorrente),
market AS (SELECT nr, count(*) AS n, min(price) AS low, sum(price) AS total FROM latest GROUP BY nr)
SELECT s.* EXCLUDE (nr), coalesce(n, 0) AS qt_concorrentes, low AS vl_preco_minimo_mercado,
       CAST(total AS DOUBLE) / n AS vl_preco_medio_mercado,
       CASE WHEN vl_preco_unitario * n > total THEN 'acima_mercado'
            WHEN vl_preco_unitario * n < total THEN 'abaixo_mercado'
            WHEN vl_preco_unitario * n = total THEN 'par_mercado' END AS st_competitividade
FROM sales s LEFT JOIN market m ON s.nr = m.nr
"""

MISTYPED_QUOTE_IMPACT_SQL = f"""
WITH comparison AS ({PRICE_COMPARISON_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_produto, nm_produto, cd_categoria, vl_preco_atual
                               ORDER BY vl_preco_concorrente) AS nr,
         count(*) OVER (PARTITION BY id_produto, nm_produto, cd_categoria, vl_preco_atual) AS n
  FROM comparison),
middle AS (
  SELECT *, min(CASE WHEN nr = (n + 1) // 2 THEN vl_preco_concorrente END)
            OVER (PARTITION BY id_produto, nm_produto, cd_categoria, vl_preco_atual) AS median
  FROM ranked),
marked AS (SELECT *, vl_preco_concorrente >= 5 * median OR 5 * vl_preco_concorrente <= median AS odd FROM middle),
totals AS (
  SELECT id_produto, nm_produto, cd_categoria, vl_preco_atual, count(*) AS qt_concorrentes,
         count(*) FILTER (odd) AS qt_suspeitas, any_value(median) AS vl_mediana_mercado,
         sum(vl_pct_diferenca) AS gaps, sum(vl_pct_diferenca) FILTER (NOT odd) AS other_gaps
  FROM marked GROUP BY ALL),
labelled AS (
  SELECT *, CASE WHEN gaps > 5 * qt_concorrentes THEN 'caro'
                 WHEN gaps < -5 * qt_concorrentes THEN 'barato' ELSE 'competitivo' END AS st_posicao_mercado,
         CASE WHEN other_gaps > 5 * (qt_concorrentes - qt_suspeitas) THEN 'caro'
              WHEN other_gaps < -5 * (qt_concorrentes - qt_suspeitas) THEN 'barato'
              ELSE 'competitivo' END AS st_posicao_sem_suspeitas
  FROM totals WHERE qt_suspeitas > 0)
SELECT * EXCLUDE (gaps, other_gaps), st_posicao_mercado <> st_posicao_sem_suspeitas AS flg_muda_posicao FROM labelled
"""

TRUSTED_SALES_SQL = f"""
WITH {SILVER_CTES},
mended AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN regexp_replace(trim(lower(strip_accents(cd_canal)), ' '), ' +', ' ', 'g') IN ('ecommerce', 'loja_fisica')
         THEN trim(lower(strip_accents(cd_canal)), ' ') ELSE cd_canal END AS cd_canal) FROM sv),
judged AS (
  SELECT *, concat_ws(',',
    CASE WHEN id_venda IS NULL OR id_cliente IS NULL OR id_produto IS NULL OR cd_canal IS NULL
           OR qt_itens IS NULL OR vl_preco_unitario IS NULL OR vl_receita IS NULL THEN 'not_null' END,
    CASE WHEN count(id_venda) OVER (PARTITION BY id_venda) > 1 THEN 'unique' END,
    CASE WHEN cd_canal NOT IN ('ecommerce', 'loja_fisica') THEN 'accepted_values' END,
    CASE WHEN id_cliente NOT IN (SELECT id_cliente FROM clientes)
           OR id_produto NOT IN (SELECT id_produto FROM produtos) THEN 'relationships' END) AS reasons
  FROM mended)
SELECT * EXCLUDE (reasons), nullif(reasons, '') AS tx_motivos FROM judged
"""

DEMAND_ABOVE_MARKET_SQL = f"""
WITH {SILVER_CTES},
price AS (SELECT id_produto, min(vl_preco_atual) AS vl_preco_atual FROM sp GROUP BY 1),
first_quote AS (SELECT id_produto, min(CAST(dt_coleta AS DATE)) AS first_day FROM sq GROUP BY 1),
days AS (
  SELECT id_produto, vl_preco_atual, CAST(d AS DATE) AS dia
  FROM price JOIN first_quote USING (id_produto),
       LATERAL (SELECT unnest(generate_series(CAST(first_day AS TIMESTAMP),
                (SELECT CAST(CAST(max(dt_venda) AS DATE) AS TIMESTAMP) FROM sv), INTERVAL 1 DAY)) AS d)),
quoted AS (
  SELECT id_produto, nm_concorrente, CAST(dt_coleta AS DATE) AS since,
         lead(CAST(dt_coleta AS DATE)) OVER (PARTITION BY id_produto, nm_concorrente ORDER BY dt_coleta) AS until,
         vl_preco_concorrente
  FROM (SELECT id_produto, nm_concorrente, dt_coleta, min(vl_preco_concorrente) AS vl_preco_concorrente
        FROM sq GROUP BY ALL)),
market AS (
  SELECT d.id_produto, d.vl_preco_atual, d.dia, count(*) * d.vl_preco_atual > sum(q.vl_preco_concorrente) AS above
  FROM days d JOIN quoted q ON q.id_produto = d.id_produto AND q.since <= d.dia AND (q.until IS NULL OR q.until > d.dia)
  GROUP BY d.id_produto, d.vl_preco_atual, d.dia),
sold AS (SELECT id_produto, CAST(dt_venda AS DATE) AS dia, sum(qt_itens) AS n FROM sv GROUP BY ALL),
totals AS (
  SELECT id_produto, vl_preco_atual,
         CAST(count(*) FILTER (above) AS BIGINT) AS qt_dias_acima,
         CAST(coalesce(sum(n) FILTER (above), 0) AS BIGINT) AS qt_itens_acima,
         CAST(count(*) FILTER (NOT above) AS BIGINT) AS qt_dias_demais,
         CAST(coalesce(sum(n) FILTER (NOT above), 0) AS BIGINT) AS qt_itens_demais
  FROM market LEFT JOIN sold USING (id_produto, dia) GROUP BY ALL)
SELECT *, (CAST(qt_itens_acima AS DOUBLE) / nullif(qt_dias_acima, 0))
          / nullif(CAST(qt_itens_demais AS DOUBLE) / nullif(qt_dias_demais, 0), 0) AS vl_razao_demanda
FROM totals
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {SILVER_CTES},
items AS (
  SELECT DISTINCT id_cliente, CAST(dt_venda AS DATE) AS dia, id_produto FROM sv
  WHERE qt_itens > 0 AND id_cliente NOT IN (SELECT id_cliente FROM sc WHERE nm_cliente = 'CONSUMIDOR FINAL')),
alone AS (SELECT id_produto, count(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.id_produto AS id_produto_a, b.id_produto AS id_produto_b, count(*) AS qt_cestas
  FROM items a JOIN items b ON a.id_cliente = b.id_cliente AND a.dia = b.dia AND a.id_produto < b.id_produto
  GROUP BY ALL)
SELECT id_produto_a, id_produto_b, qt_cestas, x.n AS qt_cestas_a, y.n AS qt_cestas_b,
       CAST(qt_cestas AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT id_cliente, dia FROM items)) / (x.n * y.n)
         AS vl_lift
FROM pairs JOIN alone x ON x.id_produto = id_produto_a JOIN alone y ON y.id_produto = id_produto_b
"""

BY_QUERY = {
    "demand_above_market": DEMAND_ABOVE_MARKET_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "market_price_at_sale": MARKET_PRICE_AT_SALE_SQL,
    "mistyped_quote_impact": MISTYPED_QUOTE_IMPACT_SQL,
    "trusted_sales_load": TRUSTED_SALES_SQL,
    "conform_customers": CONFORM_CUSTOMERS_SQL,
    "conform_products": CONFORM_PRODUCTS_SQL,
    "conform_sales": CONFORM_SALES_SQL,
    "conform_quotes": CONFORM_QUOTES_SQL,
    "channel_daily_revenue": CHANNEL_DAILY_REVENUE_SQL,
    "product_revenue_ranking": PRODUCT_REVENUE_RANKING_SQL,
    "category_revenue_share": CATEGORY_REVENUE_SHARE_SQL,
    "price_comparison": PRICE_COMPARISON_SQL,
    "market_position": MARKET_POSITION_SQL,
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "customer_dimension": CUSTOMER_DIMENSION_SQL,
    "calendar_dimension": CALENDAR_DIMENSION_SQL,
    "sales_fact_wide": SALES_FACT_WIDE_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "customer_channel_monthly_ticket": CUSTOMER_CHANNEL_MONTHLY_TICKET_SQL,
    "channel_comparison_by_month": CHANNEL_COMPARISON_BY_MONTH_SQL,
    "overpriced_products_sales": OVERPRICED_PRODUCTS_SALES_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "competitor_undercut_summary": COMPETITOR_UNDERCUT_SUMMARY_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "weekend_channel_revenue": WEEKEND_CHANNEL_REVENUE_SQL,
    "customer_first_purchase_cohorts": CUSTOMER_FIRST_PURCHASE_COHORTS_SQL,
    "duplicate_sale_ids": DUPLICATE_SALE_IDS_SQL,
    "orphan_sales_impact": ORPHAN_SALES_IMPACT_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "price_elasticity_by_category": PRICE_ELASTICITY_BY_CATEGORY_SQL,
    "returns_by_category_month": RETURNS_BY_CATEGORY_MONTH_SQL,
}
