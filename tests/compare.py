"""Comparing a Spark result with an independent DuckDB result.

Rows are compared as multisets: decimals, integers, text and times exactly,
doubles to a relative tolerance (the two engines sum doubles in different
orders).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["clientes", "produtos", "vendas", "preco_competidores", "remessas"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.timedelta):
        return ("t", v.total_seconds())
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    return tuple((k, "" if x is None else (round(x, 6) if k == "f" else str(x))) for k, x in row)


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(sql, tables_dir)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b), f"row {i} column {c}: spark {a!r} vs sql {b!r}\nspark row {g}\nsql row {e}"
