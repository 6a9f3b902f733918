"""All marts switch together, go back without a rebuild, and survive stopped and simultaneous refreshes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tables import data_dir
from vitrine.operators import marts
from vitrine.operators.contracts import CONTRACTS
from vitrine.plans import refresh, versions
from vitrine.sources.bronze import load_table
from vitrine.sources.tables import read_table

LAYERS = {layer: f"versioned_{layer}" for layer in refresh.LAYERS}


def _load(spark, sales="true"):
    for dataset in CONTRACTS:
        rows = read_table(spark, data_dir("sf0.001"), dataset)
        load_table(rows.where(sales) if dataset == "vendas" else rows, f"bronze_{dataset}", LAYERS["bronze"])


def _published(spark):
    return {name: spark.table(f"{LAYERS[layer]}.{name}").count() for layer, name in versions.MARTS}


def _counts(spark, store):
    found = {}
    for r in versions.published_versions(spark, store, LAYERS).collect():
        found.setdefault((r.nr_versao, r.flg_atual), {})[r.nm_objeto] = r.qt_linhas
    return found


def test_versions_switch_together_and_back(spark, scratch, monkeypatch):
    _load(spark, "data_venda < '2025-03-01'")
    assert versions.publish_version(spark, scratch, LAYERS) == 1
    first = _published(spark)
    _load(spark)
    assert versions.publish_version(spark, scratch, LAYERS) == 2
    second = _published(spark)
    assert first["gold_preco_por_canal"] < second["gold_preco_por_canal"]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(marts, "market_position", stop)
        with pytest.raises(RuntimeError):
            versions.publish_version(spark, scratch, LAYERS)
    assert _published(spark) == second
    with pytest.raises(ValueError):
        versions.make_current(spark, scratch, 3, LAYERS)

    versions.make_current(spark, scratch, 1, LAYERS)
    assert _published(spark) == first
    assert _counts(spark, scratch) == {(1, True): first, (2, False): second}

    # Plain tables and versions can follow each other under the same names.
    refresh.publish_marts(spark, LAYERS)
    assert _published(spark) == second
    versions.open_published(spark, scratch, LAYERS)
    assert _published(spark) == first


def test_refreshes_at_once_each_give_a_whole_version(spark, scratch):
    _load(spark)
    with ThreadPoolExecutor(2) as pool:
        numbers = list(pool.map(lambda _: versions.publish_version(spark, scratch, LAYERS), range(2)))
    assert sorted(numbers) == [1, 2]
    one, two = _counts(spark, scratch).values()
    assert one == two and len(one) == 8
