"""The distributed global rank equals a brute-force rank, ties and nulls included."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from vitrine.operators.ranking import global_rank_desc


def brute_rank(values):
    """1 + rows with a strictly larger value; nulls sort first and rank 1."""
    out = []
    for v in values:
        if v is None:
            out.append(1)
        else:
            nulls = sum(1 for w in values if w is None)
            out.append(1 + nulls + sum(1 for w in values if w is not None and w > v))
    return out


@pytest.mark.parametrize("seed,ranges", [(1, 4), (2, 64), (3, 1)])
def test_rank_matches_brute_force(spark, seed, ranges):
    rng = random.Random(seed)
    # Made-up revenues: many ties, a hot value holding a third of the rows, and nulls.
    values = [Decimal(rng.choice([10, 20, 20, 35, 50, 50, 50])) + Decimal(rng.randint(0, 3)) for _ in range(300)]
    values += [Decimal(42)] * 150 + [None] * 5
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v decimal(38,4)")
    got = {r.id: r.rk for r in global_rank_desc(df, "v", "rk", ranges=ranges).collect()}
    expected = dict(enumerate(brute_rank(values)))
    assert got == expected


def test_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "id int, v decimal(38,4)")
    assert global_rank_desc(df, "v", "rk").count() == 0
