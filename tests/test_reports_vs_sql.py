"""The batch reports agree with independent SQL on clean and odd tables."""

from __future__ import annotations

import pytest

from tables import data_dir
from compare import assert_same_rows
from vitrine.plans import reference_sql
from vitrine.plans import reports

QUERIES = sorted(reference_sql.BY_QUERY)
JOBS = {
    "conform_customers": reports.silver_customers,
    "conform_products": reports.silver_products,
    "conform_sales": reports.silver_sales,
    "conform_quotes": reports.silver_quotes,
}


def job(name):
    return JOBS.get(name) or getattr(reports, name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_report_matches_sql(spark, name, tables):
    root = data_dir(tables)
    df = job(name)(spark, root)
    assert_same_rows(df, reference_sql.BY_QUERY[name], root)
