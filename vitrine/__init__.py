"""Retail analytics on Spark.

Customer, product, sales and competitor-price deliveries are checked against
their contracts, kept as dated Parquet snapshots and loaded into bronze
tables; silver views conform them, and gold marts report revenue by channel,
product rankings, category share, price position against competitors and
customer lifetime metrics, next to a calendar dimension and a suite of data
checks.

Every transformation is a function from DataFrames to a DataFrame built on
Spark's own operators, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (the few pandas
# UDFs) travel with the job by value, so executors need not have the package
# installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
