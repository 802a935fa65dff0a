"""Python functions applied to columns, for logic built-in expressions lack.

They are vectorised (pandas in, pandas out, Arrow batches between the JVM and
Python). For label lookups prefer a join
(:func:`quarry.operators.relational.lookup_labels`), which stays in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_by_value

# The functions run in Python workers; ship this module's code with it.
ship_by_value(sys.modules[__name__])


def register_sql_function(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                          return_type: str) -> None:
    """Make the vectorised Python function ``fn`` callable as ``name`` from SQL text."""
    spark.udf.register(name, F.pandas_udf(fn, return_type))
