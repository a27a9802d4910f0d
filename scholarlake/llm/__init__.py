"""Operators that prepare text documents for language-model training.

Each module holds one operator: a function from a DataFrame of documents (an
id column and a text column) to a DataFrame of results keyed by that id.
Only the id and text columns are read, so further columns, whatever their
names, neither clash with the results nor change them. ``jobs`` has the
runnable jobs of ``(spark, root)``.
"""

import sys

from pyspark import cloudpickle

# Task functions run in Python workers where this package need not be
# installed: ship them by value, not by import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
